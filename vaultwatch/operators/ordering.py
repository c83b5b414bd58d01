"""Positions (1, 2, 3, ...) in a total order, without a single-partition window.

A window ordered over the whole table moves every row into one task.  Here the rows
are range-partitioned and sorted, a row's place inside its partition comes from
``monotonically_increasing_id``, and each partition's offset is the sum of the sizes of
the partitions before it.  The per-partition sizes are one row per partition, so the
broadcast of the offsets is bounded by the partition count.  The sorted rows are
checkpointed to the shared checkpoint folder first, so both passes see the same
partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultwatch.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add a 1-based position by ``order``; restart at 1 for each ``partition_by`` group.

    ``order`` should be a total order (add tie-breakers); ties get distinct positions
    in an unspecified order.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    ordered = ordered.withColumn("_part", part).withColumn(
        "_local", F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is as small as the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("int")
    )
    if partition_by:
        first = out.groupBy(*partition_by).agg(F.min(name).alias("_first"))
        out = out.join(first, list(partition_by)).withColumn(name, (F.col(name) - F.col("_first") + 1).cast("int"))
        out = out.drop("_first")
    return out.drop("_row_id", "_part", "_local", "_offset")
