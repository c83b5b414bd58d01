"""Near-duplicate vectors by tiled comparison in the order of their principal axes.

Unit vectors are turned so that the leading coordinates hold most of their spread, and are cut
into tiles that lie close together on the first axis.  Two tiles are compared by the products
of the leading coordinates first; the rest of a product is at most the product of the lengths
of what is left of the two vectors, so pairs that can no longer reach the threshold stop there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwatch.llm.components import smallest_reachable
from vaultwatch.llm.storage import settle

COSINE = 0.93
#: Vectors of a tile, and coordinates that are compared before a pair may stop.
TILE, LEADING = 1024, 8
#: Leading sums are rounded; what comes this close to the threshold is computed in full.
SLACK = 1e-9


def unit(rows: pa.Array) -> pa.Array:
    """The parts of each vector at length 1, as bytes; null for those that cannot be compared."""
    lists = rows.to_pylist()
    widths = np.array([len(x) if x and None not in x else 0 for x in lists], int)
    units = np.full(len(lists), None, object)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        data = np.array([lists[i] for i in at], float)
        with np.errstate(all="ignore"):
            largest = np.abs(data).max(axis=1)
            data = data / largest[:, None]
            data /= np.sqrt((data * data).sum(axis=1))[:, None]
        finite = np.isfinite(data).all(axis=1) & (largest > 0) & np.isfinite(largest)
        units[at[finite]] = [x.tobytes() for x in data[finite]]
    return pa.array(units, pa.binary())


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of the unit vectors by falling spread; tasks send sums of products, a matrix each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column("unit").to_pylist()), float).reshape(batch.num_rows, -1)
            total = total + data.T @ data
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("unit").mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value")).orderBy("at").collect()
    side = round(len(sums) ** 0.5)
    return np.linalg.eigh(np.array([r[1] for r in sums]).reshape(side, side))[1][:, ::-1]


def compare(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine reaches the threshold."""
    rest = [np.sqrt((x[:, LEADING:] ** 2).sum(axis=1)) for x in (a, b)]
    i, j = np.nonzero(a[:, :LEADING] @ b[:, :LEADING].T + np.outer(*rest) >= COSINE - SLACK)
    near = np.concatenate([(a[i[k:k + 100_000]] * b[j[k:k + 100_000]]).sum(axis=1) for k in range(0, len(i), 100_000)] or [np.zeros(0)])
    return i[near >= COSINE], j[near >= COSINE]


def group(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """The near-duplicate group of every vector: ``vec_id, n_links, component_id, kept``.

    Vectors of one label and one number of parts are linked if their cosine is 0.93 or more.
    A vector that is null, zero, or has null or infinite parts is linked with nothing, like one
    without label or id.  Equal vectors are compared once and counted each.
    """
    vectors = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))

    def to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit(batch.column("embedding"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), units], names=["vec_id", "label", "unit"]).filter(units.is_valid())

    kind = vectors.schema["label"].dataType.simpleString()
    units = vectors.where("vec_id is not null and label is not null").mapInArrow(to_units, f"vec_id bigint, label {kind}, unit binary")
    units = settle(units.withColumn("width", F.length("unit")).withColumn("same", F.sha2("unit", 256)))
    first = settle(units.groupBy("label", "width", "same").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    single = units.join(first, ["label", "width", "same"]).where("vec_id = first").dropDuplicates(["vec_id"])
    links = [single.where("false").select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b"), F.col("copies").alias("others"))]
    for (width,) in units.select("width").distinct().collect():
        links.append(tiled_links(settle(single.where(F.col("width") == width).select("vec_id", "label", "copies", "unit"))))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    found = settle(found)
    copies = units.join(first, ["label", "width", "same"]).select("vec_id", "first", "copies")
    members = settle(copies)
    degree = found.groupBy(F.col("a").alias("first")).agg(F.sum("others").alias("others"))
    reached = smallest_reachable(found.select("a", "b").union(members.where("vec_id <> first").select("vec_id", "first")))
    linked = members.join(degree, "first", "left").join(reached, F.col("vec_id") == F.col("node"), "left").select(
        F.col("vec_id").alias("of"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component").distinct()
    return (
        vectors.join(linked, F.col("vec_id") == F.col("of"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def tiled_links(units: DataFrame) -> DataFrame:
    """How distinct unit vectors of one width are linked: ``a, b, others``, a row per vector and pair of tiles.

    ``others`` counts the vectors, copies included, that ``a`` is linked with in the pair of tiles,
    and ``b`` is the smallest one it reaches there.  So a dense group gives a row per vector and
    pair of tiles, not one per link.
    """
    axes = principal_axes(units)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column("unit").to_pylist()), float).reshape(-1, len(axes)) @ axes
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["vec_id", "label", "copies"]).columns, pa.array(data[:, 0]), pa.array([x.tobytes() for x in data], pa.binary())],
                names=["vec_id", "label", "copies", "place", "unit"])

    kind = units.schema["label"].dataType.simpleString()
    turned = units.mapInArrow(turn, f"vec_id bigint, label {kind}, copies bigint, place double, unit binary")
    # Vectors of a label in slices of the first axis; a slice of many vectors has several tiles.
    reach = (2 * (1 - COSINE)) ** 0.5  # the distance of two unit vectors at the threshold
    turned = turned.withColumn("slice", F.floor(F.col("place") / reach + 1e-9))
    tiles = turned.groupBy("label", "slice").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    turned = turned.join(tiles, ["label", "slice"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")))
    other = tiles.select("label", F.col("slice").alias("slice_b"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile_b"))
    # Tiles of a slice meet each other, themselves and those of the next slice.
    meets = turned.select("label", "slice", "tile").distinct().join(other, "label").where(
        "slice_b = slice + 1 or (slice_b = slice and tile_b >= tile)")
    left = meets.join(turned, ["label", "slice", "tile"]).withColumn("side", F.lit(0))
    right = meets.join(turned.select("label", F.col("slice").alias("slice_b"), F.col("tile").alias("tile_b"), "vec_id", "copies", "unit"),
                       ["label", "slice_b", "tile_b"]).withColumn("side", F.lit(1))
    key = ["label", "slice", "tile", "slice_b", "tile_b"]
    rows = left.select(*key, "side", "vec_id", "copies", "unit").union(right.select(*key, "side", "vec_id", "copies", "unit"))

    def run(_: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        nodes, first, at = np.unique(table.column("vec_id").to_numpy(), return_index=True, return_inverse=True)
        copies = table.column("copies").to_numpy()[first]
        data = np.frombuffer(b"".join(table.column("unit").to_pylist()), float).reshape(len(side), -1)
        i, j = compare(data[side == 0], data[side == 1])
        others, top = linked(len(nodes), at[side == 0][i], at[side == 1][j], copies)
        found = others > 0
        return pa.table({"a": nodes[found], "b": nodes[top[found]], "others": others[found]})

    return rows.groupBy(*key).applyInArrow(run, "a bigint, b bigint, others bigint")


def linked(n: int, x: np.ndarray, y: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of n nodes with links x, y: the copies of its neighbours, and the smallest node it reaches."""
    x, y = np.divmod(np.unique(np.minimum(x, y) * n + np.maximum(x, y)), max(n, 1))
    x, y = x[x != y], y[x != y]
    others = np.zeros(n, np.int64)
    np.add.at(others, x, copies[y])
    np.add.at(others, y, copies[x])
    top = np.arange(n)
    while (top[x] != top[y]).any():
        low = np.minimum(top[x], top[y])
        np.minimum.at(top, x, low)
        np.minimum.at(top, y, low)
    return others, top
