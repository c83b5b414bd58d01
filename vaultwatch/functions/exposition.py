"""Text of the metrics exposition format: numbers and label values.

Numbers use the shortest digits that read back to the same double, switching to
``d.ddde+XX`` from a decimal exponent of 6 (and below -4): ``265559``, ``1e+06``,
``2.585135999e+09``.  Whole numbers below 2**53 take their digits from the exact
integer; other values from the shortest ``%.Ne`` rendering that reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT_LIMIT = float(2**53)
_LONG_LIMIT = float(2**63)


def _layout(sign: Column, sig: Column, exp10: Column) -> Column:
    """Place significant digits ``sig`` (no leading or trailing zeros) at decimal exponent ``exp10``."""
    n = F.length(sig)
    rest = F.substring(sig, F.lit(2), n)
    scientific = F.concat(
        F.substring(sig, F.lit(1), F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), rest)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp10) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp10).cast("string"),
    )
    int_len = exp10 + 1
    positional_big = F.concat(
        F.when(n <= int_len, F.rpad(sig, int_len, "0")).otherwise(F.substring(sig, F.lit(1), int_len)),
        F.when(n > int_len, F.concat(F.lit("."), F.substring(sig, int_len + 1, n))).otherwise(F.lit("")),
    )
    positional_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - 1), sig)
    body = (
        F.when((exp10 < -4) | (exp10 >= 6), scientific)
        .when(exp10 >= 0, positional_big)
        .otherwise(positional_small)
    )
    return F.concat(sign, body)


def _shortest_scientific(d: Column) -> Column:
    """Scientific text with the fewest digits that reads back to the same double."""
    candidates = [F.format_string(f"%.{p}e", d) for p in range(17)]
    return F.coalesce(*[F.when(c.cast("double") == d, c) for c in candidates])


def _shortest_integer(d: Column) -> Column:
    """Shortest digits of a whole double in long range, rounded from its exact value."""
    exact = F.abs(d).cast("long").cast("decimal(20,0)")
    # Coarsest rounding first, so the first one that reads back is the shortest.
    candidates = [F.bround(exact, p) for p in range(-18, 1)]
    hits = [F.when(c.cast("double") == F.abs(d), c.cast("long").cast("string")) for c in candidates]
    return F.coalesce(*hits)


def with_value_text(df: DataFrame, value: str = "value", out: str = "value_text") -> DataFrame:
    """Add ``out``: the exposition text of the double column ``value``.

    Built in stages (digits, then exponent, then layout) so every stage stays a small
    generated-code expression.  Null is written ``NaN``.
    """
    d = F.col(value).cast("double")
    exact = (F.abs(d) < _EXACT_LIMIT) & (d == F.floor(d))
    staged = df.withColumn(
        "_vt_digits",
        F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")) | (d == 0), F.lit(None))
        .when(exact, F.abs(d).cast("long").cast("string"))
        .when((d == F.floor(d)) & (F.abs(d) < _LONG_LIMIT), _shortest_integer(d))
        .otherwise(_shortest_scientific(d)),
    )
    digits = F.col("_vt_digits")
    sci = digits.contains("e")
    mantissa = F.regexp_replace(F.regexp_extract(digits, r"^-?([0-9.]+)e", 1), r"\.", "")
    staged = staged.withColumn(
        "_vt_sig", F.regexp_replace(F.when(sci, mantissa).otherwise(digits), "0+$", "")
    ).withColumn(
        "_vt_exp",
        F.when(sci, F.regexp_extract(digits, r"e([+-][0-9]+)$", 1).cast("int")).otherwise(F.length(digits) - 1),
    )
    sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(d.isNull() | F.isnan(d), F.lit("NaN"))
        .when(d == float("inf"), F.lit("+Inf"))
        .when(d == float("-inf"), F.lit("-Inf"))
        .when(d == 0, F.lit("0"))
        .otherwise(_layout(sign, F.col("_vt_sig"), F.col("_vt_exp")))
    )
    return staged.withColumn(out, text).drop("_vt_digits", "_vt_sig", "_vt_exp")


def escape_label_value(v: Column) -> Column:
    """Escape backslash, double quote and newline; a null label is written empty."""
    s = F.coalesce(v, F.lit(""))
    s = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    return F.replace(s, F.lit("\n"), F.lit("\\n"))


def unescape_label_value(v: Column) -> Column:
    """Decode ``\\\\``, ``\\"`` and ``\\n`` in one left-to-right pass.

    Splitting on escaped backslashes first keeps ``\\\\n`` (an escaped backslash then
    ``n``) from being read as a newline.
    """
    parts = F.split(v, r"\\\\", -1)
    decoded = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n")))
    return F.array_join(decoded, "\\")
