"""Exposition number text against a formatter written from the format's rule.

The rule: shortest digits that read back to the same double; a decimal exponent of 6
or more, or below -4, is written ``d.ddd e+XX`` with at least two exponent digits.
"""

from __future__ import annotations

import decimal
import random

from vaultwatch.functions.exposition import with_value_text


def rule_text(v):
    if v is None or v != v:
        return "NaN"
    if v in (float("inf"), float("-inf")):
        return "+Inf" if v > 0 else "-Inf"
    if v == 0:
        return "0"
    t = decimal.Decimal(repr(v)).as_tuple()  # repr is the shortest round trip
    digits = "".join(map(str, t.digits))
    exp = len(digits) + t.exponent - 1 - (len(digits) - len(digits.lstrip("0")))
    digits = digits.strip("0")
    sign = "-" if v < 0 else ""
    if exp < -4 or exp >= 6:
        mant = digits[0] + ("." + digits[1:] if len(digits) > 1 else "")
        return f"{sign}{mant}e{'-' if exp < 0 else '+'}{abs(exp):02d}"
    if exp >= 0:
        whole, frac = digits[: exp + 1].ljust(exp + 1, "0"), digits[exp + 1:]
        return sign + whole + ("." + frac if frac else "")
    return sign + "0." + "0" * (-exp - 1) + digits


def test_number_text_follows_the_rule(spark):
    rng = random.Random(11)
    values = [2585135999.0, 265559.0, 1e6, 999999.0, 0.0001, 1.234e-5, -3.0, 4e16 + 8, 1e21, 2.5e-300,
              0.1 + 0.2, 1 / 3, None, float("nan"), float("inf"), float("-inf"), 0.0, 1.5897678097303316e18]
    values += [rng.uniform(-1e10, 1e10) for _ in range(150)]
    values += [rng.random() * 10 ** rng.randint(-20, 30) for _ in range(150)]
    values += [float(rng.randint(0, 2**62)) for _ in range(150)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.t for r in with_value_text(df, "v", "t").collect()}
    bad = [(values[i], got[i], rule_text(values[i])) for i in range(len(values)) if got[i] != rule_text(values[i])]
    assert bad == []
