"""Column expressions shared by the models and analyses.

Each helper returns a ``Column``, so Catalyst sees straight through it and
everything stays inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_product(x: str | Column, y: str | Column, precision: int = 2) -> Column:
    """``round(x * y, precision)``, halves away from zero; NULL if either is NULL."""
    return F.round(_col(x) * _col(y), precision)


def band(value: str | Column, bands: Sequence[tuple[str, object, str]], default: str) -> Column:
    """Label ``value`` by the first matching ``(op, bound, label)``; NULL and
    anything unmatched take ``default``.

    ``op`` is one of ``<``, ``<=``, ``>``, ``>=``, ``==``.
    """
    v = _col(value)
    ops = {
        "<": lambda b: v < b, "<=": lambda b: v <= b, ">": lambda b: v > b,
        ">=": lambda b: v >= b, "==": lambda b: v == b,
    }
    expr = None
    for op, bound, label in bands:
        cond = ops[op](F.lit(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


# Nightly price tiers of a listing: under 100 budget, under 200 mid-range,
# everything else (NULL included) premium.
PRICE_TIERS = [("<", 100, "budget"), ("<", 200, "mid-range")]


def price_tier(price: str | Column) -> Column:
    """Price tier of a nightly price."""
    return band(price, PRICE_TIERS, "premium")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date, as a DATE (NULL stays NULL)."""
    return F.trunc(_col(d), "month")


def _as_integer_units(c: Column) -> Column:
    """A value of at most two decimal places, times 100, as an exact decimal(38,0)."""
    return (c.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def exact_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` places, halves away from zero, from the
    exact quotient; NULL when either side is NULL or ``den`` is 0.

    Inputs may be integers or decimals of at most two places.  The quotient is
    rounded with integer arithmetic, ``(2|p| + q) div 2q``, so no intermediate
    rounding can move a value across a half.
    """
    p = _as_integer_units(_col(num)) * F.lit(10 ** scale)
    q = _as_integer_units(_col(den))
    qa = F.abs(q)
    quot = _int_div(F.abs(p) * F.lit(2) + qa, qa * F.lit(2))
    signed = F.when((p < 0) != (q < 0), -quot).otherwise(quot)
    out = (signed.cast(f"decimal(38,{scale})") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(q != 0, out)


def _int_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of two non-negative whole decimals: the remainder
    is taken off first, so the decimal division has nothing to round."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double: the exact sum divided once,
    so decimal inputs are not rounded to an intermediate scale first."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)).cast("double"))
