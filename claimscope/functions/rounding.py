"""Exact ratios and rounding as Spark column expressions.

Claim rates, shares and growth figures are ratios of whole numbers (counts,
unit sums, money in cents). Rounding them in floating point, or after a
decimal division that was itself rounded, can land on the wrong side of a
half. These helpers round the exact fraction half away from zero with integer
arithmetic on `decimal(38,0)`, which stays exact for numerators up to about
1e33, and return a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(c: Column) -> Column:
    return c.cast(_WHOLE)


def scaled_round(num: Column, den: Column, places: int = 2) -> Column:
    """`num / den × 10^places` rounded half away from zero to a whole number (decimal(38,0)).

    `num` and `den` must be whole numbers. Null when either is null or `den` is 0.
    """
    n = _whole(num)
    d = F.nullif(_whole(den), F.lit(0).cast(_WHOLE))
    unit = 10**places
    top = F.abs(n) * F.lit(2 * unit).cast(_WHOLE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WHOLE)
    quotient = ((top - top % bottom) / bottom).cast(_WHOLE)
    negative = (n < 0) != (d < 0)
    return F.when(negative, -quotient).otherwise(quotient)


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """`num / den` rounded half away from zero to `places` decimals, as a double.

    `num` and `den` must be whole numbers. The result is null when either is
    null or `den` is 0.
    """
    q = scaled_round(num, den, places)
    return F.when(q == 0, F.lit(0.0)).otherwise(q.cast("double") / F.lit(float(10**places)))


def pct_units(part: Column, whole: Column, places: int = 2) -> Column:
    """`100 × part / whole` rounded half away from zero, in units of 10^-places (whole number)."""
    return scaled_round(_whole(part) * F.lit(100).cast(_WHOLE), whole, places)


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """`100 × part / whole` rounded half away from zero; null when `whole` is 0."""
    return rounded_ratio(_whole(part) * F.lit(100).cast(_WHOLE), whole, places)


def growth_pct(current: Column, previous: Column, places: int = 2) -> Column:
    """`100 × (current − previous) / previous` rounded half away from zero.

    Null when `previous` is null or 0. Inputs must be whole numbers; scale
    money to cents first (see `cents`).
    """
    return rounded_ratio((_whole(current) - _whole(previous)) * F.lit(100).cast(_WHOLE), previous, places)


def cents(amount: Column) -> Column:
    """A decimal amount with two places as a whole number of cents."""
    return (amount.cast("decimal(38,2)") * F.lit(100)).cast(_WHOLE)


def rate_minus_benchmark(claims: Column, exposure: Column, base_claims: Column, base_exposure: Column) -> Column:
    """`100 × (claims / exposure − base_claims / base_exposure)` rounded once, exactly.

    Computed as the single fraction `100 × (C·E0 − C0·E) / (E·E0)`.
    """
    num = (_whole(claims) * _whole(base_exposure) - _whole(base_claims) * _whole(exposure)) * F.lit(100).cast(_WHOLE)
    return rounded_ratio(num, _whole(exposure) * _whole(base_exposure))


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round a double half away from zero (for values that are not exact fractions)."""
    return F.round(x, places)


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round a double half to even the way `rint(x · 10^p) / 10^p` does."""
    if places == 0:
        return F.rint(x)
    unit = float(10**places)
    return F.rint(x * F.lit(unit)) / F.lit(unit)


def safe_divide(num: Column, den: Column) -> Column:
    """`num / den` as a double, null when `den` is null or 0."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))
