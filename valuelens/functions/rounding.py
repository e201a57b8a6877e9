"""Rounding as the two scoring dialects define it.

* Database dialect: exact decimal rounding, halves away from zero.
* Dataframe dialect: binary floating point, halves to even
  (``rint(x * 10^dp) / 10^dp``).

Means and shares of integer or decimal sums are rounded from the exact ratio
of two integers, so no intermediate floating-point or decimal-division
rounding can move a result across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, dp: int) -> Column:
    """Round a double to ``dp`` places, halves to even, in binary floating point."""
    scale = float(10**dp)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def whole_quotient(num: Column, den: Column) -> Column:
    """The whole part of ``num / den`` by integer division.

    Dividing decimals first would round the quotient to a few places, which
    can lift it to the next whole number when ``den`` is large.
    """
    return F.call_function("div", num, den)


def ratio_half_up(num: Column, den: Column, dp: int) -> Column:
    """Round the exact ratio ``num / den`` of two integers to ``dp`` places,
    halves away from zero, and return it as a double.  Null when ``den`` is
    null or 0."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale = F.lit(10**dp).cast("decimal(38,0)")
    # floor((2 * |n| * 10^dp + |d|) / (2 * |d|)), with the sign of n / d
    a = F.abs(n) * scale * F.lit(2)
    b = F.abs(d) * F.lit(2)
    mag = whole_quotient(a + F.abs(d), b)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (mag * sign).cast("double") / F.lit(float(10**dp)))


def decimal_mean_half_up(total: Column, count: Column, scale: int, dp: int) -> Column:
    """Mean of a decimal sum with ``scale`` places over ``count`` rows, rounded
    exactly to ``dp`` places, halves away from zero, as a double."""
    unscaled = (total * F.lit(10**scale)).cast("decimal(38,0)")
    return ratio_half_up(unscaled, count * F.lit(10**scale), dp)


def ratio_half_even(num: Column, den: Column, dp: int) -> Column:
    """Round the exact ratio ``num / den`` of two integers to ``dp`` places,
    halves to even, and return it as a double.  Null when ``den`` is null
    or 0.  Used where the dataframe dialect rounds sums and shares, so the
    result does not depend on the order floating-point sums were added in."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(10**dp).cast("decimal(38,0)")
    b = F.abs(d)
    q = whole_quotient(a, b)
    twice_rest = (a - q * b) * F.lit(2)
    up = (twice_rest > b) | ((twice_rest == b) & (F.pmod(q, F.lit(2)) == 1))
    mag = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (mag * sign).cast("double") / F.lit(float(10**dp)))


def cents(x: Column) -> Column:
    """A money amount (2 dp) as an exact whole number of cents."""
    return (x.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
