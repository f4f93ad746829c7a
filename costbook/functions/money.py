"""Money expressions and exact rounding.

Amounts are DECIMAL(18,4); products and sums stay decimal, so totals are exact.
Rounding to cents is done on integers, half away from zero, so a mean or a
quotient never passes through a binary fraction before it is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def purchase_total(unit_cost: str | Column = "unit_cost", quantity: str | Column = "quantity") -> Column:
    """unit_cost x quantity, exact: DECIMAL(37,8) for two DECIMAL(18,4) inputs."""
    return (_col(unit_cost) * _col(quantity)).cast("decimal(37,8)")


def landed_cost(
    unit_cost: str | Column = "unit_cost",
    quantity: str | Column = "quantity",
    delivery_cost: str | Column = "delivery_cost",
) -> Column:
    """unit_cost x quantity + delivery_cost; NULL when the delivery cost is NULL.

    The stored total is ignored on purpose: it may be stale.
    """
    return purchase_total(unit_cost, quantity) + _col(delivery_cost)


def landed_cost_or_zero() -> Column:
    """Landed cost with a NULL delivery cost counted as nothing added to a sum (0)."""
    return F.coalesce(landed_cost(), F.lit(0).cast("decimal(38,8)"))


def to_units(value: Column, scale: int) -> Column:
    """An exact decimal with `scale` fractional digits as an integer count of its last digit."""
    return (value * F.lit(10**scale)).cast(WIDE)


def _floor_div(num: Column, den: Column) -> Column:
    """Integer division of non-negative wide integers without a fractional intermediate."""
    return ((num - F.pmod(num, den)) / den).cast(WIDE)


def round_ratio(numerator: Column, denominator: Column | int, digits: int = 2) -> Column:
    """round(numerator / denominator, digits), half away from zero, as DOUBLE.

    Both arguments are integer-valued (a wide decimal of units); the quotient is
    rounded on integers, then scaled once, so ties are decided exactly.
    """
    num = numerator.cast(WIDE) * F.lit(10**digits).cast(WIDE)
    den = _col(denominator).cast(WIDE) if not isinstance(denominator, int) else F.lit(denominator).cast(WIDE)
    magnitude = _floor_div(F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(10**digits))


def round_decimal(value: Column, digits: int = 2) -> Column:
    """Rounds an exact decimal half away from zero and returns DOUBLE."""
    return F.round(value, digits).cast("double")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
