"""Exact decimal rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: int | Column, decimals: int) -> Column:
    """num / den rounded half away from zero to ``decimals`` places, exactly.

    ``num`` is a bigint column and ``den`` a positive integer.  Rounding is done on
    whole decimals, so it is exact for every bigint and ties do not depend on how
    a double happens to represent them.  The result is a double.
    """
    den_col = (den if isinstance(den, Column) else F.lit(int(den))).cast("decimal(19,0)")
    scale = 10 ** decimals
    doubled = F.abs(num.cast("decimal(19,0)")) * F.lit(2 * scale).cast("decimal(10,0)") + den_col
    unit = den_col * F.lit(2).cast("decimal(1,0)")
    units = ((doubled - doubled % unit) / unit).cast("double")
    return F.signum(num) * units / F.lit(float(scale))
