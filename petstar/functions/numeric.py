"""Exact averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_avg(total: Column, count: Column, scale: int = 2) -> Column:
    """Average from an exact decimal sum and a count, rounded half away from zero, as decimal(15,scale).

    Worked out in whole units of the last place, so no earlier rounding gets in the way. Null when
    the count is zero.
    """
    # Twice the sum over twice the count, plus one half, cut off to a whole number.
    units = F.abs(total.cast("decimal(28,2)") * F.lit(2 * 10**scale)).cast("decimal(36,0)")
    number = F.nullif(count, F.lit(0)).cast("decimal(19,0)")
    whole = F.call_function("div", units + number, number * 2)
    return (F.signum(total).cast("int") * whole * F.lit(f"1e-{scale}").cast(f"decimal({scale + 1},{scale})")).cast(f"decimal(15,{scale})")
