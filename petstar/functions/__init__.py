"""Column expressions shared by the plans: date parsing and rounding."""

from petstar.functions.dates import parse_us_date
from petstar.functions.numeric import decimal_avg

__all__ = ["parse_us_date", "decimal_avg"]
