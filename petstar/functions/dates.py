"""Parsing of the `M/d/yyyy` date text used throughout the sales data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month and day, four-digit year, nothing else.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_us_date(text: Column | str) -> Column:
    """Parse `M/d/yyyy` text to a date; null for anything that is not a real calendar day.

    `1/5/2021` and `01/05/2021` give the same day. Two-digit years, ISO text, blanks,
    impossible days (2/29/2021, 13/45/2020) and empty text give null. Built from
    JVM-side functions only, so it stays inside whole-stage codegen.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(US_DATE_PATTERN), F.try_to_date(col, "M/d/yyyy"))


def date_key(day: Column) -> Column:
    """Smart key yyyymmdd of a date, as an int."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
