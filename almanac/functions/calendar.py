"""Calendar parts of a date (proleptic Gregorian)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts_columns(date_col: str = "date") -> list[Column]:
    """year, month (1-12) and day of month (1-31) of a date column."""
    d = F.col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]
