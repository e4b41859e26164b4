"""Column functions: exact decimal means and rounding, calendar parts."""

from almanac.functions.calendar import calendar_parts_columns
from almanac.functions.exact import exact_ratio, exact_ratio_rounded

__all__ = ["exact_ratio", "exact_ratio_rounded", "calendar_parts_columns"]
