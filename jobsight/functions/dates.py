"""Date parsing and formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column) -> Column:
    """The date written exactly as yyyy-MM-dd, else NULL.

    Other layouts, padding, empty text and impossible calendar dates such as
    2024-02-30 all give NULL; nothing is trimmed.
    """
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def iso_date_prefix(text: Column) -> Column:
    """The date in the first ten characters when they form a valid yyyy-MM-dd."""
    return strict_iso_date(F.substring(text, 1, 10))


def display_date(day: Column) -> Column:
    """A date written like 'Dec 22, 2025'."""
    return F.date_format(day, "MMM dd, yyyy")
