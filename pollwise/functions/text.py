"""Text cleaning and number reading for scraped values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace at either end ((?U) makes \s follow White_Space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove Unicode whitespace at both ends; NULL stays NULL.

    ``trim`` only removes spaces, leaving tabs and newlines behind.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lower_key(c: Column) -> Column:
    """Case-insensitive match key for names (no other folding)."""
    return F.lower(c)


def path_to_name(href: Column) -> Column:
    """Repository name from a link path: every leading slash removed."""
    return F.regexp_replace(href, r"^/+", "")


def first_count(text: Column) -> Column:
    """First run of ASCII digits and commas read as an integer.

    ``'1,234 stars today'`` gives 1234 and ``'1.2k'`` gives 1. No run gives
    0; a run with no digit (a bare comma) gives NULL.
    """
    run = F.regexp_extract(text, r"[0-9,]+", 0)
    digits = F.regexp_replace(run, ",", "")
    return (
        F.when(run == "", F.lit(0).cast("bigint"))
        .when(digits == "", F.lit(None).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def grouped_int(text: Column) -> Column:
    """Whole text as an integer after removing whitespace and commas; else NULL."""
    cleaned = F.regexp_replace(text, r"(?U)[\s,]", "")
    return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast("bigint"))

