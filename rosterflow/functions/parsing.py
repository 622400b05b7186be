"""Catalyst expressions that turn export text into typed values.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What counts as white space at the edges of a cell: spaces, tabs, line breaks.
_EDGE_SPACE = " \t\n\x0b\f\r"

# Shapes of the three accepted date formats; the year always has four digits.
_DAY_MONTH_YEAR = r"^\d{1,2}\s+[A-Za-z]{3}\s+\d{4}$"
_YEAR_MONTH_DAY = r"^\d{4}-\d{1,2}-\d{1,2}$"
_MONTH_DAY_YEAR = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove surrounding white space the way Python's ``str.strip`` does for ASCII."""
    return F.trim(_col(c), F.lit(_EDGE_SPACE))


def empty_to_null(c) -> Column:
    """Empty text becomes NULL; anything else, white space included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def yes_no(c) -> Column:
    """Three-valued flag: 'yes' is true, 'no' is false, anything else NULL.

    Case and surrounding white space are ignored; inner white space is not.
    """
    t = F.lower(strip_edges(c))
    return F.when(t == "yes", F.lit(True)).when(t == "no", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def export_date(c) -> Column:
    """Parse an export date cell.

    Tries '7 Mar 2011' (any case, any run of white space), then '2011-03-07'
    or '2011-3-7', then '3/7/2011'. A regular expression fixes each shape
    (four-digit years) and a strict ``try_to_date`` rejects dates that do
    not exist, such as 31 Feb; anything else gives NULL.
    """
    s = strip_edges(c)
    return (F.when(s.rlike(_DAY_MONTH_YEAR), F.try_to_date(F.regexp_replace(s, r"\s+", " "), "d MMM yyyy"))
            .when(s.rlike(_YEAR_MONTH_DAY), F.try_to_date(s, "yyyy-M-d"))
            .when(s.rlike(_MONTH_DAY_YEAR), F.try_to_date(s, "M/d/yyyy"))
            .otherwise(F.lit(None).cast("date")))


def marital_status(married, widowed, divorced, single) -> Column:
    """First true flag among Married, Widowed, Divorced, Single; else NULL."""
    return (F.when(_col(married), F.lit("Married"))
            .when(_col(widowed), F.lit("Widowed"))
            .when(_col(divorced), F.lit("Divorced"))
            .when(_col(single), F.lit("Single"))
            .otherwise(F.lit(None).cast("string")))
