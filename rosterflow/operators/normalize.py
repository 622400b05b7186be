"""From raw export rows to typed member records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.parsing import empty_to_null, export_date, marital_status, yes_no
from rosterflow.schemas import EXPORT_DATE_COLUMNS, EXPORT_FLAG_COLUMNS, MEMBER_FIELD_SOURCES

ROW_KEY = ["source_file", "row_number"]


def latest_pull(export_rows: DataFrame) -> datetime:
    """The greatest ``pulled_at``: one scalar, computed from the pruned column."""
    value = export_rows.agg(F.max("pulled_at")).first()[0]
    if value is None:
        raise ValueError("the export holds no rows")
    return value


def distinct_rows(export_rows: DataFrame) -> DataFrame:
    """One row per (source_file, row_number); repeated loads of a row are copies."""
    return export_rows.dropDuplicates(ROW_KEY)


def select_pull(export_rows: DataFrame, pull_at: datetime | None = None) -> DataFrame:
    """The rows of one pull (default: the latest), each sheet row once.

    A pull may span several files. The filter on ``pulled_at`` is pushed
    into the Parquet scan.
    """
    if pull_at is None:
        pull_at = latest_pull(export_rows)
    return distinct_rows(export_rows.where(F.col("pulled_at") == F.lit(pull_at)))


def parse_flags(rows: DataFrame, columns=EXPORT_FLAG_COLUMNS) -> DataFrame:
    return rows.select(*ROW_KEY, *[yes_no(c).alias(c) for c in columns])


def parse_dates(rows: DataFrame, columns=EXPORT_DATE_COLUMNS) -> DataFrame:
    return rows.select(*ROW_KEY, *[export_date(c).alias(c) for c in columns])


def derive_marital_status(rows: DataFrame) -> DataFrame:
    return rows.select(
        *ROW_KEY,
        marital_status(yes_no("is_married"), yes_no("is_widowed"),
                       yes_no("is_divorced"), yes_no("is_single")).alias("marital_status"),
    )


def normalize_export(rows: DataFrame, field_sources=MEMBER_FIELD_SOURCES) -> DataFrame:
    """Map export columns to typed member fields and drop rows without a name.

    Empty cells become NULL; text is otherwise kept byte for byte. The
    household name falls back to the full name. Flags and dates use the
    export parsers, and marital status comes from the four marital flags.
    """
    full_name = empty_to_null(F.col("full_name"))
    fields = []
    for name, kind, source in field_sources:
        if kind == "text":
            fields.append(empty_to_null(F.col(source)).alias(name))
        elif kind == "date":
            fields.append(export_date(source).alias(name))
        elif kind == "flag":
            fields.append(yes_no(source).alias(name))
        else:
            fields.append(marital_status(yes_no("is_married"), yes_no("is_widowed"),
                                         yes_no("is_divorced"), yes_no("is_single")).alias(name))
    return (
        rows.where(full_name.isNotNull())
        .select(
            "source_file", "row_number", "pulled_at",
            full_name.alias("full_name"),
            F.coalesce(empty_to_null(F.col("head_of_house_and_spouse")), full_name).alias("household_name"),
            *fields,
        )
    )
