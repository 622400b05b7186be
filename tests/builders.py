"""Small made-up tables for tests: every column present, unspecified ones NULL."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

from rosterflow.schemas import (
    CONTACT_CHANGE_SCHEMA, EXPORT_COLUMNS, HOUSEHOLD_COLUMNS, MEMBER_COLUMNS, MEMBER_FIELD_TYPES,
)

UTC = timezone.utc
PULL = datetime(2026, 9, 6, 18, 0, tzinfo=UTC)
EARLIER = datetime(2026, 8, 30, 18, 0, tzinfo=UTC)

_MEMBER_TYPES = {
    **MEMBER_FIELD_TYPES,
    "lcr_last_seen_at": T.TimestampType(), "updated_at": T.TimestampType(),
    "is_non_member": T.BooleanType(), "latitude": T.DoubleType(), "longitude": T.DoubleType(),
}
MEMBER_SCHEMA = T.StructType([T.StructField(c, _MEMBER_TYPES.get(c, T.StringType())) for c in MEMBER_COLUMNS])
HOUSEHOLD_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c in ("latitude", "longitude")
                  else T.TimestampType() if c == "updated_at" else T.StringType())
    for c in HOUSEHOLD_COLUMNS])
EXPORT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("sheet", T.StringType()),
     T.StructField("row_number", T.LongType()), T.StructField("pulled_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])


def frame(spark, schema: T.StructType, rows: list[dict]):
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def members(spark, rows):
    base = {"updated_at": EARLIER, "lcr_status": "active", "is_non_member": False}
    return frame(spark, MEMBER_SCHEMA, [{**base, **r} for r in rows])


def households(spark, rows):
    base = {"updated_at": EARLIER, "activity_status": "Active"}
    return frame(spark, HOUSEHOLD_SCHEMA, [{**base, **r} for r in rows])


def export(spark, rows, pulled_at=PULL, source_file="export.xlsx"):
    base = {"source_file": source_file, "sheet": "Membership", "pulled_at": pulled_at, "received_at": pulled_at}
    out = []
    for i, r in enumerate(rows):
        out.append({**base, "row_number": i + 2, **r})
    return frame(spark, EXPORT_SCHEMA, out)


def contact_changes(spark, rows):
    base = {"changed_at": EARLIER, "changed_by": "p1", "synced_to_lcr": False}
    return frame(spark, CONTACT_CHANGE_SCHEMA, [{**base, **r} for r in rows])
