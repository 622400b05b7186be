"""JSON table dumps and JSON-array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.sources.json_ranges import RANGE_BYTES, json_records


def _as_text(schema: T.StructType) -> T.StructType:
    """The schema with timestamps and dates read as text, cast afterwards.

    Casting accepts ISO-8601 with any fraction of a second and a zone
    suffix, which a fixed reader pattern would not.
    """
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.TimestampType, T.DateType)) else f.dataType)
        for f in schema.fields])


def _typed(df: DataFrame, schema: T.StructType, prefix: str = "") -> list:
    return [F.col(prefix + f.name).cast(f.dataType).alias(f.name) for f in schema.fields]


def load_json_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load tables dumped as one JSON array per file, bare or as {"snapshot": [...]}.

    Both shapes may sit in the same folder; ``source_path`` names each
    row's file. Each file is parsed whole (a JSON array cannot be split),
    and files are spread over tasks. A damaged file stops the load and is named.
    """
    text = _as_text(schema)
    wrapped = T.StructType(text.fields + [T.StructField("snapshot", T.ArrayType(text))])
    raw = spark.read.schema(wrapped).option("multiLine", True).option("mode", "FAILFAST").json(path).withColumn(
        "source_path", F.input_file_name())
    bare = raw.where(F.col("snapshot").isNull()).select("source_path", *_typed(raw, schema))
    inner = raw.where(F.col("snapshot").isNotNull()).select(
        "source_path", F.inline("snapshot")).select("source_path", *_typed(raw, schema))
    return bare.unionByName(inner)


def load_large_json_dump(spark: SparkSession, path: str, schema: T.StructType, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Like ``load_json_dump``, but each file is read by as many tasks as it has ranges of ``range_bytes``.

    For files of many GB in a store that Arrow can open.
    """
    rows = json_records(spark, path, range_bytes)
    return rows.select("source_path", F.from_json("record", _as_text(schema), {"mode": "FAILFAST"}).alias("r")).select(
        "source_path", *_typed(rows, schema, "r."))


def expand_records(df: DataFrame, column: str, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """One row per element of a JSON array of records held in ``column``.

    NULL or empty arrays give no rows; ``keep`` columns of the outer row are
    carried onto each element.
    """
    keep = keep or []
    arr = F.from_json(F.col(column), T.ArrayType(_as_text(schema)))
    return df.select(*keep, F.inline(arr)).select(*keep, *_typed(df, schema))
