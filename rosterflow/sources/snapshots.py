"""Dated backups of the stored tables, each with a row-count manifest."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"


def backup_path(root: str, backup_date: date, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{backup_date.isoformat()}"
    return base if table is None else f"{base}/{table}"


def write_snapshot(tables: dict[str, DataFrame], root: str, backup_date: date) -> DataFrame:
    """Write every table under ``<root>/<date>/<table>`` and the manifest last.

    The manifest counts the rows as written (read back from the files), plus
    a 'total' row. Other dates are never touched; writing a date again
    replaces that date's folders with the same content.
    """
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(backup_path(root, backup_date, name))
    counts = None
    for name in tables:
        c = spark.read.parquet(backup_path(root, backup_date, name)).agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    total = counts.agg(F.sum("row_count").alias("row_count")).select(F.lit("total").alias("table_name"), "row_count")
    manifest = counts.unionByName(total).select(
        "table_name", F.lit(backup_date).alias("backup_date"), F.col("row_count").cast("long").alias("row_count"))
    manifest.coalesce(1).write.mode("overwrite").parquet(backup_path(root, backup_date, MANIFEST))
    return spark.read.parquet(backup_path(root, backup_date, MANIFEST))


def backup_manifests(spark: SparkSession, root: str) -> DataFrame:
    """All manifests under ``root``; a backup without one does not count."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/*/{MANIFEST}")
    except AnalysisException:
        return spark.createDataFrame([], "table_name string, backup_date date, row_count long")


def read_snapshot(spark: SparkSession, root: str, as_of: date, tables: list[str]
                  ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables as of ``as_of``: each from its latest complete backup not after it.

    Returns (tables found, one row per table with snapshot_date and the
    rows read). Only the small manifest listing reaches the driver.
    """
    chosen = (backup_manifests(spark, root)
              .where(F.col("table_name").isin(*tables) & (F.col("backup_date") <= F.lit(as_of)))
              .groupBy("table_name").agg(F.max("backup_date").alias("snapshot_date")).collect())
    found = {r.table_name: spark.read.parquet(backup_path(root, r.snapshot_date, r.table_name)) for r in chosen}
    summary = None
    for r in chosen:
        s = found[r.table_name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(r.table_name).alias("table_name"), F.lit(r.snapshot_date).alias("snapshot_date"), "row_count")
        summary = s if summary is None else summary.unionByName(s)
    if summary is None:
        summary = spark.createDataFrame([], "table_name string, snapshot_date date, row_count long")
    return found, summary
