"""Loading stored tables from a folder of Parquet files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


class Tables:
    """Lazy access to the stored tables of one folder, each read once."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, {**self._cache, **tables})
