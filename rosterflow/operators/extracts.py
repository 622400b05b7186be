"""Files from which each permission level reads only the rows that it may see.

Every row is written once, in the folder of the most permissive level that may
see it. A viewer reads the folders of their own level and of those below, so
Spark never opens the files of stricter rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.access import MAX_LEVEL
from rosterflow.schemas import ROLE_LEVELS

#: Folders are named after this column; 0 holds rows that nobody may see.
OPEN_TO = "open_to_level"


def write_extract(rows: DataFrame, limit: Column, path: str) -> DataFrame:
    """Write ``rows`` by the level that ``limit`` gives, and read them from there.

    Rows of one level share a few large files, however many tasks there are;
    a level that holds most rows is split over tasks. ``path`` must be new.
    """
    level = F.greatest(F.lit(0), F.least(limit, F.lit(MAX_LEVEL))).cast("int")
    placed = rows.withColumn(OPEN_TO, level).hint("rebalance", F.col(OPEN_TO))
    placed.write.partitionBy(OPEN_TO).parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def extract_for(written: DataFrame, role: str | None) -> DataFrame:
    """The rows that a viewer with this role may see; none without a known role."""
    level = ROLE_LEVELS.get(role)
    seen = F.lit(False) if level is None else F.col(OPEN_TO) >= level
    return written.where(seen).drop(OPEN_TO)
