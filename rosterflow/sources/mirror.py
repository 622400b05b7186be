"""Plan a one-way mirror of a backup folder by comparing file checksums."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.exports import store_of

# Checksums are taken in Python workers, which may have no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IGNORED_DIRS = (".git", "node_modules")
IGNORED_FILES = (".DS_Store",)


def file_manifest(spark: SparkSession, path: str, side: str) -> DataFrame:
    """(side, path relative to ``path``, md5, size, modified_at) of every file below it.

    Executors read each file as a stream, so it may be of any size. Stores that
    only Spark can open hand it over as one value of 2 GiB at most. Spark skips
    empty files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    prefix = path.rstrip("/") + "/"
    columns = ["path", "length", "modificationTime"]
    try:
        for row in files.select("path").limit(1).collect():
            store_of(row["path"])
    except Exception:
        listed = files.select(*columns, F.md5("content").alias("md5"))
    else:
        def checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sums = []
                for place in batch["path"]:
                    store, place = store_of(place)
                    with store.open_input_file(place) as file:
                        digest = hashlib.md5()
                        while block := file.read(1 << 22):
                            digest.update(block)
                        sums.append(digest.hexdigest())
                yield batch.assign(md5=sums)

        listed = files.select(*columns).mapInPandas(checksums, "path string, length long, modificationTime timestamp, md5 string")
    below = F.substr("path", F.locate(prefix, F.col("path")) + F.lit(len(prefix)))
    return listed.select(F.lit(side).alias("side"), below.alias("path"), "md5", F.col("length").alias("size"),
                         F.col("modificationTime").alias("modified_at"))


def plan_mirror(files: DataFrame, ignored_dirs: Sequence[str] = IGNORED_DIRS,
                ignored_files: Sequence[str] = IGNORED_FILES) -> DataFrame:
    """Label each source file 'created', 'updated' or 'skip' against the target.

    A target without a checksum counts as different. Target-only files are
    neither listed nor touched. Ignored paths have a segment in
    ``ignored_dirs`` or a last segment in ``ignored_files``.
    """
    parts = F.split(F.col("path"), "/")
    ignored = F.exists(parts, lambda s: s.isin(*ignored_dirs)) | F.element_at(parts, -1).isin(*ignored_files)
    src = files.where((F.col("side") == "source") & ~ignored).dropDuplicates(["path"])
    tgt = files.where(F.col("side") == "target").dropDuplicates(["path"]).select(
        "path", F.col("md5").alias("_tmd5"), F.lit(True).alias("_t"))
    j = src.join(tgt, "path", "left")
    action = (F.when(F.col("_t").isNull(), F.lit("created"))
              .when(F.col("_tmd5").isNull() | ~F.col("_tmd5").eqNullSafe(F.col("md5")), F.lit("updated"))
              .otherwise(F.lit("skip")))
    return j.select("path", action.alias("action"), "size")


def mirror_action_counts(plan: DataFrame) -> DataFrame:
    """Files per action, every action listed."""
    counts = plan.agg(*[F.count_if(F.col("action") == a).alias(a) for a in ("created", "updated", "skip")])
    return counts.selectExpr("stack(3, 'created', created, 'updated', updated, 'skip', skip) as (action, files)")
