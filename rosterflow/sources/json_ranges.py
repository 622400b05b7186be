"""Read the records of large JSON files by many tasks at once.

A JSON array has no line ends to split at, and a bracket may be text. But
whether a place lies inside text only depends on how many quotes come before
it, and how deep it lies on how many brackets. One pass counts both in each
byte range, for either way that the range may begin; sums over the ranges of a
file then tell how each really begins, and a second pass cuts out its records.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.session import materialize
from rosterflow.sources.exports import store_of

# Ranges are read in Python workers, which may have no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 32 << 20
#: A record that ends beyond its range is read on in steps of so many bytes.
STEP_BYTES = 1 << 20
QUOTE, BACKSLASH = 34, 92
DEPTH = np.zeros(256, np.int64)
DEPTH[[123, 91]], DEPTH[[125, 93]] = 1, -1


class DamagedDumpError(ValueError):
    """Raised when a file's brackets or quotes don't close; names the file."""


def quotes_of(data: np.ndarray, slashes: int) -> np.ndarray:
    """Where text begins or ends; ``slashes`` says how many backslashes stand right before the data."""
    slash = np.flatnonzero(data == BACKSLASH)
    quote = np.flatnonzero(data == QUOTE)
    first = slash[np.diff(slash, prepend=-2) > 1]
    last = slash[np.diff(slash, append=len(data) + 2) > 1]
    length = last - first + 1
    if len(first) and first[0] == 0:
        length[0] += slashes
    escaped = (last + 1)[length % 2 == 1]
    if slashes % 2 and (not len(first) or first[0]):
        escaped = np.append(escaped, 0)
    return quote[~np.isin(quote, escaped)]


def brackets_of(data: np.ndarray, quotes: np.ndarray, inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where brackets outside of text stand, and whether each opens (1) or closes (-1)."""
    at = np.flatnonzero(DEPTH[data])
    at = at[(np.searchsorted(quotes, at) + inside) % 2 == 0]
    return at, DEPTH[data[at]]


def _slashes_before(file, start: int) -> int:
    n = 0
    while start - n > 0:
        file.seek(start - n - 1)
        if file.read(1) != b"\\":
            break
        n += 1
    return n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            store, place = store_of(path)
            with store.open_input_file(place) as file:
                slashes = _slashes_before(file, start)
                file.seek(start)
                data = np.frombuffer(file.read(end - start), np.uint8)
                file.seek(0)
                head = file.read(1024).lstrip(b"\xef\xbb\xbf \t\r\n")[:1]
            quotes = quotes_of(data, slashes)
            rows.append((path, start, end, 1 + (head == b"{"), len(quotes), *(int(brackets_of(data, quotes, p)[1].sum()) for p in (False, True))))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "start", "end", "level", "quotes", "rise", "rise_inside"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end, level, inside, depth in zip(*(c.to_pylist() for c in batch.columns)):
            store, place = store_of(path)
            with store.open_input_file(place) as file:
                slashes = _slashes_before(file, start)
                file.seek(start)
                content = file.read(end - start)
                while True:
                    data = np.frombuffer(content, np.uint8)
                    at, change = brackets_of(data, quotes_of(data, slashes), inside)
                    after = depth + np.cumsum(change)
                    opens = at[(change > 0) & (after == level + 1)]
                    closes = at[(change < 0) & (after == level)]
                    opens = opens[(opens < end - start) & (data[opens] == ord("{"))]
                    closes = closes[data[closes] == ord("}")]
                    first = np.searchsorted(closes, opens)
                    if not len(opens) or first[-1] < len(closes):
                        break
                    more = file.read(max(STEP_BYTES, len(content) - (end - start)))  # twice as far each time
                    if not more:
                        raise DamagedDumpError(f"{path}: a record doesn't end")
                    content += more
            for k in range(0, len(opens), 5000):
                part = [content[a:b + 1].decode() for a, b in zip(opens[k:k + 5000], closes[first[k:k + 5000]])]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(part)), pa.array(part)], ["source_path", "record"])


def json_records(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``source_path`` and ``record``, the text of each object in the files' arrays.

    A file is one array of objects, or an object whose lists hold them. Files
    must lie in a store that Arrow can open. One whose brackets or quotes don't
    close stops the load and is named.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", start.alias("start")).select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = materialize(ranges.repartition(spread, "path", "start").mapInArrow(
        _count, "path string, start long, end long, level long, quotes long, rise long, rise_inside long"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begun = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    begun = begun.withColumn("change", F.when(F.col("inside"), F.col("rise_inside")).otherwise(F.col("rise")))
    begun = begun.withColumn("depth", F.coalesce(F.sum("change").over(before), F.lit(0)))
    open_files = begun.groupBy("path").agg(F.sum("change").alias("depth"), (F.sum("quotes") % 2).alias("open")).where("depth != 0 OR open != 0")
    for row in open_files.limit(1).collect():
        raise DamagedDumpError(f"{row['path']}: brackets or quotes don't close")
    return begun.select("path", "start", "end", "level", "inside", "depth").repartition(spread, "path", "start").mapInArrow(
        _cut, "source_path string, record string")
