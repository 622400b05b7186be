"""Allow and block rules for web addresses, matched by hashed expressions.

An address is expanded into expressions: each suffix of its host with each
leading folder of its path. Rules are joined on the first four bytes of an
expression's digest, then the whole digest and the rest of the rule's path are
confirmed, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of a hexadecimal digest that make the short join key.
SHORT = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains, for paths that start with its own. The
    longest fitting rule decides; of equal ones, a block. Without one, ``rule``
    is NULL and the verdict is ``otherwise``. An address that is NULL or has no
    ``://`` has an empty host and path. Rules with a NULL are ignored, and
    columns of pages other than ``page_id`` and ``url`` are too.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).fillna("", ["host", "path"])
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    rules = rules.select("host", "path", "verdict").dropna().select(
        F.sha2(F.concat("host", folder), 256).alias("digest"), F.col("path").alias("start"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), (F.col("verdict") == "block").alias("blocks"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found"),
        F.size(F.split("host", r"\.")).alias("labels"), F.size(F.split("path", "/")).alias("folders"))
    # No expression is longer than the longest rule, which keeps hostile addresses short.
    labels, folders = (n or 0 for n in rules.agg(F.max("labels"), F.max("folders")).first())

    parts, steps = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                           lambda n: F.concat_ws(".", F.slice(parts, F.size(parts) - n + 1, n)))
    leading = F.transform(F.sequence(F.lit(1), F.least(F.size(steps), F.lit(max(folders, 1)))),
                          lambda n: F.when(n == 1, "").otherwise(F.concat(F.concat_ws("/", F.slice(steps, 1, n - 1)), F.lit("/"))))
    expressions = (pages.select("host", "path").distinct()
                   .select("host", "path", F.explode(suffixes).alias("suffix"), leading.alias("leading"))
                   .select("host", "path", "suffix", F.explode("leading").alias("folder"))
                   .select("host", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("whole")))
    short = F.substring("digest", 1, SHORT)
    found = (expressions.withColumn("short", F.substring("whole", 1, SHORT))
             .join(rules.select(short.alias("short"), "digest", "start", "found"), "short")
             .where((F.col("digest") == F.col("whole")) & F.startswith("path", "start"))
             .groupBy("host", "path").agg(F.max("found").alias("found")))
    return (pages.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))
