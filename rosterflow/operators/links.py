"""Following links between rows by repeated joins, each on a unique key or pre-aggregated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize


def linked_groups(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``group``, the smallest id that pairs lead to from it, directly or through others.

    Each round takes the smallest group among the neighbours and then that
    group's own group, so that long chains need few rounds. Pairs with NULL link
    nobody.
    """
    links = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = materialize(links.select(F.col(a).alias("id"), F.col(b).alias("other")).unionByName(
        links.select(F.col(b).alias("id"), F.col(a).alias("other"))).distinct())
    groups = materialize(links.groupBy("id").agg(F.least("id", F.min("other")).alias("group")))
    changed = 1
    while changed:
        near = links.join(groups.select(F.col("id").alias("other"), "group"), "other").groupBy("id").agg(F.min("group").alias("near"))
        closer = groups.join(near, "id").select("id", F.col("group").alias("before"), F.least("group", "near").alias("group"))
        above = groups.select(F.col("id").alias("group"), F.col("group").alias("top"))
        found = materialize(closer.join(above, "group", "left").select("id", "before", F.coalesce("top", "group").alias("group")))
        changed = found.where("group != before").limit(1).count()
        groups = found.drop("before")
    return groups


def last_targets(links: DataFrame, source: str, target: str) -> DataFrame:
    """Point each link at the end of the chain that it begins; links that run into a circle are left out.

    ``source`` is unique. Each round doubles the steps taken; when a round brings
    no link nearer to an end, the rest goes round in circles.
    """
    links = materialize(links.select(source, target))
    left = None
    while True:
        onward = links.select(F.col(source).alias(target), F.col(target).alias("_next"))
        joined = materialize(links.join(onward, target, "left").select(source, target, "_next"))
        open_ends = joined.where(F.col("_next").isNotNull()).count()
        if open_ends == 0:
            return joined.select(source, target)
        if open_ends == left:
            return joined.where(F.col("_next").isNull()).select(source, target)
        left = open_ends
        links = joined.select(source, F.coalesce("_next", target).alias(target))
