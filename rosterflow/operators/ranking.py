"""Distributed ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a global order without a single-task window.

    The rows are range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` and the partition's
    offset from a per-partition count. The tagged rows are checkpointed so
    both passes see the same partitioning. Only the per-partition counts,
    bounded by the partition count, are broadcast.
    """
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base"))
    offsets = counts.select(
        "_pid", "_base",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_mono") - F.col("_base") + 1).alias(name), *df.columns)


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the ``value`` of the row just before each row within its
    ``keys`` group in ``order`` (NULL for the first), and ``_has_prev``.

    Rows get global positions (range-partitioned, so one large group spreads
    over many tasks) and each row joins the row one position earlier; the
    join key is unique, so it cannot skew.
    """
    pos = with_position(df, [F.col(c) for c in keys + order], "_pos")
    prev = pos.select((F.col("_pos") + 1).alias("_pos"), *[F.col(k).alias(f"_pk_{k}") for k in keys],
                      F.col(value).alias(name))
    j = pos.join(prev, "_pos", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"_pk_{k}").eqNullSafe(F.col(k))
    return j.select(*df.columns, F.when(same, F.col(name)).alias(name), same.alias("_has_prev"))


def latest_before(rows: DataFrame, events: DataFrame, key: str, order: list[str], values: list[str], within: Column) -> DataFrame:
    """Add the ``values`` of the last of ``events`` before each row that has its ``key``, NULL if there is none.

    Both have ``key`` and ``order``; an event in the same place as a row comes
    after it. ``within`` cuts the order into slices, such as days. A key with
    very many rows is spread over its slices, and only the last event of each
    slice is carried on to the next ones. They are merged in by the executors,
    not broadcast, so calling this repeatedly sends nothing to the driver.
    """
    names = [c for c in rows.columns if c not in (key, *order)]
    both = rows.select(key, *order, F.struct(*names).alias("_row"), F.lit(None).alias("_event")).unionByName(
        events.select(key, *order, F.lit(None).alias("_row"), F.struct(*values).alias("_event"))).withColumn("_slice", within)
    inside = Window.partitionBy(key, "_slice").orderBy(*order, F.col("_event").isNotNull())
    both = both.withColumn("_last", F.last("_event", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    happened = F.when(F.col("_event").isNotNull(), F.struct(*order))
    ends = both.groupBy(key, "_slice").agg(F.max_by("_event", happened).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col(key).alias("_key"), F.col("_slice").alias("_of"), F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = both.where(F.col("_row").isNotNull()).join(
        carried.hint("merge"), F.col(key).eqNullSafe(F.col("_key")) & F.col("_slice").eqNullSafe(F.col("_of")), "left")
    last = F.coalesce("_last", "_carried")
    return found.select(*[F.col(c) if c in (key, *order) else F.col(f"_row.{c}").alias(c) for c in rows.columns],
                        *[last[v].alias(v) for v in values])
