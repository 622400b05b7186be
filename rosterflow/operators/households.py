"""Incoming households: first addresses, rosters, member overlap and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.match import is_friend
from rosterflow.schemas import ADDRESS_COLUMNS


def distinct_households(records: DataFrame) -> DataFrame:
    """One row per incoming household name with the address of its first record.

    "First" is (source_file, row_number) order, and the first record's
    address wins even when it is NULL. ``min`` over a struct is a partial
    aggregate, so a very large household is combined map-side.
    """
    first = F.min(F.struct("source_file", "row_number", *ADDRESS_COLUMNS)).alias("f")
    return records.groupBy("household_name").agg(first).select(
        "household_name", *[F.col(f"f.{c}").alias(c) for c in ADDRESS_COLUMNS],
        F.col("f.source_file").alias("first_source_file"),
        F.col("f.row_number").alias("first_row_number"),
    )


def household_rosters(records: DataFrame) -> DataFrame:
    """Member names per incoming household in export order, repeats kept."""
    ordered = F.sort_array(F.collect_list(F.struct("source_file", "row_number", "full_name")))
    return records.groupBy("household_name").agg(
        ordered.alias("_l"), F.count(F.lit(1)).alias("member_count"),
    ).select("household_name", F.col("_l.full_name").alias("member_full_names"), "member_count")


def household_overlap(records: DataFrame, members: DataFrame, households: DataFrame) -> DataFrame:
    """Shared members per (incoming household name, stored household id).

    A record and a stored non-Friend member with a household pair up when
    the record's full name equals the member's identity name. Both sides
    are first reduced to counts per (name, household), so a name shared by
    many people joins counts rather than emitting every pair.
    """
    rec = records.groupBy("full_name", "household_name").agg(F.count(F.lit(1)).alias("_r"))
    sizes = records.groupBy(F.col("household_name").alias("incoming_household_name")).agg(
        F.count(F.lit(1)).alias("incoming_size"))
    mem = (
        members.where(~is_friend() & F.col("household_id").isNotNull())
        .groupBy(F.coalesce("original_full_name", "full_name").alias("_name"), "household_id")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    pairs = (
        rec.join(mem, rec.full_name == mem._name)
        .groupBy(F.col("household_name").alias("incoming_household_name"),
                 F.col("household_id").alias("stored_household_id"))
        .agg(F.sum(F.col("_r") * F.col("_m")).alias("overlap_count"))
    )
    names = households.select(F.col("id").alias("_hid"), F.col("household_name").alias("stored_household_name"))
    return (
        pairs.join(sizes, "incoming_household_name")
        .join(names, F.col("stored_household_id") == F.col("_hid"), "left")
        .select("incoming_household_name", "stored_household_id", "stored_household_name",
                "overlap_count", "incoming_size")
    )


def detect_household_renames(overlap: DataFrame, households: DataFrame, incoming: DataFrame,
                             min_overlap: float = 0.5,
                             protect_present_names: bool = False) -> DataFrame:
    """Stored households renamed upstream, one row per stored household.

    A pair qualifies when overlap / incoming size reaches ``min_overlap``,
    the names differ and no stored household already has the incoming name.
    Each incoming name keeps its best pair (overlap, then stored name), then
    each stored household keeps its best incoming name (overlap, then
    name). With ``protect_present_names`` a stored name that still appears
    among the incoming names is never renamed.
    """
    cand = overlap.where(
        (F.col("overlap_count") / F.col("incoming_size") >= F.lit(min_overlap))
        & ~F.col("stored_household_name").eqNullSafe(F.col("incoming_household_name"))
    )
    stored_names = households.select(F.col("household_name").alias("incoming_household_name"))
    cand = cand.join(stored_names, "incoming_household_name", "left_anti")
    if protect_present_names:
        present = incoming.select(F.col("household_name").alias("stored_household_name"))
        cand = cand.join(present, "stored_household_name", "left_anti")
    by_incoming = Window.partitionBy("incoming_household_name").orderBy(
        F.desc("overlap_count"), F.asc_nulls_last("stored_household_name"), F.asc("stored_household_id"))
    by_stored = Window.partitionBy("stored_household_id").orderBy(
        F.desc("overlap_count"), F.asc("incoming_household_name"))
    best = (
        cand.withColumn("_rn", F.row_number().over(by_incoming)).where("_rn = 1")
        .withColumn("_rn", F.row_number().over(by_stored)).where("_rn = 1")
    )
    addr = incoming.select(F.col("household_name").alias("incoming_household_name"), *ADDRESS_COLUMNS)
    return best.join(addr, "incoming_household_name", "left").select(
        F.col("stored_household_id").alias("household_id"),
        F.col("stored_household_name").alias("old_name"),
        F.col("incoming_household_name").alias("new_name"),
        *ADDRESS_COLUMNS, "overlap_count", "incoming_size",
    )
