"""Identity matching of export records against the stored roster.

Pass 1 matches the identity name; pass 2 matches (preferred name, household
name) with NULL equal to NULL. Every key points to exactly one stored member
(the greatest id), so neither join can fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.identity import fingerprint
from rosterflow.schemas import FINGERPRINT_FIELDS, MEMBER_FIELDS


def is_friend(col: str = "is_non_member"):
    """Friends are locally added people; a NULL flag means an upstream member."""
    return F.col(col).eqNullSafe(True)


def stored_fingerprints(members: DataFrame, households: DataFrame) -> DataFrame:
    """One row per non-Friend member with its fingerprint and both match keys."""
    names = households.select(F.col("id").alias("_hh_id"), F.col("household_name"))
    m = members.where(~is_friend()).select(
        "id", "household_id", "full_name", "original_full_name", *MEMBER_FIELDS)
    return (
        m.join(names, m.household_id == names._hh_id, "left")
        .select(
            "id",
            fingerprint(FINGERPRINT_FIELDS).alias("h"),
            F.coalesce("original_full_name", "full_name").alias("match_full_name"),
            "preferred_name",
            "household_name",
        )
    )


def _winner(df: DataFrame, keys: list[str]) -> DataFrame:
    # max over (id, h) keeps the greatest id per key with its fingerprint;
    # the aggregate is partial, so a hot key is combined map-side.
    return df.groupBy(*keys).agg(F.max(F.struct("id", "h")).alias("w")).select(
        *keys, F.col("w.id").alias("id"), F.col("w.h").alias("h"))


def key_index_with_hash(fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pass-1 and pass-2 indexes, each key mapped to (id, h) of one member."""
    pass1 = _winner(fingerprints, ["match_full_name"])
    pass2 = _winner(fingerprints, ["preferred_name", "household_name"])
    return pass1, pass2


def key_index(fingerprints: DataFrame) -> DataFrame:
    """Both indexes in one table, with ``pass`` telling which key is set."""
    pass1, pass2 = key_index_with_hash(fingerprints)
    null = F.lit(None).cast("string")
    return pass1.select(
        F.lit(1).alias("pass"), F.col("match_full_name").alias("full_name_key"),
        null.alias("preferred_name_key"), null.alias("household_name_key"), "id",
    ).unionByName(pass2.select(
        F.lit(2).alias("pass"), null.alias("full_name_key"),
        F.col("preferred_name").alias("preferred_name_key"),
        F.col("household_name").alias("household_name_key"), "id",
    ))


def match_records(records: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Attach ``member_id``, ``match_pass``, ``h`` and ``stored_h`` to each record.

    Records keep all their columns. Two records may match one member.
    """
    pass1, pass2 = key_index_with_hash(fingerprints)
    p1 = pass1.select(F.col("match_full_name").alias("_k1"),
                      F.col("id").alias("_id1"), F.col("h").alias("_h1"))
    p2 = pass2.select(F.col("preferred_name").alias("_kp"), F.col("household_name").alias("_kh"),
                      F.col("id").alias("_id2"), F.col("h").alias("_h2"))
    r = records.withColumn("h", fingerprint(FINGERPRINT_FIELDS))
    r = r.join(p1, r.full_name == p1._k1, "left")
    r = r.join(p2, r.preferred_name.eqNullSafe(p2._kp) & r.household_name.eqNullSafe(p2._kh), "left")
    return (
        r.withColumn("member_id", F.coalesce("_id1", "_id2"))
        .withColumn("match_pass", F.when(F.col("_id1").isNotNull(), F.lit(1))
                    .when(F.col("_id2").isNotNull(), F.lit(2)).cast("int"))
        .withColumn("stored_h", F.when(F.col("_id1").isNotNull(), F.col("_h1")).otherwise(F.col("_h2")))
        .drop("_k1", "_id1", "_h1", "_kp", "_kh", "_id2", "_h2")
    )


def classify_changes(matched: DataFrame) -> DataFrame:
    """Label each matched record unchanged, changed, renamed or new."""
    return matched.withColumn(
        "change_type",
        F.when(F.col("match_pass") == 1,
               F.when(F.col("h") == F.col("stored_h"), F.lit("unchanged")).otherwise(F.lit("changed")))
        .when(F.col("match_pass") == 2, F.lit("renamed"))
        .otherwise(F.lit("new")),
    )
