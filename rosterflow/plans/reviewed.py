"""Apply a saved change set once people have reviewed it.

Days may pass between saving and applying, and others go on editing the roster.
The set therefore holds the fingerprint and name of every matched member as
they were; a change whose member has become another since is refused.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.match import match_records, stored_fingerprints
from rosterflow.operators.review import sync_conflicts
from rosterflow.plans.sync import SyncInputs, SyncPlan, write_change_set
from rosterflow.schemas import HOUSEHOLD_COLUMNS, MEMBER_COLUMNS, MEMBER_FIELDS
from rosterflow.session import materialize
from rosterflow.sources.tables import write_table

RECORD = ["source_file", "row_number"]


def save_for_review(plan: SyncPlan, path: str) -> DataFrame:
    """Write a pull's classified records with the state of the members that they matched."""
    state = plan.fingerprints.select(F.col("id").alias("member_id"), F.col("match_full_name").alias("stored_name"))
    return write_change_set(plan.classified.join(state, "member_id", "left"), path)


def apply_reviewed_changes(saved: DataFrame, approved: DataFrame, inputs: SyncInputs, out: str,
                           as_of: datetime | None = None) -> DataFrame:
    """Write the next members and households with the approved changes that still hold; an outcome for each change.

    ``saved`` comes from ``save_for_review``, ``approved`` has the source_file
    and row_number of approved records, and ``inputs`` are the tables as they
    are now. A change is 'not approved'; or in 'conflict', when another record of
    the pull had the better claim to its member; or 'stale', when the member has
    changed or gone since, or a new person has been stored meanwhile; or else
    'applied'. Households are renamed and added as applied records need them.
    Applying a set again applies nothing.
    """
    changes = saved.where(F.col("change_type") != "unchanged")
    now = materialize(stored_fingerprints(inputs.members, inputs.households))
    current = now.select(F.col("id").alias("member_id"), F.col("h").alias("_h"), F.col("match_full_name").alias("_name"))
    fresh = changes.where(F.col("change_type") == "new").select(*RECORD, "full_name", "household_name", *MEMBER_FIELDS)
    known = match_records(fresh, now).where(F.col("member_id").isNotNull()).select(*RECORD, F.lit(True).alias("_known"))
    flags = [approved.select(*RECORD).distinct().withColumn("_approved", F.lit(True)),
             sync_conflicts(saved).select(*RECORD, F.lit(True).alias("_lost")), known]
    judged = changes.join(current, "member_id", "left")
    for flag in flags:
        judged = judged.join(flag, RECORD, "left")
    same = F.col("_h").eqNullSafe(F.col("stored_h")) & F.col("_name").eqNullSafe(F.col("stored_name")) & F.col("_h").isNotNull()
    outcome = (F.when(F.col("_approved").isNull(), "not approved").when(F.col("_lost"), "conflict")
               .when(F.col("_known") | (F.col("member_id").isNotNull() & ~same), "stale").otherwise("applied"))
    judged = materialize(judged.withColumn("outcome", outcome).select(*saved.columns, "outcome"))
    pulled_at = saved.agg(F.max("pulled_at")).first()[0]
    plan = SyncPlan(inputs, pull_at=pulled_at, as_of=as_of, persist=True)
    plan.classified = judged.where("outcome = 'applied'").drop("outcome")
    write_table(plan.changed_members.unionByName(plan.inserted_members.select(*MEMBER_COLUMNS)), out, "members")
    write_table(plan.upserted_households.select(*HOUSEHOLD_COLUMNS), out, "households")
    return judged.select(*RECORD, "change_type", "member_id", "outcome")
