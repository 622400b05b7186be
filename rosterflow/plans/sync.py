"""Reconcile the stored roster with one export pull.

``SyncPlan`` holds the lazy DataFrames of one sync: normalise, fingerprint,
match, household renames and upsert, member changes, presence, inserts,
cleared edits, flags, restores and the missing list, all with one ``as_of``.
``sync_roster`` runs it and writes the next state. The match result is
persisted once, as the reviewable change set, and the upserted households
and next members are written before the steps that reuse them, so no plan
recomputes the join work and the lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import households as hh_ops
from rosterflow.operators import merge
from rosterflow.operators.match import classify_changes, match_records, stored_fingerprints
from rosterflow.operators.normalize import latest_pull, normalize_export, select_pull
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.session import materialize

CHANGE_TYPES = ["unchanged", "changed", "renamed", "new"]


class EmptyPullError(ValueError):
    """A pull with no records would flag every household; it is refused."""


@dataclass
class SyncInputs:
    export_rows: DataFrame
    members: DataFrame
    households: DataFrame
    contact_changes: DataFrame


class SyncPlan:
    """All steps of one sync as lazy DataFrames.

    ``persist`` decides how shared results are kept: ``"match"``
    checkpoints only the classified records, so later plans start from
    them instead of re-planning the parsing and matching; ``True`` also
    checkpoints the renames, upserted households and next members;
    ``False`` keeps everything lazy. Checkpoints go to the shared folder,
    so they survive a lost executor.
    """

    def __init__(self, inputs: SyncInputs, pull_at: datetime | None = None,
                 as_of: datetime | None = None, grace: timedelta = merge.ONE_HOUR,
                 min_overlap: float = 0.5, protect_present_names: bool = False,
                 persist: bool | str = False):
        self.inputs = inputs
        self.pull_at = pull_at if pull_at is not None else latest_pull(inputs.export_rows)
        self.as_of = as_of if as_of is not None else self.pull_at
        self.grace = grace
        self.min_overlap = min_overlap
        self.protect_present_names = protect_present_names
        self.persist = persist

    def _keep(self, df: DataFrame, shared: bool = False) -> DataFrame:
        if self.persist == "match":
            return materialize(df) if shared else df
        return materialize(df) if self.persist else df

    @cached_property
    def records(self) -> DataFrame:
        return normalize_export(select_pull(self.inputs.export_rows, self.pull_at))

    @cached_property
    def fingerprints(self) -> DataFrame:
        return stored_fingerprints(self.inputs.members, self.inputs.households)

    @cached_property
    def matched(self) -> DataFrame:
        return match_records(self.records, self.fingerprints)

    @cached_property
    def classified(self) -> DataFrame:
        return self._keep(classify_changes(self.matched), shared=True)

    @cached_property
    def incoming_households(self) -> DataFrame:
        return hh_ops.distinct_households(self.classified)

    @cached_property
    def overlap(self) -> DataFrame:
        return hh_ops.household_overlap(self.classified, self.inputs.members, self.inputs.households)

    @cached_property
    def renames(self) -> DataFrame:
        # A household whose name is already stored isn't a rename; without
        # those, few records are left to pair with stored members.
        unnamed = self.classified.join(self.inputs.households.select("household_name"), "household_name", "left_anti")
        overlap = hh_ops.household_overlap(unnamed, self.inputs.members, self.inputs.households)
        return self._keep(hh_ops.detect_household_renames(
            overlap, self.inputs.households, self.incoming_households,
            self.min_overlap, self.protect_present_names))

    @cached_property
    def renamed_households(self) -> DataFrame:
        return merge.apply_household_renames(self.inputs.households, self.renames, self.as_of)

    @cached_property
    def upserted_households(self) -> DataFrame:
        return self._keep(merge.upsert_households(self.renamed_households, self.incoming_households, self.as_of))

    @cached_property
    def changed_members(self) -> DataFrame:
        return merge.apply_member_changes(self.inputs.members, self.classified,
                                          self.upserted_households, self.as_of)

    @cached_property
    def touched_members(self) -> DataFrame:
        return merge.touch_presence(self.changed_members, self.classified, self.as_of)

    @cached_property
    def inserted_members(self) -> DataFrame:
        return merge.insert_members(self.classified, self.upserted_households, self.as_of)

    @cached_property
    def next_members(self) -> DataFrame:
        return self._keep(self.touched_members.unionByName(self.inserted_members.select(*MEMBER_COLUMNS)))

    @cached_property
    def cleared_changes(self) -> DataFrame:
        """Next contact_changes plus a ``_cleared`` marker for this run."""
        return merge.clear_synced_changes(self.inputs.contact_changes, self.changed_members, self.as_of)

    @cached_property
    def presence(self) -> DataFrame:
        return merge.household_presence(self.next_members, self.as_of, self.grace)

    @cached_property
    def flagged(self) -> DataFrame:
        return merge.flag_moveouts(self.upserted_households, self.presence)

    @cached_property
    def restored(self) -> DataFrame:
        return merge.restore_households(self.upserted_households, self.presence)

    @cached_property
    def next_households(self) -> DataFrame:
        return merge.apply_status_changes(
            self.upserted_households, self.flagged.unionByName(self.restored), self.as_of)

    @cached_property
    def missing(self) -> DataFrame:
        return merge.missing_members(self.next_members, self.as_of, self.grace)

    @cached_property
    def inserted_households(self) -> DataFrame:
        stored = self.renamed_households.select("household_name")
        return self.incoming_households.join(stored, "household_name", "left_anti")

    def summary(self) -> DataFrame:
        return sync_summary(self)


def sync_summary(plan: SyncPlan) -> DataFrame:
    """One row of counts and sorted name lists for a sync.

    Each part is a global aggregate of one row; they are stacked and folded
    into one row by a second global aggregate, so no join is needed.
    """
    c = plan.classified
    updated = F.col("change_type").isin("changed", "renamed")
    parts = [
        c.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("match_pass") == 1).alias("matched_pass1"),
            F.count_if(F.col("match_pass") == 2).alias("matched_pass2"),
            *[F.count_if(F.col("change_type") == t).alias(t) for t in CHANGE_TYPES],
            F.count_distinct(F.when(updated, F.col("member_id"))).alias("members_updated"),
            F.count_distinct("member_id").alias("members_seen"),
        ),
        plan.renames.agg(
            F.count(F.lit(1)).alias("households_renamed"),
            F.sort_array(F.collect_list(F.struct(F.col("old_name").alias("old"),
                                                 F.col("new_name").alias("new")))).alias("renamed_households"),
        ),
        plan.inserted_households.agg(F.count(F.lit(1)).alias("households_inserted")),
        plan.flagged.agg(F.count(F.lit(1)).alias("households_flagged"),
                         F.sort_array(F.collect_list("household_name")).alias("flagged_households")),
        plan.restored.agg(F.count(F.lit(1)).alias("households_restored"),
                          F.sort_array(F.collect_list("household_name")).alias("restored_households")),
        plan.missing.agg(F.count(F.lit(1)).alias("missing_members")),
        plan.cleared_changes.agg(F.count_if("_cleared").alias("contact_changes_cleared")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    counts = ["records", "matched_pass1", "matched_pass2", *CHANGE_TYPES, "members_updated",
              "members_seen", "households_renamed", "households_inserted", "households_flagged",
              "households_restored", "missing_members", "contact_changes_cleared"]
    lists = ["renamed_households", "flagged_households", "restored_households"]
    return stacked.agg(
        *[F.max(k).cast("long").alias(k) for k in counts],
        *[F.first(k, ignorenulls=True).alias(k) for k in lists],
    )


SUMMARY_COLUMNS = [
    "records", "matched_pass1", "matched_pass2", "unchanged", "changed", "renamed", "new",
    "members_updated", "members_seen", "households_renamed", "households_inserted",
    "households_flagged", "households_restored", "missing_members", "contact_changes_cleared",
    "renamed_households", "flagged_households", "restored_households",
]


def write_change_set(classified: DataFrame, path: str) -> DataFrame:
    """Write classified records split by change type and read them back."""
    classified.write.mode("overwrite").partitionBy("change_type").parquet(path)
    return classified.sparkSession.read.parquet(path)


def change_set_counts(changes: DataFrame) -> DataFrame:
    """Rows per change type, all four types listed."""
    counts = changes.agg(*[F.count_if(F.col("change_type") == t).alias(t) for t in CHANGE_TYPES])
    stack = ", ".join(f"'{t}', `{t}`" for t in CHANGE_TYPES)
    return counts.selectExpr(f"stack({len(CHANGE_TYPES)}, {stack}) as (change_type, rows)")


@dataclass
class SyncOutcome:
    path: str
    summary: DataFrame
    members: DataFrame
    households: DataFrame
    contact_changes: DataFrame


def sync_roster(spark: SparkSession, inputs: SyncInputs, out: str, pull_at: datetime | None = None,
                as_of: datetime | None = None, grace: timedelta = merge.ONE_HOUR,
                max_flagged_fraction: float | None = None,
                protect_present_names: bool = False) -> SyncOutcome:
    """Run one sync and write its next state under ``out``.

    Written, in order: the change set (``changes``, split by change type)
    and detected renames; the next ``households``, ``members`` and
    ``contact_changes``; the ``missing_members`` report; and last the
    one-row ``summary``, whose presence marks a complete run. A pull with
    no records is refused before anything is written. With
    ``max_flagged_fraction`` a run that would flag more than that share of
    households fails before the tables are written.
    """
    plan = SyncPlan(inputs, pull_at=pull_at, as_of=as_of, grace=grace,
                    protect_present_names=protect_present_names)
    # A record exists exactly when a row of the pull has a non-empty name;
    # checking the raw rows is a pushed-down scan with no shuffle.
    named = inputs.export_rows.where(
        (F.col("pulled_at") == F.lit(plan.pull_at)) & F.col("full_name").isNotNull() & (F.col("full_name") != ""))
    if named.limit(1).count() == 0:
        raise EmptyPullError(f"pull {plan.pull_at} has no records; nothing written")
    plan.classified = write_change_set(classify_changes(plan.matched), f"{out}/changes")
    plan.incoming_households = materialize(plan.incoming_households)
    plan.renames.write.mode("overwrite").parquet(f"{out}/household_renames")
    plan.renames = spark.read.parquet(f"{out}/household_renames")
    plan.upserted_households = materialize(plan.upserted_households)
    # Next members are written and re-read before presence, flags and the
    # missing list use them.
    members_path = f"{out}/members"
    plan.next_members.write.mode("overwrite").parquet(members_path)
    plan.next_members = spark.read.parquet(members_path)
    # The tables and the summary both need these; each is found once.
    plan.presence = materialize(plan.presence)
    plan.flagged, plan.restored = materialize(plan.flagged), materialize(plan.restored)
    if max_flagged_fraction is not None:
        total = plan.upserted_households.count()
        flagged = plan.flagged.count()
        if total and flagged > max_flagged_fraction * total:
            raise ValueError(f"sync would flag {flagged} of {total} households; refused")
    plan.next_households.write.mode("overwrite").parquet(f"{out}/households")
    plan.cleared_changes = materialize(plan.cleared_changes)
    plan.cleared_changes.drop("_cleared").write.mode("overwrite").parquet(f"{out}/contact_changes")
    plan.missing.write.mode("overwrite").parquet(f"{out}/missing_members")
    plan.missing = spark.read.parquet(f"{out}/missing_members")
    sync_summary(plan).write.mode("overwrite").parquet(f"{out}/summary")
    return SyncOutcome(
        path=out,
        summary=spark.read.parquet(f"{out}/summary").select(*SUMMARY_COLUMNS),
        members=spark.read.parquet(members_path),
        households=spark.read.parquet(f"{out}/households"),
        contact_changes=spark.read.parquet(f"{out}/contact_changes"),
    )
