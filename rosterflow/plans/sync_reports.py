"""Jobs over a folder of stored tables for each step of the roster sync.

Every function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame. Steps of one pull
default to the latest pull, with ``as_of`` equal to its ``pulled_at``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.identity import blank, display_name, fingerprint
from rosterflow.operators import merge, review
from rosterflow.operators.households import household_rosters
from rosterflow.operators.match import key_index, stored_fingerprints
from rosterflow.operators.normalize import (
    derive_marital_status, distinct_rows, latest_pull, normalize_export, parse_dates, parse_flags,
)
from rosterflow.plans.sync import (
    SUMMARY_COLUMNS, SyncInputs, SyncPlan, change_set_counts, sync_roster, write_change_set,
)
from rosterflow.schemas import FINGERPRINT_FIELDS, HOUSEHOLD_COLUMNS, MEMBER_COLUMNS
from rosterflow.session import work_path
from rosterflow.sources.tables import Tables


def sync_inputs(spark: SparkSession, root: str) -> SyncInputs:
    t = Tables(spark, root)
    return SyncInputs(t["export_rows"], t["members"], t["households"], t["contact_changes"])


def plan_for(spark: SparkSession, root: str, pull_at: datetime | None = None,
             as_of: datetime | None = None, **kw) -> SyncPlan:
    """The sync of one pull; the match result is computed once per report."""
    kw.setdefault("persist", "match")
    return SyncPlan(sync_inputs(spark, root), pull_at=pull_at, as_of=as_of, **kw)


def export_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every yes/no column of every export row as a three-valued boolean."""
    return parse_flags(distinct_rows(Tables(spark, root)["export_rows"]))


def export_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every date column of every export row parsed from its accepted formats."""
    return parse_dates(distinct_rows(Tables(spark, root)["export_rows"]))


def export_marital_status(spark: SparkSession, root: str) -> DataFrame:
    """One marital status per export row from its four marital flags."""
    return derive_marital_status(distinct_rows(Tables(spark, root)["export_rows"]))


def normalized_pull(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    """Typed member records of one pull."""
    return plan_for(spark, root, pull_at, persist=False).records


def export_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every normalised record of every pull."""
    records = normalize_export(distinct_rows(Tables(spark, root)["export_rows"]))
    return records.select("source_file", "row_number", "full_name",
                          fingerprint(FINGERPRINT_FIELDS).alias("h"))


def roster_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and match keys of every stored non-Friend member."""
    t = Tables(spark, root)
    return stored_fingerprints(t["members"], t["households"])


def roster_key_index(spark: SparkSession, root: str) -> DataFrame:
    """Both match-key indexes of the stored roster."""
    return key_index(roster_fingerprints(spark, root))


def pull_matches(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, persist=False).matched.select(
        "source_file", "row_number", "member_id", "match_pass", "h", "stored_h")


def pull_changes(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, persist=False).classified.select(
        "source_file", "row_number", "full_name", "member_id", "change_type")


def pull_household_overlap(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, persist=False).overlap


def pull_household_renames(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at).renames


def pull_households(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, persist=False).incoming_households


def pull_household_rosters(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    return household_rosters(plan_for(spark, root, pull_at, persist=False).records)


def expected_members(spark: SparkSession, root: str) -> DataFrame:
    return merge.tracked_members(Tables(spark, root)["members"])


def renamed_households_table(spark: SparkSession, root: str, pull_at: datetime | None = None,
                             as_of: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of).renamed_households


def upserted_households_table(spark: SparkSession, root: str, pull_at: datetime | None = None,
                              as_of: datetime | None = None, out: str | None = None) -> DataFrame:
    """Write the next households version below ``out`` and return it."""
    out = out or work_path(spark, "households")
    plan_for(spark, root, pull_at, as_of).upserted_households.select(*HOUSEHOLD_COLUMNS).write.parquet(f"{out}/households")
    return spark.read.parquet(f"{out}/households")


def changed_members_table(spark: SparkSession, root: str, pull_at: datetime | None = None,
                          as_of: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of).changed_members.select(*MEMBER_COLUMNS)


def presence_stamps(spark: SparkSession, root: str, pull_at: datetime | None = None,
                    as_of: datetime | None = None) -> DataFrame:
    p = plan_for(spark, root, pull_at, as_of)
    return merge.touch_presence(p.inputs.members, p.classified, p.as_of).select("id", "lcr_last_seen_at")


def new_members(spark: SparkSession, root: str, pull_at: datetime | None = None,
                as_of: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of).inserted_members


def cleared_contact_changes(spark: SparkSession, root: str, pull_at: datetime | None = None,
                            as_of: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of).cleared_changes.drop("_cleared")


def presence_counts(spark: SparkSession, root: str, pull_at: datetime | None = None,
                    as_of: datetime | None = None, grace: timedelta = merge.ONE_HOUR) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of, grace=grace).presence


def moveout_flags(spark: SparkSession, root: str, pull_at: datetime | None = None,
                  as_of: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of).flagged


def household_restores(spark: SparkSession, root: str, pull_at: datetime | None = None,
                       as_of: datetime | None = None) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of).restored


def missing_member_report(spark: SparkSession, root: str, pull_at: datetime | None = None,
                          as_of: datetime | None = None,
                          grace: timedelta = merge.ONE_HOUR) -> DataFrame:
    return plan_for(spark, root, pull_at, as_of, grace=grace).missing


def pull_summary(spark: SparkSession, root: str, pull_at: datetime | None = None,
                 as_of: datetime | None = None) -> DataFrame:
    """The sync summary of one pull, computed without writing any state.

    Its parts reuse the upserted households and next members several
    times, so those are checkpointed too.
    """
    return plan_for(spark, root, pull_at, as_of, persist=True).summary().select(*SUMMARY_COLUMNS)


def run_sync(spark: SparkSession, root: str, out: str | None = None,
             pull_at: datetime | None = None, as_of: datetime | None = None) -> DataFrame:
    """Sync one pull and write the next state; returns the summary row.

    ``out`` defaults to a new folder below the session's checkpoint folder.
    """
    out = out or work_path(spark, "sync")
    return sync_roster(spark, sync_inputs(spark, root), out, pull_at=pull_at, as_of=as_of).summary


def rerun_check(spark: SparkSession, root: str, out: str | None = None,
                pull_at: datetime | None = None) -> DataFrame:
    """Sync a pull, then classify the same pull against the written state.

    Returns rows per change type of the second run; on a consistent sync
    nothing is new and only records sharing a member show as changed.
    """
    out = out or work_path(spark, "sync-rerun")
    inputs = sync_inputs(spark, root)
    plan = SyncPlan(inputs, pull_at=pull_at)
    done = sync_roster(spark, inputs, out, pull_at=plan.pull_at)
    second = SyncPlan(SyncInputs(inputs.export_rows, done.members, done.households,
                                 done.contact_changes), pull_at=plan.pull_at)
    return change_set_counts(second.classified)


def saved_change_set(spark: SparkSession, root: str, out: str | None = None,
                     pull_at: datetime | None = None) -> DataFrame:
    """Write the pull's classified records for review; rows per change type."""
    out = out or work_path(spark, "change-set")
    classified = plan_for(spark, root, pull_at).classified
    return change_set_counts(write_change_set(classified, out))


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display and identity names recomputed by the display-name rule."""
    m = Tables(spark, root)["members"]
    original = F.when(blank(F.col("original_full_name")), F.col("full_name")).otherwise(F.col("original_full_name"))
    return m.select("id", display_name(F.col("preferred_name"), original).alias("full_name"),
                    original.alias("original_full_name"))


def lost_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of all pulls whose content the import would drop."""
    return review.import_losses(Tables(spark, root)["export_rows"])


def pull_conflicts(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    """Records of a pull whose stored member went to another record."""
    return review.sync_conflicts(plan_for(spark, root, pull_at, persist=False).classified)


def pull_field_changes(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    """Every stored value that a pull would change, old beside new."""
    p = plan_for(spark, root, pull_at, persist=False)
    return review.field_changes(p.classified, p.inputs.members, p.inputs.households)


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Each person's unchanged stretches over all pulls."""
    return review.roster_history(Tables(spark, root)["export_rows"])


def arrivals_to_review(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    """Stored people whom the records that a pull would insert may already be."""
    p = plan_for(spark, root, pull_at, persist=False)
    return review.new_arrivals(p.classified, p.inputs.members)


def contact_edit_comparison(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    """Whether a pull confirms each pending contact edit, leaves it open or overwrites it."""
    p = plan_for(spark, root, pull_at, persist=False)
    return review.contact_edit_states(p.inputs.contact_changes, p.inputs.members, p.classified, p.pull_at)


def blanked_fields(spark: SparkSession, root: str) -> DataFrame:
    """How full each member field is in each pull, and which pulls blanked one."""
    return review.blanked_columns(normalize_export(distinct_rows(Tables(spark, root)["export_rows"])))


def values_to_recover(spark: SparkSession, root: str, pull_at: datetime | None = None) -> DataFrame:
    """Earlier values of the dates and flags that a pull would blank."""
    rows = Tables(spark, root)["export_rows"]
    return review.recovered_values(rows, pull_at if pull_at is not None else latest_pull(rows))
