"""Jobs over a folder of stored tables for the roster, map, access, calling
and audit reports. Each takes a session and the folder holding
``<table>.parquet`` and returns a DataFrame; parameters default to the
values a weekly review uses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import access, callings, edits, extracts, map_clusters, maps, quality, reports, review, roles
from rosterflow.schemas import ASSIGNMENT_STATUSES, ROLES
from rosterflow.session import work_path
from rosterflow.sources.mirror import mirror_action_counts, plan_mirror
from rosterflow.sources.snapshots import write_snapshot
from rosterflow.sources.tables import Tables, write_table

# Reporting date used by the map and workflow reports unless given.
REVIEW_DATE = date(2026, 9, 13)
REVIEW_TIME = datetime(2026, 9, 13, tzinfo=timezone.utc)

STORED_TABLES = ["members", "households", "contact_changes", "callings", "profiles",
                 "calling_assignments", "calling_events", "visits", "tasks",
                 "ministering_assignments", "mirror_files", "export_rows"]


def member_search(spark: SparkSession, root: str, text: str | None = "mar",
                  statuses: Sequence[str] | None = None, friends: str = "include") -> DataFrame:
    return reports.search_members(Tables(spark, root)["members"], text, statuses, friends)


def household_search(spark: SparkSession, root: str, text: str | None = None,
                     statuses: Sequence[str] | None = None) -> DataFrame:
    return reports.search_households(Tables(spark, root)["households"], text, statuses)


def roster_listing(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_listing(Tables(spark, root)["members"])


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.status_distribution(t["members"], t["households"])


def migrated_statuses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.remap_statuses(t["members"], t["households"])


def status_migration_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_migration_report(Tables(spark, root)["households"])


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_statuses(Tables(spark, root)["members"])


def member_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.null_audit(Tables(spark, root)["members"])


def moveout_lists(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.moveout_review(t["members"], t["households"])


def pending_edits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.pending_contact_changes(t["contact_changes"], t["members"])


def household_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.entity_profiles(t["households"], t["members"], t["ministering_assignments"],
                                   t["visits"], t["tasks"])


def member_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.member_profiles(t["members"], t["calling_assignments"], t["callings"],
                                   t["ministering_assignments"], t["visits"], t["tasks"])


def ministering_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.ministering_roster(t["ministering_assignments"], t["members"], t["households"])


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ["members", "households", "callings", "profiles", "calling_assignments", "visits", "tasks",
             "contact_changes", "ministering_assignments"]
    return quality.check_constraints({n: t[n] for n in names})


def clerk_review(spark: SparkSession, root: str) -> DataFrame:
    """Rows needing clerk action, per section, every section listed."""
    t = Tables(spark, root)
    review = reports.moveout_review(t["members"], t["households"])
    acts = callings.calling_actions_report(t["calling_assignments"], t["callings"], t["members"])
    parts = {
        "moveout_flagged": review.where(F.col("list") == "flagged"),
        "moveout_missing": review.where(F.col("list") == "missing"),
        "pending_contact_changes": reports.pending_contact_changes(t["contact_changes"], t["members"]),
        "release": acts.where(F.col("section") == "release"),
        "sustain": acts.where(F.col("section") == "sustain"),
        "set_apart": acts.where(F.col("section") == "set_apart"),
        "constraint_violations": constraint_violations(spark, root),
    }
    out = None
    for name, df in parts.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("section"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def household_visit_recency(spark: SparkSession, root: str, as_of: date = REVIEW_DATE) -> DataFrame:
    t = Tables(spark, root)
    return maps.visit_recency(t["households"], t["visits"], as_of)


def located_points(spark: SparkSession, root: str, statuses: Sequence[str] | None = None,
                   as_of: date = REVIEW_DATE) -> DataFrame:
    t = Tables(spark, root)
    return maps.map_points(t["households"], t["visits"], t["members"], as_of, statuses)


def point_clusters(spark: SparkSession, root: str, zooms: Sequence[int] = range(8, 17)) -> DataFrame:
    return maps.cluster_points(located_points(spark, root), zooms)


def nested_point_clusters(spark: SparkSession, root: str, zooms: Sequence[int] = range(8, 17)) -> DataFrame:
    """Map clusters at each zoom, and the cluster that each joins a zoom further out."""
    points = located_points(spark, root)
    return map_clusters.nested_clusters(points.withColumnRenamed("point_id", "id"), zooms)


def point_extent(spark: SparkSession, root: str) -> DataFrame:
    return maps.map_extent(located_points(spark, root))


def leader_map(spark: SparkSession, root: str, statuses: Sequence[str] | None = None, zoom: int = 12,
               as_of: date = REVIEW_DATE) -> DataFrame:
    """Map cells for leaders; empty when no account has role level 1 to 3."""
    t = Tables(spark, root)
    leaders = t["profiles"].where(F.col("role").isin(*access.MAP_ROLES)).agg(F.count(F.lit(1))).scalar()
    points = maps.map_points(t["households"], t["visits"], t["members"], as_of, statuses, with_band=True)
    return maps.household_map(points.where(leaders > 0), zoom)


def readable_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.visible_rows(t["profiles"], {n: t[n] for n in access.READ_TABLES + ["ministering_assignments"]})


def sensitivity_filter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.filter_by_sensitivity(t["visits"], t["tasks"], t["profiles"])


def role_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write visits and tasks by permission level below ``out``, and list what each role then reads: role, table_name, row_id."""
    t, out = Tables(spark, root), out or work_path(spark, "extracts")
    listed = None
    for name, limit in (("visits", access.visit_limit()), ("tasks", access.task_limit())):
        written = extracts.write_extract(t[name], limit, f"{out.rstrip('/')}/{name}")
        for role in ROLES:
            rows = extracts.extract_for(written, role).select(
                F.lit(role).alias("role"), F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
            listed = rows if listed is None else listed.unionByName(rows)
    return listed


def viewer_tasks(spark: SparkSession, root: str, statuses: Sequence[str] = ("Not Started", "In Progress"),
                 mine: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return access.task_list(t["tasks"], t["profiles"], statuses, mine)


def viewer_visits(spark: SparkSession, root: str, start: date | None = None, end: date | None = None,
                  types: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, root)
    return access.visits_report(t["visits"], t["households"], t["profiles"], start, end, types)


def newest_visits(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return access.recent_visits(t["visits"], t["profiles"], k)


def first_bishop(profiles: DataFrame) -> str | None:
    """Id of the bishop account with the smallest id (one scalar)."""
    return profiles.where(F.col("role") == "bishop").agg(F.min("id")).first()[0]


def account_list(spark: SparkSession, root: str, viewer_id: str | None = None) -> DataFrame:
    """Accounts newest first, as the bishop (smallest id) sees them by default."""
    t = Tables(spark, root)
    return roles.list_users(t["accounts"], t["profiles"], viewer_id or first_bishop(t["profiles"]) or "")


def role_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accounts and profiles after all recorded requests about users; a decision for each request."""
    out = out or work_path(spark, "roles")
    t = Tables(spark, root)
    about_users = t["write_requests"].where(F.col("table_name").isNull())
    accounts, profiles, decisions = roles.apply_role_changes(t["accounts"], t["profiles"], about_users)
    write_table(accounts, out, "accounts")
    write_table(profiles, out, "profiles")
    return decisions


def follow_up_task_inserts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return callings.follow_up_tasks(t["visits"], t["tasks"])


def friend_promotions(spark: SparkSession, root: str, as_of: datetime = REVIEW_TIME, out: str | None = None) -> DataFrame:
    """Write households and members with the Friends' own households below ``out``; returns the promotions."""
    out = out or work_path(spark, "friends")
    t = Tables(spark, root)
    promo, households, members = edits.promote_friends(t["members"], t["households"], as_of)
    households.write.parquet(f"{out}/households")
    members.write.parquet(f"{out}/members")
    return promo


def calling_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every workflow event with its outcome and the status it led to."""
    t = Tables(spark, root)
    _, timeline, _ = callings.apply_calling_events(t["calling_assignments"], t["calling_events"], t["profiles"])
    return timeline


def next_assignments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    nxt, _, _ = callings.apply_calling_events(t["calling_assignments"], t["calling_events"], t["profiles"])
    return nxt


def interviewer_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rejected selections below ``out``; returns every assignment's selection and columns."""
    out = out or work_path(spark, "interviewers")
    encoded, rejected = callings.encode_interviewers(Tables(spark, root)["calling_assignments"])
    rejected.write.parquet(f"{out}/rejected_selections")
    return encoded


def calling_history(spark: SparkSession, root: str) -> DataFrame:
    """Current and past callings of every stored member."""
    t = Tables(spark, root)
    return callings.member_calling_history(t["calling_assignments"], t["callings"], t["members"])


def probable_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored people who are probably one person."""
    return review.duplicate_members(Tables(spark, root)["members"])


#: Tables that name members, and the column in which they do.
MEMBER_REFERENCES = {"contact_changes": "member_id", "visits": "member_id", "tasks": "member_id",
                     "ministering_assignments": "minister_member_id", "calling_assignments": "member_id"}


def merged_duplicates(spark: SparkSession, root: str, pairs: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Write members and the tables that name them with all duplicates merged; one row for each member who went.

    ``pairs`` (member_a, member_b) are those approved, by default all probable ones.
    """
    out = out or work_path(spark, "merged")
    t = Tables(spark, root)
    children = {name: (t[name], column) for name, column in MEMBER_REFERENCES.items()}
    members, report, tables = edits.merge_duplicate_groups(
        t["members"], review.duplicate_members(t["members"]) if pairs is None else pairs, children)
    once = ["minister_member_id", "household_id", "assignment_type"]
    ministering = tables["ministering_assignments"]
    tables["ministering_assignments"] = ministering.groupBy(*once).agg(
        F.min_by(F.struct(*[c for c in ministering.columns if c not in once]), "id").alias("r")).select(*once, "r.*").select(*ministering.columns)
    for name, df in {"members": members, **tables}.items():
        write_table(df, out, name)
    return report


def interviewer_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return callings.resolve_interviewers(t["calling_assignments"], t["profiles"])


def viewer_calling_queue(spark: SparkSession, root: str,
                         statuses: Sequence[str] = ASSIGNMENT_STATUSES) -> DataFrame:
    t = Tables(spark, root)
    return callings.calling_queue(t["calling_assignments"], t["callings"], t["profiles"], statuses)


def viewer_interviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return callings.pending_interviews(t["calling_assignments"], t["profiles"])


def position_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return callings.calling_directory(t["callings"], t["calling_assignments"], t["members"])


def clerk_calling_actions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return callings.calling_actions_report(t["calling_assignments"], t["callings"], t["members"])


def calling_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return callings.reconcile_callings(t["calling_assignments"], t["callings"], t["members"])


def mirror_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the plan and its files per action below ``out``; returns the plan."""
    out = out or work_path(spark, "mirror")
    plan_mirror(Tables(spark, root)["mirror_files"]).write.parquet(f"{out}/files")
    plan = spark.read.parquet(f"{out}/files")
    mirror_action_counts(plan).write.parquet(f"{out}/counts")
    return plan


def mirror_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files to create, update and skip when mirroring the backup folder."""
    return mirror_action_counts(plan_mirror(Tables(spark, root)["mirror_files"]))


def backup_tables(spark: SparkSession, root: str, out: str | None = None,
                  backup_date: date = REVIEW_DATE, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Write a dated backup of every stored table; returns its manifest."""
    out = out or work_path(spark, "backups")
    t = Tables(spark, root)
    return write_snapshot({n: t[n] for n in tables}, out, backup_date)
