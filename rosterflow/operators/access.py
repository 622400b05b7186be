"""Per-viewer extracts under the read and write policies.

These are filters that produce what each account may see; they are not a
security boundary against anyone who can read the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.identity import lookup
from rosterflow.schemas import ROLE_LEVELS, SENSITIVITY_LEVELS

MAX_LEVEL = max(ROLE_LEVELS.values())
MAP_ROLES = [r for r, lvl in ROLE_LEVELS.items() if lvl <= 3]


def role_level(role: Column) -> Column:
    """Permission level of a role; NULL for a missing or unknown role."""
    return lookup(role, ROLE_LEVELS).cast("int")


def viewers(profiles: DataFrame) -> DataFrame:
    """Accounts with a known role and their level."""
    return profiles.select(F.col("id").alias("viewer_id"), "role", F.col("org").alias("viewer_org"),
                           role_level(F.col("role")).alias("level")).where(F.col("level").isNotNull())


def _seen_by_levels(rows: DataFrame, limit: Column) -> DataFrame:
    """Expand each row to the viewer levels allowed to see it (1..limit).

    Levels stop at the highest role level, so the expansion is at most
    five rows per row and the join to viewers is an equi-join on level.
    """
    capped = F.least(limit, F.lit(MAX_LEVEL))
    levels = F.when(capped >= 1, F.sequence(F.lit(1), capped)).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("level", F.explode(levels))


def visit_limit() -> Column:
    """Most permissive level that may see a visit: the stricter of its level
    and sensitivity marker; private visits are the bishop's alone."""
    lvl = F.coalesce(F.col("permission_level"), F.lit(1))
    sens = F.coalesce(lookup(F.col("sensitivity"), SENSITIVITY_LEVELS), F.lit(1))
    return F.when(F.col("private_to_bishop").eqNullSafe(True), F.lit(1)).otherwise(F.least(lvl, sens))


def task_limit() -> Column:
    """A task's level; NULL means bishop only."""
    return F.coalesce(F.col("permission_level"), F.lit(1))


def visible_visits(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """(viewer_id, visit columns) for every visit each viewer may see."""
    v = viewers(profiles)
    return _seen_by_levels(visits, visit_limit()).join(v, "level").drop("level")


def visible_tasks(tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    v = viewers(profiles)
    return _seen_by_levels(tasks, task_limit()).join(v, "level").drop("level")


def filter_by_sensitivity(visits: DataFrame, tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    vv = visible_visits(visits.select("id", "permission_level", "sensitivity", "private_to_bishop"), profiles)
    vt = visible_tasks(tasks.select("id", "permission_level"), profiles)
    return vv.select("viewer_id", F.lit("visits").alias("table_name"), F.col("id").alias("row_id")).unionByName(
        vt.select("viewer_id", F.lit("tasks").alias("table_name"), F.col("id").alias("row_id")))


def task_list(tasks: DataFrame, profiles: DataFrame,
              statuses: Sequence[str] = ("Not Started", "In Progress"), mine: bool = False,
              member_id: str | None = None, household_id: str | None = None,
              org: str | None = None) -> DataFrame:
    """Per viewer, visible tasks in ``statuses``, optionally only one member's,
    one household's or one organisation's, or only the viewer's own."""
    t = tasks.where(F.col("status").isin(*statuses))
    if member_id is not None:
        t = t.where(F.col("member_id") == member_id)
    if household_id is not None:
        t = t.where(F.col("household_id") == household_id)
    if org is not None:
        t = t.where(F.col("task_org") == org)
    t = t.select("id", "permission_level", "status", "priority", "due_date", "assigned_to", "assign_to_bishopric")
    seen = visible_tasks(t, profiles)
    if mine:
        seen = seen.where((F.col("assigned_to") == F.col("viewer_id"))
                          | (F.col("assign_to_bishopric").eqNullSafe(True)
                             & F.col("role").isin("bishop", "bishopric")))
    return seen.select("viewer_id", F.col("id").alias("task_id"), "status", "priority", "due_date")


def visits_report(visits: DataFrame, households: DataFrame, profiles: DataFrame,
                  start: date | None = None, end: date | None = None,
                  types: Sequence[str] | None = None) -> DataFrame:
    v = visits
    if start is not None:
        v = v.where(F.col("visit_date") >= F.lit(start))
    if end is not None:
        v = v.where(F.col("visit_date") <= F.lit(end))
    if types:
        v = v.where(F.col("visit_type").isin(*types))
    h = households.select(F.col("id").alias("_hid"), "household_name")
    v = v.join(h, F.col("household_id") == F.col("_hid"), "left")
    return visible_visits(v, profiles).select(
        "viewer_id", F.col("id").alias("visit_id"), "visit_date", "visit_type", "household_name",
        "member_names", "follow_up_required", "follow_up_status")


def recent_visits(visits: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Each viewer's k newest visible visits.

    Viewers of one permission level see the same visits, so visits are
    ranked once per level and only k of each level meet the viewers.
    ``row_number() <= k`` lets Spark keep k rows per level in each partition
    before the shuffle.
    """
    seen = _seen_by_levels(visits.select("id", "visit_date", "created_at", "permission_level",
                                         "sensitivity", "private_to_bishop"), visit_limit())
    w = Window.partitionBy("level").orderBy(F.desc("visit_date"), F.desc("created_at"), F.desc("id"))
    newest = seen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return newest.join(viewers(profiles), "level").select(
        "viewer_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("visit_id"), "visit_date")


READ_TABLES = ["members", "households", "callings", "calling_assignments", "visits", "tasks",
               "contact_changes"]


def visible_rows(profiles: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per viewer and table, how many rows the read policies let them see.

    Every account may read the shared tables; ministering needs a profile;
    a profile sees only its own row; the map needs role level 1 to 3.
    Counts are computed once per table and joined to the viewers by table
    name, so no viewer-by-row product is formed.
    """
    counts = None
    for name in READ_TABLES + ["ministering_assignments"]:
        c = tables[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        counts = c if counts is None else counts.unionByName(c)
    hh = tables["households"]
    located = hh.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = counts.unionByName(located.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("map").alias("table_name"), "n"))
    names = READ_TABLES + ["ministering_assignments", "map", "profiles"]
    v = profiles.select(F.col("id").alias("viewer_id"), "role",
                        F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    own = profiles.groupBy(F.col("id").alias("viewer_id")).agg(F.count(F.lit(1)).alias("own"))
    out = v.join(F.broadcast(counts), "table_name", "left").join(own, "viewer_id", "left")
    count = (F.when(F.col("table_name") == "profiles", F.col("own"))
             .when(F.col("table_name") == "map",
                   F.when(F.col("role").isin(*MAP_ROLES), F.col("n")).otherwise(F.lit(0)))
             .otherwise(F.col("n")))
    return out.select("viewer_id", "table_name", F.coalesce(count, F.lit(0)).cast("long").alias("visible_count"))


# Write policies: who may run each command on each table. Either the roles
# listed, or every account with a profile whatever its role, or every
# signed-in account. Tables or commands absent here are denied.
ANY_ACCOUNT = ("any account",)
ANY_PROFILE = ("any profile",)
FRIEND_MANAGERS = ("bishop", "bishopric", "exec_sec", "ward_clerk")
WRITE_POLICIES = {
    ("bishop_notes", "INSERT"): ("bishop",),
    ("bishop_notes", "UPDATE"): ("bishop",),
    ("bishop_notes", "DELETE"): ("bishop",),
    ("leadership_notes", "INSERT"): ("bishop", "rs_president", "eq_president"),
    ("calling_assignments", "INSERT"): ANY_PROFILE,
    ("calling_assignments", "UPDATE"): ANY_PROFILE,
    ("calling_assignments", "DELETE"): ANY_PROFILE,
    ("callings", "INSERT"): ANY_PROFILE,
    ("callings", "UPDATE"): ANY_PROFILE,
    ("households", "INSERT"): ANY_ACCOUNT,
    ("households", "UPDATE"): ANY_ACCOUNT,
    ("contact_changes", "INSERT"): ANY_PROFILE,
    ("contact_changes", "UPDATE"): ANY_PROFILE,
    ("members", "INSERT"): ANY_ACCOUNT,
    ("members", "UPDATE"): ANY_ACCOUNT,
    ("ministering_assignments", "INSERT"): ANY_PROFILE,
    ("ministering_assignments", "UPDATE"): ANY_PROFILE,
    ("ministering_assignments", "DELETE"): ANY_PROFILE,
    ("profiles", "UPDATE"): ANY_ACCOUNT,
    ("tasks", "INSERT"): ANY_ACCOUNT,
    ("visits", "INSERT"): ANY_ACCOUNT,
    ("friends", "INSERT"): FRIEND_MANAGERS,
    ("friends", "UPDATE"): FRIEND_MANAGERS,
    ("friends", "DELETE"): FRIEND_MANAGERS,
}


def policy_table(spark, policies: dict = WRITE_POLICIES) -> DataFrame:
    rows = [(t, c, list(allowed)) for (t, c), allowed in policies.items()]
    return spark.createDataFrame(rows, "table_name string, command string, allowed array<string>")


def authorize_changes(changes: DataFrame, profiles: DataFrame, accounts: DataFrame | None = None,
                      policies: DataFrame | None = None) -> DataFrame:
    """Label each write ``allowed`` or ``denied`` with the reason.

    ``changes`` has change_id, table_name, command, actor_id and, for
    profile updates, row_id. ``accounts`` are the signed-in people, by
    default those with a profile. A policy lists roles or is open to every
    profile or account; a profile may only update its own row. No policy
    means denied.
    """
    policies = policies if policies is not None else policy_table(changes.sparkSession)
    people = profiles.select("id", "role", F.lit(True).alias("_profile"))
    actors = (profiles if accounts is None else accounts).select("id").join(people, "id", "left").select(
        F.col("id").alias("actor_id"), "role", "_profile", F.lit(True).alias("_account"))
    c = changes.drop("role").join(actors, "actor_id", "left").join(F.broadcast(policies), ["table_name", "command"], "left")
    open_to = F.array_contains("allowed", F.lit(ANY_ACCOUNT[0])) | (
        F.col("_profile").isNotNull() & F.array_contains("allowed", F.lit(ANY_PROFILE[0])))
    permitted = open_to | F.coalesce(F.array_contains("allowed", F.col("role")), F.lit(False))
    own_row = (F.col("table_name") != "profiles") | F.col("row_id").eqNullSafe(F.col("actor_id"))
    reason = (F.when(F.col("_account").isNull(), F.lit("no account"))
              .when(F.col("allowed").isNull(), F.lit("no policy"))
              .when(~permitted, F.lit("role not permitted"))
              .when(~own_row, F.lit("not own row")))
    return c.select("change_id", "table_name", "command", "actor_id", "role",
                    F.when(reason.isNull(), F.lit("allowed")).otherwise(F.lit("denied")).alias("decision"),
                    reason.alias("reason"))
