"""Next versions of the stored tables after one pull.

Parquet has no UPDATE, so every merge is a join that keeps each stored row
and replaces the columns the pull owns. ``as_of`` is one fixed timestamp for
the whole run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.identity import declared_order, display_name, stable_id
from rosterflow.schemas import (
    ADDRESS_COLUMNS, CONTACT_FIELDS, FLAGGED_STATUS, HOUSEHOLD_COLUMNS, MEMBER_COLUMNS,
    MEMBER_FIELDS, MEMBER_STATUSES, TERMINAL_STATUSES,
)

ONE_HOUR = timedelta(hours=1)


def tracked(status: str = "lcr_status", friend: str = "is_non_member") -> Column:
    """Members a pull is expected to contain: not Friends, status set and not terminal."""
    s = F.col(status)
    return ~F.col(friend).eqNullSafe(True) & s.isNotNull() & ~s.isin(*TERMINAL_STATUSES)


def tracked_members(members: DataFrame) -> DataFrame:
    return members.where(tracked()).select("id", "full_name", "household_id", "lcr_status", "lcr_last_seen_at")


def apply_household_renames(households: DataFrame, renames: DataFrame, as_of: datetime) -> DataFrame:
    """Give renamed households their new name and address; id and status stay."""
    r = renames.select(F.col("household_id").alias("_rid"), F.col("new_name").alias("_new"),
                       *[F.col(c).alias(f"_r_{c}") for c in ADDRESS_COLUMNS])
    h = households.join(r, households.id == r._rid, "left")
    hit = F.col("_rid").isNotNull()
    cols = {
        "household_name": F.when(hit, F.col("_new")).otherwise(F.col("household_name")),
        **{c: F.when(hit, F.col(f"_r_{c}")).otherwise(F.col(c)) for c in ADDRESS_COLUMNS},
        "updated_at": F.when(hit, F.lit(as_of)).otherwise(F.col("updated_at")),
    }
    return h.select(*[cols.get(c, F.col(c)).alias(c) for c in HOUSEHOLD_COLUMNS])


def upsert_households(households: DataFrame, incoming: DataFrame, as_of: datetime) -> DataFrame:
    """Refresh the address of every stored household named in the pull; add the rest.

    New households start as 'Unknown'. Their id is hashed from name and
    ``as_of``, so recomputing the plan or rerunning the pull gives the same id.
    """
    inc = incoming.select(F.col("household_name").alias("_n"),
                          *[F.col(c).alias(f"_i_{c}") for c in ADDRESS_COLUMNS])
    h = households.join(inc, households.household_name == inc._n, "left")
    hit = F.col("_n").isNotNull()
    cols = {
        **{c: F.when(hit, F.col(f"_i_{c}")).otherwise(F.col(c)) for c in ADDRESS_COLUMNS},
        "updated_at": F.when(hit, F.lit(as_of)).otherwise(F.col("updated_at")),
    }
    kept = h.select(*[cols.get(c, F.col(c)).alias(c) for c in HOUSEHOLD_COLUMNS])
    new = inc.join(households.select(F.col("household_name").alias("_n")), "_n", "left_anti").select(
        stable_id(F.lit("household"), F.col("_n"), F.lit(as_of)).alias("id"),
        F.col("_n").alias("household_name"),
        *[F.col(f"_i_{c}").alias(c) for c in ADDRESS_COLUMNS],
        F.lit("Unknown").alias("activity_status"),
        F.lit(None).cast("string").alias("prior_activity_status"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(as_of).alias("updated_at"),
    )
    return kept.unionByName(new)


def household_ids_by_name(households: DataFrame) -> DataFrame:
    """Name to id; when a name repeats, the greatest id."""
    return households.groupBy(F.col("household_name").alias("_hname")).agg(F.max("id").alias("_hh_id"))


def member_updates(classified: DataFrame) -> DataFrame:
    """The winning record per member among changed and renamed records.

    Lowest match pass wins, then the earliest (source_file, row_number).
    ``min`` over a struct keeps this a partial aggregate.
    """
    upd = classified.where(F.col("change_type").isin("changed", "renamed"))
    w = F.min(F.struct("match_pass", "source_file", "row_number", "full_name", "household_name",
                       *MEMBER_FIELDS)).alias("w")
    return upd.groupBy("member_id").agg(w).select(F.col("member_id").alias("_mid"), "w.*")


def apply_member_changes(members: DataFrame, classified: DataFrame, households: DataFrame,
                         as_of: datetime) -> DataFrame:
    """Overwrite the 43 export-owned fields of changed and renamed members.

    NULLs in the record overwrite stored values. The household link follows
    the record's household name in ``households`` (the post-upsert table).
    A pass-2 match also takes the record's name as identity name. The
    display name is the preferred name, else the identity name, else (when
    both are blank) the stored display name is kept. Status,
    Friend flag, last-seen time, coordinates and notes never change.
    """
    win = member_updates(classified)
    win = win.join(household_ids_by_name(households), win.household_name == F.col("_hname"), "left")
    win = win.select(
        "_mid", F.col("match_pass").alias("_pass"), F.col("full_name").alias("_full"),
        F.col("_hh_id"), *[F.col(f).alias(f"_u_{f}") for f in MEMBER_FIELDS])
    m = members.join(win, members.id == win._mid, "left")
    hit = F.col("_mid").isNotNull()
    original = F.when(hit & (F.col("_pass") == 2), F.col("_full")).otherwise(F.col("original_full_name"))
    cols = {
        "household_id": F.when(hit, F.col("_hh_id")).otherwise(F.col("household_id")),
        "original_full_name": original,
        "full_name": F.when(hit, display_name(F.col("_u_preferred_name"), original, F.col("full_name")))
        .otherwise(F.col("full_name")),
        **{f: F.when(hit, F.col(f"_u_{f}")).otherwise(F.col(f)) for f in MEMBER_FIELDS},
        "updated_at": F.when(hit, F.lit(as_of)).otherwise(F.col("updated_at")),
    }
    return m.select(*[cols.get(c, F.col(c)).alias(c) for c in MEMBER_COLUMNS])


def touch_presence(members: DataFrame, classified: DataFrame, as_of: datetime) -> DataFrame:
    """Stamp ``lcr_last_seen_at`` on every member any record matched."""
    seen = classified.where(F.col("member_id").isNotNull()).select(F.col("member_id").alias("_seen")).distinct()
    m = members.join(seen, members.id == seen._seen, "left")
    stamp = F.when(F.col("_seen").isNotNull(), F.lit(as_of)).otherwise(F.col("lcr_last_seen_at"))
    return m.select(*[(stamp if c == "lcr_last_seen_at" else F.col(c)).alias(c) for c in MEMBER_COLUMNS])


def insert_members(classified: DataFrame, households: DataFrame, as_of: datetime) -> DataFrame:
    """One new member per unmatched record, status 'unknown' and seen now.

    Keeps ``source_file`` and ``row_number`` first so callers can trace the
    record; the id is hashed from them and ``as_of``.
    """
    new = classified.where(F.col("change_type") == "new")
    new = new.join(household_ids_by_name(households), new.household_name == F.col("_hname"), "left")
    null = F.lit(None)
    cols = {
        "id": stable_id(F.lit("member"), F.col("source_file"), F.col("row_number"), F.lit(as_of)),
        "household_id": F.col("_hh_id"),
        "full_name": display_name(F.col("preferred_name"), F.col("full_name")),
        "original_full_name": F.col("full_name"),
        "lcr_status": F.lit("unknown"),
        "lcr_last_seen_at": F.lit(as_of),
        "is_non_member": F.lit(False),
        "latitude": null.cast("double"),
        "longitude": null.cast("double"),
        "updated_at": F.lit(as_of),
        "notes": null.cast("string"),
    }
    return new.select("source_file", "row_number",
                      *[cols.get(c, F.col(c) if c in MEMBER_FIELDS else null).alias(c) for c in MEMBER_COLUMNS])


def contact_field_value(field_name: Column, prefix: str = "") -> Column:
    """The member's current value of the contact field named by ``field_name``."""
    expr = None
    for f in CONTACT_FIELDS:
        expr = (F.when(field_name == f, F.col(prefix + f)) if expr is None
                else expr.when(field_name == f, F.col(prefix + f)))
    return expr.otherwise(F.lit(None).cast("string"))


def clear_synced_changes(changes: DataFrame, members: DataFrame, as_of: datetime,
                         require_seen_at: datetime | None = None) -> DataFrame:
    """Mark pending contact edits synced when the member now holds the new value.

    NULL and the empty string compare equal. With ``require_seen_at`` only
    members seen at or after that time can confirm an edit.
    """
    m = members.select(F.col("id").alias("_mid"), F.col("lcr_last_seen_at").alias("_seen"),
                       *[F.col(f).alias(f"_m_{f}") for f in CONTACT_FIELDS])
    c = changes.join(m, changes.member_id == m._mid, "left")
    hit = (
        F.col("synced_to_lcr").eqNullSafe(False) & F.col("_mid").isNotNull()
        & F.col("field_name").isin(*CONTACT_FIELDS)
        & (F.coalesce(F.col("new_value"), F.lit("")) ==
           F.coalesce(contact_field_value(F.col("field_name"), "_m_"), F.lit("")))
    )
    if require_seen_at is not None:
        hit = hit & (F.col("_seen") >= F.lit(require_seen_at))
    return c.select(
        "id", "member_id", "field_name", "old_value", "new_value", "changed_by", "changed_at",
        F.when(hit, F.lit(True)).otherwise(F.col("synced_to_lcr")).alias("synced_to_lcr"),
        F.when(hit, F.lit(as_of)).otherwise(F.col("synced_at")).alias("synced_at"),
        F.when(hit, F.lit("lcr-import")).otherwise(F.col("synced_by")).alias("synced_by"),
        hit.alias("_cleared"),
    )


def household_presence(members: DataFrame, as_of: datetime, grace: timedelta = ONE_HOUR) -> DataFrame:
    """Expected and present members per household, in one partial aggregation."""
    counted = tracked()
    present = counted & (F.col("lcr_last_seen_at") >= F.lit(as_of - grace))
    return members.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.count_if(counted).alias("total_active"), F.count_if(present).alias("present_now"))


def flag_moveouts(households: DataFrame, presence: DataFrame) -> DataFrame:
    """Households with expected members and none present, not yet flagged."""
    h = households.join(presence, households.id == presence.household_id)
    return h.where(
        (F.col("total_active") > 0) & (F.col("present_now") == 0)
        & ~F.col("activity_status").eqNullSafe(FLAGGED_STATUS)
    ).select(
        "id", "household_name", F.lit(FLAGGED_STATUS).alias("new_activity_status"),
        F.coalesce("prior_activity_status", "activity_status").alias("new_prior_activity_status"),
    )


def restore_households(households: DataFrame, presence: DataFrame) -> DataFrame:
    """Flagged households with someone present return to their prior status."""
    h = households.join(presence, households.id == presence.household_id)
    return h.where((F.col("activity_status") == FLAGGED_STATUS) & (F.col("present_now") > 0)).select(
        "id", "household_name",
        F.coalesce("prior_activity_status", F.lit("Active")).alias("new_activity_status"),
        F.lit(None).cast("string").alias("new_prior_activity_status"),
    )


def apply_status_changes(households: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Apply flag and restore rows (id, new statuses) to the households table."""
    c = changes.select(F.col("id").alias("_cid"), "new_activity_status", "new_prior_activity_status")
    h = households.join(c, households.id == c._cid, "left")
    hit = F.col("_cid").isNotNull()
    cols = {
        "activity_status": F.when(hit, F.col("new_activity_status")).otherwise(F.col("activity_status")),
        "prior_activity_status": F.when(hit, F.col("new_prior_activity_status")).otherwise(F.col("prior_activity_status")),
        "updated_at": F.when(hit, F.lit(as_of)).otherwise(F.col("updated_at")),
    }
    return h.select(*[cols.get(c, F.col(c)).alias(c) for c in HOUSEHOLD_COLUMNS])


def missing_members(members: DataFrame, as_of: datetime, grace: timedelta = ONE_HOUR) -> DataFrame:
    """Expected members not seen since ``as_of - grace``, by status order then name."""
    seen = F.col("lcr_last_seen_at")
    return (
        members.where(tracked() & (seen.isNull() | (seen < F.lit(as_of - grace))))
        .select("id", "full_name", "household_id", "lcr_status")
        .orderBy(declared_order(F.col("lcr_status"), MEMBER_STATUSES[:10]),
                 F.asc_nulls_last("full_name"), "id")
    )
