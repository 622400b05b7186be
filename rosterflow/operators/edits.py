"""Local edits applied as batches: contact fields, statuses, duplicates,
Friends and notes. Each returns the next table version and a log or
decision table; nothing is updated in place."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.identity import display_name, stable_id
from rosterflow.operators.links import last_targets, linked_groups
from rosterflow.operators.match import is_friend
from rosterflow.operators.merge import contact_field_value
from rosterflow.operators.ranking import with_previous
from rosterflow.schemas import (
    CONTACT_FIELDS, FLAGGED_STATUS, HOUSEHOLD_COLUMNS, HOUSEHOLD_STATUSES, MEMBER_STATUSES,
)
from rosterflow.session import materialize


def apply_contact_edits(members: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply contact edits in order and log each edit that changes a value.

    ``edits`` has edit_id, member_id, field_name, new_value, changed_by,
    changed_at; an empty new value means NULL. Edits of one member and field
    apply in (changed_at, edit_id) order; the value before the first is the
    stored one; the previous edit is found through global positions, so one
    member with very many edits is not folded in a single task. Friends'
    edits are applied but not logged. Returns (next members, log).
    """
    m = members.select(F.col("id").alias("member_id"), "is_non_member",
                       *[F.col(f).alias(f"_m_{f}") for f in CONTACT_FIELDS])
    e = edits.where(F.col("field_name").isin(*CONTACT_FIELDS)).join(m, "member_id")
    e = e.withColumn("new_value", F.nullif(F.col("new_value"), F.lit("")))
    e = with_previous(e, ["member_id", "field_name"], ["changed_at", "edit_id"], "new_value", "_prev")
    stored = contact_field_value(F.col("field_name"), "_m_")
    e = e.withColumn("old_value", F.when(F.col("_has_prev"), F.col("_prev")).otherwise(stored))
    log = e.where(~F.col("new_value").eqNullSafe(F.col("old_value")) & ~is_friend()).select(
        "edit_id", "member_id", "field_name", "old_value", "new_value", "changed_by", "changed_at")
    # Last edit per field; a struct keeps "edited to NULL" apart from "not edited".
    last = e.groupBy("member_id").pivot("field_name", CONTACT_FIELDS).agg(
        F.max_by(F.struct("new_value"), F.struct("changed_at", "edit_id")))
    last = last.select(F.col("member_id").alias("_eid"), *[F.col(f).alias(f"_e_{f}") for f in CONTACT_FIELDS])
    mm = members.join(last, members.id == last._eid, "left")
    nxt = mm.select(*[
        (F.when(F.col(f"_e_{c}").isNotNull(), F.col(f"_e_{c}.new_value")).otherwise(F.col(c))
         if c in CONTACT_FIELDS else F.col(c)).alias(c) for c in members.columns])
    return nxt, log


def mark_synced(changes: DataFrame, acks: DataFrame) -> DataFrame:
    """Record manual acknowledgements of pending edits.

    ``acks`` has change_id, acked_by and acked_at. Returns one row per
    acknowledged change that was not yet synced (false or NULL).
    """
    a = acks.groupBy("change_id").agg(F.max_by(F.struct("acked_by", "acked_at"), "acked_at").alias("a"))
    c = changes.where(~F.col("synced_to_lcr").eqNullSafe(True)).join(a, changes.id == a.change_id)
    return c.select("id", F.lit(True).alias("synced_to_lcr"), F.col("a.acked_at").alias("synced_at"),
                    F.col("a.acked_by").alias("synced_by"))


def apply_status_edits(members: DataFrame, households: DataFrame, edits: DataFrame
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bulk status edits, never cascading between members and households.

    ``edits`` has table_name ('members' or 'households'), id, new_status and
    at; the latest edit per row wins. Edits on Friends, household edits to
    the sync-only flag, values outside the table's list and unknown rows are
    rejected. Returns (next members, next households, decisions).
    """
    latest = edits.groupBy("table_name", "id").agg(
        F.max_by(F.struct("new_status", "at"), F.struct("at", "new_status")).alias("e")).select(
        "table_name", "id", "e.new_status", "e.at")
    m = members.select("id", F.col("lcr_status").alias("stored"), is_friend().alias("_friend"),
                       F.lit("members").alias("table_name"))
    h = households.select("id", F.col("activity_status").alias("stored"), F.lit(False).alias("_friend"),
                          F.lit("households").alias("table_name"))
    d = latest.join(m.unionByName(h), ["table_name", "id"], "left")
    valid = (F.when(F.col("table_name") == "members", F.col("new_status").isin(*MEMBER_STATUSES))
             .when(F.col("table_name") == "households",
                   F.col("new_status").isin(*[s for s in HOUSEHOLD_STATUSES if s != FLAGGED_STATUS]))
             .otherwise(F.lit(False)))
    exists = F.col("_friend").isNotNull()
    ok = exists & ~F.col("_friend") & F.coalesce(valid, F.lit(False))
    decisions = d.select("table_name", "id", F.when(ok, F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
                         F.when(ok, F.col("new_status")).otherwise(F.col("stored")).alias("status"), "at")
    applied = decisions.where(F.col("outcome") == "applied")

    def merged(df: DataFrame, table: str, col: str, columns: Sequence[str]) -> DataFrame:
        a = applied.where(F.col("table_name") == table).select(F.col("id").alias("_eid"), "status", "at")
        j = df.join(a, df.id == a._eid, "left")
        hit = F.col("_eid").isNotNull()
        return j.select(*[
            (F.when(hit, F.col("status")).otherwise(F.col(c)) if c == col else
             F.when(hit, F.col("at")).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
            for c in columns])

    return (merged(members, "members", "lcr_status", members.columns),
            merged(households, "households", "activity_status", households.columns),
            decisions.drop("at"))


def merge_duplicates(members: DataFrame, pairs: DataFrame, children: dict[str, tuple[DataFrame, str]]
                     ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Merge reviewed (keep_id, drop_id) pairs.

    The kept row takes the dropped row's identity name, the dropped row is
    removed, and every child row naming the dropped id is re-pointed. When a kept
    row is itself dropped by another pair, the last one of the chain is kept;
    pairs that drop each other in a circle are not merged.
    ``children`` maps a table name to (DataFrame, member id column). Returns
    (next members, one row per pair with the re-pointed count, next child
    tables).
    """
    p = last_targets(pairs.select("keep_id", "drop_id").dropDuplicates(["drop_id"]), "drop_id", "keep_id")
    drop_names = members.select(F.col("id").alias("drop_id"), F.col("original_full_name").alias("new_original_full_name"))
    p = p.join(drop_names, "drop_id")
    names = p.groupBy(F.col("keep_id").alias("id")).agg(F.max("new_original_full_name").alias("name"))
    kept, counts, next_children = _merged(members, p.select("drop_id", "keep_id"), names, children)
    return kept, p.join(counts, "drop_id", "left").select(
        "keep_id", "drop_id", "new_original_full_name", F.coalesce("repointed", F.lit(0)).alias("repointed")), next_children


def _merged(members: DataFrame, moves: DataFrame, names: DataFrame, children: dict[str, tuple[DataFrame, str]]
            ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Members without ``moves.drop_id`` and with new identity names, child rows re-pointed to ``keep_id``, and their number by dropped id."""
    kept = members.join(moves.select(F.col("drop_id").alias("id")), "id", "left_anti").join(names.select("id", "name"), "id", "left")
    kept = kept.select(*[(F.coalesce("name", c) if c == "original_full_name" else F.col(c)).alias(c) for c in members.columns])
    moves = moves.select(F.col("drop_id").alias("_drop"), F.col("keep_id").alias("_keep"))
    next_children, counts = {}, None
    for name, (df, col) in children.items():
        j = df.join(moves, F.col(col) == F.col("_drop"), "left")
        next_children[name] = j.select(*[(F.coalesce("_keep", c) if c == col else F.col(c)).alias(c) for c in df.columns])
        n = j.where(F.col("_drop").isNotNull()).groupBy(F.col("_drop").alias("drop_id")).agg(F.count(F.lit(1)).alias("n"))
        counts = n if counts is None else counts.unionByName(n)
    return kept, counts.groupBy("drop_id").agg(F.sum("n").alias("repointed")), next_children


def merge_duplicate_groups(members: DataFrame, pairs: DataFrame, children: dict[str, tuple[DataFrame, str]]
                           ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Merge everybody whom approved pairs (member_a, member_b) link, also through others, into one member.

    The member with the smallest id stays and takes the identity name of the one
    the export showed last. Friends only count for either if a group has no one
    else. Returns like ``merge_duplicates``; child rows that become equal but for
    their id, such as one minister's assignments to one household, stay for the
    caller to judge.
    """
    groups = linked_groups(pairs, "member_a", "member_b")
    people = groups.join(members.select("id", is_friend().alias("friend"), "lcr_last_seen_at",
                                        F.coalesce("original_full_name", "full_name").alias("name")), "id")
    newest = F.struct("friend", F.col("lcr_last_seen_at").isNull(), -F.unix_micros("lcr_last_seen_at"), "id")
    chosen = people.groupBy("group").agg(F.min(F.struct("friend", "id")).alias("k"), F.min_by("name", newest).alias("name"))
    moves = materialize(people.select("id", "group").join(chosen, "group").select(
        F.col("id").alias("drop_id"), F.col("k.id").alias("keep_id"), F.col("name").alias("original_full_name")).where("drop_id != keep_id"))
    names = moves.select(F.col("keep_id").alias("id"), F.col("original_full_name").alias("name")).distinct()
    kept, counts, next_children = _merged(members, moves, names, children)
    return kept, moves.join(counts, "drop_id", "left").select(
        "drop_id", "keep_id", "original_full_name", F.coalesce("repointed", F.lit(0)).alias("repointed")), next_children


def promote_friends(members: DataFrame, households: DataFrame, as_of: datetime
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create a household for each unattached Friend with an address.

    Returns (promotions, next households, next members). The new household
    id is hashed from the Friend's id, so a rerun gives the same id.
    """
    f = members.where(is_friend() & F.col("household_id").isNull() & F.col("address").isNotNull())
    promo = f.select(
        F.col("id").alias("friend_id"), stable_id(F.lit("friend-household"), F.col("id")).alias("household_id"),
        F.col("full_name").alias("household_name"), "address", "city", "state", "zip",
        F.lit("Unknown").alias("activity_status"))
    null = F.lit(None)
    new_hh = promo.select(
        F.col("household_id").alias("id"), "household_name", "address", "city", "state", "zip",
        "activity_status", null.cast("string").alias("prior_activity_status"),
        null.cast("double").alias("latitude"), null.cast("double").alias("longitude"),
        F.lit(as_of).alias("updated_at"))
    link = promo.select(F.col("friend_id").alias("_fid"), F.col("household_id").alias("_new_hh"))
    m = members.join(link, members.id == link._fid, "left")
    next_members = m.select(*[
        (F.coalesce(F.col("_new_hh"), F.col(c)) if c == "household_id" else F.col(c)).alias(c)
        for c in members.columns])
    return promo, households.unionByName(new_hh.select(*HOUSEHOLD_COLUMNS)), next_members


FRIEND_DETAILS = ["preferred_name", "individual_phone", "individual_email", "gender", "notes"]


def add_friends(members: DataFrame, households: DataFrame, friends: DataFrame, as_of: datetime
                ) -> tuple[DataFrame, DataFrame]:
    """Add locally known people as Friends.

    ``friends`` has request_id, full_name, household_id (optional) and the
    address columns; other columns of ``members`` are taken over. A request
    delivered twice counts once. A Friend joining a household takes no
    address of their own; a request without a name or naming an unknown
    household is rejected. Ids are hashed from the request id. Returns
    (next members, decisions).
    """
    known = households.select(F.col("id").alias("household_id"), F.lit(True).alias("_hh"))
    r = friends.dropDuplicates(["request_id"]).join(known, "household_id", "left")
    reason = F.when(F.trim(F.coalesce("full_name", F.lit(""))) == "", F.lit("no name")).when(
        F.col("household_id").isNotNull() & F.col("_hh").isNull(), F.lit("unknown household"))
    decisions = r.select("request_id", "full_name", "household_id",
                         F.when(reason.isNull(), F.lit("added")).otherwise(F.lit("rejected")).alias("outcome"),
                         reason.alias("reason"),
                         F.when(reason.isNull(), stable_id(F.lit("friend"), F.col("request_id"))).alias("member_id"))
    added = r.where(reason.isNull())
    attached = F.col("household_id").isNotNull()
    values = {
        "id": stable_id(F.lit("friend"), F.col("request_id")),
        "household_id": F.col("household_id"),
        **{c: F.nullif(F.col(c), F.lit("")) for c in friends.columns if c in FRIEND_DETAILS},
        "full_name": display_name(F.col("preferred_name"), F.col("full_name"))
        if "preferred_name" in friends.columns else F.col("full_name"),
        "original_full_name": F.col("full_name"),
        **{c: F.when(attached, F.lit(None)).otherwise(F.col(c)) for c in ("address", "city", "state", "zip")},
        "is_non_member": F.lit(True),
        "updated_at": F.lit(as_of),
    }
    types = dict(members.dtypes)
    new_rows = added.select(*[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in members.columns])
    return members.unionByName(new_rows), decisions


EMPTY_PARAGRAPH = r"^\s*<p>\s*(<br\s*/?>)?\s*</p>\s*$"


def apply_note_edits(notes: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store rich-text note edits, keeping only edits that change the text.

    ``notes`` has id and notes; ``edits`` has edit_id, id, html and at. An
    empty paragraph is stored as empty text. Edits apply in (at, edit_id)
    order per note; an edit equal to the value before it is dropped, as is
    one of an unknown note.
    Returns (next notes, kept edits).
    """
    e = edits.withColumn("text", F.when(F.col("html").rlike(EMPTY_PARAGRAPH), F.lit("")).otherwise(F.col("html")))
    stored = notes.select(F.col("id"), F.col("notes").alias("_stored"))
    e = e.join(stored, "id")
    e = with_previous(e, ["id"], ["at", "edit_id"], "text", "_prev")
    e = e.withColumn("before", F.when(F.col("_has_prev"), F.col("_prev")).otherwise(F.col("_stored")))
    kept = e.where(~F.col("text").eqNullSafe(F.col("before"))).select("edit_id", "id", "before", "text", "at")
    last = kept.groupBy(F.col("id").alias("_nid")).agg(F.max_by("text", F.struct("at", "edit_id")).alias("_text"))
    n = notes.join(last, notes.id == last._nid, "left")
    nxt = n.select(*[(F.when(F.col("_nid").isNotNull(), F.col("_text")).otherwise(F.col(c)) if c == "notes"
                      else F.col(c)).alias(c) for c in notes.columns])
    return nxt, kept
