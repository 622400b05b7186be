"""Calling workflow: the state machine, interviewer encoding, queues and releases."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F
from rosterflow.operators.ranking import with_position

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)
A_SCHEMA = ("id string, calling_id string, member_id string, household_id string, status string, notes string, "
            "proposed_notes string, approved_by string, releasing_member_id string, releasing_member_name string, "
            "interview_assigned_to string, interview_assigned_group string, released_by string, archived_by string, "
            "proposed_date date, approved_date date, extended_date date, accepted_date date, sustained_date date, "
            "set_apart_date date, interview_date date, released_date date, released_at timestamp, "
            "archived_at timestamp, updated_at timestamp")
E_SCHEMA = "assignment_id string, seq long, action string, actor_id string, at timestamp, member_id string, notes string"
P_SCHEMA = "id string, full_name string, email string, role string, created_at timestamp, org string, can_interview boolean"
PROFILE_UUID = "0a0a0a0a-0000-4000-8000-000000000001"


def assignments(spark, rows):
    names = [c.split()[0] for c in A_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple({"updated_at": T0, **r}.get(n) for n in names) for r in rows], A_SCHEMA)


def profiles(spark):
    return spark.createDataFrame([
        ("bish", "Bishop B", "b@x", "bishop", T0, "Bishopric", True),
        ("coun", "Counselor C", "c@x", "bishopric", T0, "Bishopric", True),
        ("clerk", "Clerk K", "k@x", "ward_clerk", T0, "Clerks", False),
        ("pres", "President P", "p@x", "org_president", T0, "Primary", False),
        ("council", "Council W", "w@x", "ward_council", T0, "Primary", False),
        (PROFILE_UUID, "Person Q", "q@x", "exec_sec", T0, "Clerks", True),
    ], P_SCHEMA)


def test_global_position_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"id{i:04d}", rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, s string, n int").repartition(6)
    got = [r.id for r in with_position(df, [F.asc_nulls_last("s"), F.desc("n"), F.col("id")]).orderBy("position").collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or "", -r[2], r[0]))]
    assert got == want
