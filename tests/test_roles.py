"""Accounts and role changes against plain loops over the same rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from rosterflow.operators.ranking import latest_before
from rosterflow.operators.roles import apply_role_changes, list_users
from rosterflow.plans import roster_reports as rr
from rosterflow.schemas import ROLES
from rosterflow.sources.tables import Tables
from pyspark.sql import functions as F

START = datetime(2026, 9, 1, tzinfo=timezone.utc)


def plain(accounts, profiles, requests):
    """One request after the other."""
    known, roles, names, out = set(accounts), dict(profiles), {}, {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.id)):
        reason = ("not a bishop" if roles.get(r.actor_id) != "bishop" else
                  "unknown command" if r.command not in ("update_role", "delete_user") else
                  "unknown user" if r.row_id not in known else
                  "own account" if r.command == "delete_user" and r.row_id == r.actor_id else
                  "unknown role" if r.command == "update_role" and r.role not in ROLES else None)
        out[r.id] = (roles.get(r.actor_id), reason)
        if reason is None and r.command == "delete_user":
            known.discard(r.row_id)
            roles.pop(r.row_id, None)
        elif reason is None:
            roles[r.row_id] = r.role
            names[r.row_id] = r.full_name or names.get(r.row_id)
    return known, roles, names, out


def check(accounts, profiles, requests):
    next_accounts, next_profiles, decisions = apply_role_changes(accounts, profiles, requests)
    known, roles, names, out = plain([r.id for r in accounts.collect()], [(r.id, r.role) for r in profiles.collect()], requests.collect())
    assert {r.id: (r.actor_role, r.reason) for r in decisions.collect()} == out
    assert {r.id for r in next_accounts.collect()} == known
    got = next_profiles.collect()
    assert {r.id: r.role for r in got} == roles and len(got) == len(roles)
    assert all(r.full_name == names[r.id] for r in got if names.get(r.id))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_recorded_requests(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    out = check(t["accounts"], t["profiles"], t["write_requests"].where("table_name IS NULL"))
    assert len({reason for _, reason in out.values()}) >= 4


def test_chains_of_promotions(spark):
    """Made-up people who make each other bishops and remove each other, some in the same instant."""
    rng = random.Random(2)
    ids = [f"p{i}" for i in range(12)]
    accounts = spark.createDataFrame([(i, i + "@x", START) for i in ids], "id string, email string, created_at timestamp")
    profiles = spark.createDataFrame([("p0", "bishop", "Zero")], "id string, role string, full_name string")
    rows = [(f"r{k:03}", rng.choice(ids), rng.choice(["update_role"] * 9 + ["delete_user"]), rng.choice(ids),
             START + timedelta(hours=rng.randint(0, 90)), rng.choice(["bishop", "bishop", "bishop", "leadership", None]), rng.choice([None, "N"]))
            for k in range(300)]
    requests = spark.createDataFrame(rows, "id string, actor_id string, command string, row_id string, requested_at timestamp, role string, full_name string")
    assert sum(reason is None for _, reason in check(accounts, profiles, requests).values()) > 5
    assert apply_role_changes(accounts, profiles, requests.limit(0))[2].count() == 0


def test_latest_before(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab") if rng.random() < .9 else None, rng.randint(0, 60), i) for i in range(80)]
    events = [(rng.choice("abc"), t, f"e{t}") for t in rng.sample(range(60), 25)]
    got = latest_before(spark.createDataFrame(rows, "k string, t int, n int"), spark.createDataFrame(events, "k string, t int, v string"),
                        "k", ["t"], ["v"], F.floor(F.col("t") / 7)).collect()
    want = {n: max(((u, v) for j, u, v in events if j == k and u < t), default=(0, None))[1] for k, t, n in rows}
    assert {r.n: r.v for r in got} == want and len(got) == len(rows)


def test_accounts_without_a_profile_are_listed(spark, data_root):
    root = f"{data_root}/odd"
    t = Tables(spark, root)
    got = rr.account_list(spark, root).collect()
    roles = {r.id: r.role for r in t["profiles"].collect()}
    assert {r.id: r.role for r in got} == {r.id: roles.get(r.id) or "none" for r in t["accounts"].collect()}
    assert len(got) == t["accounts"].count() and [r.created_at for r in got] == sorted((r.created_at for r in got), reverse=True)
    other = next(i for i, role in roles.items() if role != "bishop")
    assert list_users(t["accounts"], t["profiles"], other).count() == 0


def test_latest_before_broadcasts_nothing(spark):
    rows = spark.createDataFrame([("a", 3, 0)], "k string, t int, n int")
    events = spark.createDataFrame([("a", 1, "e")], "k string, t int, v string")
    found = latest_before(rows, events, "k", ["t"], ["v"], F.col("t"))
    assert [r.v for r in found.collect()] == ["e"]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
