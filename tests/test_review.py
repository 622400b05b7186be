"""Review lists around a sync: lost cells, conflicts, changed values, duplicates, history."""

from datetime import datetime, timezone
from rosterflow.plans import roster_reports as rr
from rosterflow.plans import sync_reports as sr
from rosterflow.plans.sync import SyncInputs, SyncPlan
from tests import builders as b
from tests.oracle import assert_same_rows, sql_file


def test_duplicates_and_calling_history_match_sql(spark, data_root):
    for sample in ("sf0.01", "odd"):
        root = f"{data_root}/{sample}"
        assert_same_rows(rr.probable_duplicates(spark, root), root, sql_file("probable_duplicates.sql"))
        assert_same_rows(rr.calling_history(spark, root), root, sql_file("calling_history.sql"))


def _plan(spark, rows, stored):
    h = b.households(spark, [{"id": "h1", "household_name": "Ash"}])
    return SyncPlan(SyncInputs(b.export(spark, rows), b.members(spark, stored), h, b.contact_changes(spark, [])))


def test_field_changes_and_conflicts_follow_the_classification(spark, data_root):
    for sample in ("sf0.01", "odd"):
        root = f"{data_root}/{sample}"
        changes = sr.pull_changes(spark, root).collect()
        fields = sr.pull_field_changes(spark, root).collect()
        expected = {(r.source_file, r.row_number) for r in changes if r.change_type in ("changed", "renamed")}
        assert {(r.source_file, r.row_number) for r in fields} == expected
        renamed = {(r.source_file, r.row_number) for r in changes if r.change_type == "renamed"}
        assert {(r.source_file, r.row_number) for r in fields if r.field_name == "full_name"} == renamed
        matched = [r.member_id for r in changes if r.member_id]
        assert sr.pull_conflicts(spark, root).count() == len(matched) - len(set(matched))


def test_jobs_write_what_they_decide(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    promoted = rr.friend_promotions(spark, root, datetime(2026, 9, 13, tzinfo=timezone.utc), out=f"{tmp_path}/friends")
    new = {(r.friend_id, r.household_id) for r in promoted.collect()}
    members = {(r.id, r.household_id) for r in spark.read.parquet(f"{tmp_path}/friends/members").collect()}
    homes = [r.id for r in spark.read.parquet(f"{tmp_path}/friends/households").collect()]
    assert new and new <= members and {h for _, h in new} <= set(homes) and len(homes) == len(set(homes))
    plan = rr.mirror_plan(spark, root, out=f"{tmp_path}/mirror")
    assert sum(r.files for r in spark.read.parquet(f"{tmp_path}/mirror/counts").collect()) == plan.count()
    next_homes = sr.upserted_households_table(spark, root, out=f"{tmp_path}/next")
    assert next_homes.count() == spark.read.parquet(f"{tmp_path}/next/households").count() > 0
