"""One sync over a small made-up roster that exercises each matching and merge rule."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rosterflow.plans.sync import SyncInputs, SyncPlan, sync_roster
from tests.builders import EARLIER, PULL, contact_changes, export, households, members

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def inputs(spark):
    hh = households(spark, [
        {"id": "h01", "household_name": "Smith, Al & Bea"},
        {"id": "h02", "household_name": "Jones, Cy", "activity_status": "Check for Moved Out"},
        {"id": "h03", "household_name": "Gone, Dee", "activity_status": "Less Active"},
        {"id": "h04", "household_name": "Terminal, Ed"},
        {"id": "h05", "household_name": "Friendly"},
        {"id": "h06", "household_name": "Old, Fay & Gus"},
        {"id": "h07", "household_name": "Hour, Ola"},
        {"id": "h08", "household_name": "Park, Jo & Kim & Lu"},
        {"id": "h09", "household_name": "Ray, Mo & Ned"},
        {"id": "h11", "household_name": "Wu, Rey"},
        {"id": "h12", "household_name": "Wu, Rey & Sal"},
    ])
    seen = EARLIER
    mm = members(spark, [
        {"id": "m01", "household_id": "h01", "full_name": "Al", "original_full_name": "Smith, Al",
         "preferred_name": "Al", "individual_phone": "555-1", "lcr_status": "less_active", "lcr_last_seen_at": seen},
        {"id": "m02", "household_id": "h01", "full_name": "Bea", "original_full_name": "Smith, Bea",
         "preferred_name": "Bea", "lcr_last_seen_at": seen},
        {"id": "m03", "household_id": "h02", "full_name": "Jones, Cy", "lcr_last_seen_at": seen},
        {"id": "m04", "household_id": "h03", "full_name": "Gone, Dee", "lcr_status": "less_active", "lcr_last_seen_at": seen},
        {"id": "m05", "household_id": "h04", "full_name": "Terminal, Ed", "lcr_status": "deceased"},
        {"id": "m06", "household_id": "h05", "full_name": "Smith, Zed", "is_non_member": True, "lcr_status": None},
        {"id": "m07", "household_id": "h03", "full_name": "Gone, Nul", "lcr_status": None},
        {"id": "m08", "household_id": "h06", "full_name": "Old, Fay", "is_non_member": None},
        {"id": "m09", "household_id": "h06", "full_name": "Old, Gus"},
        {"id": "m10", "household_id": "h07", "full_name": "Hour, Ola", "lcr_last_seen_at": PULL - HOUR},
        {"id": "m11", "household_id": "h03", "full_name": "Gone, Never", "lcr_status": "active"},
        {"id": "m12", "household_id": "h08", "full_name": "Park, Jo"},
        {"id": "m13", "household_id": "h08", "full_name": "Park, Kim"},
        {"id": "m14", "household_id": "h08", "full_name": "Park, Lu"},
        {"id": "m15", "household_id": "h09", "full_name": "Ray, Mo"},
        {"id": "m16", "household_id": "h09", "full_name": "Ray, Ned"},
        {"id": "m17", "household_id": "h11", "full_name": "Wu, Rey"},
    ])
    rows = export(spark, [
        {"full_name": "Smith, Al", "preferred_name": "Al", "head_of_house_and_spouse": "Smith, Al & Bea",
         "individual_phone": ""},
        {"full_name": "Smith, Beatrice", "preferred_name": "Bea", "head_of_house_and_spouse": "Smith, Al & Bea"},
        {"full_name": "Jones, Cy", "head_of_house_and_spouse": "Jones, Cy"},
        {"full_name": "Smith, Zed", "head_of_house_and_spouse": "Friendly"},
        {"full_name": "Old, Fay", "head_of_house_and_spouse": "Old, Fay & Gus & Hal"},
        {"full_name": "Old, Gus", "head_of_house_and_spouse": "Old, Fay & Gus & Hal"},
        {"full_name": "New, Ivy"},
        {"full_name": "Park, Jo", "head_of_house_and_spouse": "Park, Jo & X & Y"},
        {"full_name": "Park, X", "head_of_house_and_spouse": "Park, Jo & X & Y"},
        {"full_name": "Park, Y", "head_of_house_and_spouse": "Park, Jo & X & Y"},
        {"full_name": "Ray, Mo", "head_of_house_and_spouse": "Ray, Mo & Pia"},
        {"full_name": "Ray, Pia", "head_of_house_and_spouse": "Ray, Mo & Pia"},
        {"full_name": "Wu, Rey", "head_of_house_and_spouse": "Wu, Rey & Sal"},
    ])
    cc = contact_changes(spark, [
        {"id": "c1", "member_id": "m01", "field_name": "individual_phone", "new_value": ""},
        {"id": "c2", "member_id": "m01", "field_name": "individual_phone", "new_value": "", "synced_to_lcr": None},
        {"id": "c3", "member_id": "m02", "field_name": "birth_date", "new_value": ""},
    ])
    return SyncInputs(rows, mm, hh, cc)


@pytest.fixture(scope="module")
def plan(inputs):
    return SyncPlan(inputs, persist="match")


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_match_passes(plan):
    c = by(plan.classified, "full_name")
    assert (c["Smith, Al"].match_pass, c["Smith, Al"].change_type) == (1, "changed")
    assert (c["Smith, Beatrice"].member_id, c["Smith, Beatrice"].change_type) == ("m02", "renamed")
    assert c["Jones, Cy"].change_type == "unchanged"
    assert c["Smith, Zed"].change_type == "new"
    assert c["New, Ivy"].change_type == "new"
    assert c["Old, Fay"].member_id == "m08"


def test_household_renames(plan):
    r = by(plan.renames, "household_id")
    assert {k: v.new_name for k, v in r.items()} == {"h06": "Old, Fay & Gus & Hal", "h09": "Ray, Mo & Pia"}


def test_upsert_inserts_only_unknown_names(plan):
    h = plan.upserted_households
    assert h.count() == 11 + 2
    new = {r.household_name: r for r in h.where(~F.col("id").startswith("h")).collect()}
    assert set(new) == {"New, Ivy", "Park, Jo & X & Y"}
    assert all(r.activity_status == "Unknown" for r in new.values())


def test_member_changes_keep_status_and_blank_fields(plan):
    m = by(plan.next_members, "id")
    assert m["m01"].individual_phone is None and m["m01"].lcr_status == "less_active"
    assert (m["m02"].original_full_name, m["m02"].full_name) == ("Smith, Beatrice", "Bea")
    assert m["m17"].household_id == "h12"
    assert m["m06"].lcr_last_seen_at is None and m["m06"].is_non_member is True
    new = [r for r in m.values() if r.id not in {f"m{i:02d}" for i in range(1, 18)}]
    assert sorted(r.full_name for r in new) == ["New, Ivy", "Park, X", "Park, Y", "Ray, Pia", "Smith, Zed"]
    assert all(r.lcr_status == "unknown" and r.is_non_member is False for r in new)


def test_flags_restores_and_missing(plan):
    assert {r.id: r.new_prior_activity_status for r in plan.flagged.collect()} == {"h03": "Less Active", "h08": "Active"}
    assert {r.id: r.new_activity_status for r in plan.restored.collect()} == {"h02": "Active"}
    missing = [r.id for r in plan.missing.collect()]
    assert missing == ["m11", "m13", "m14", "m16", "m04"]


def test_cleared_contact_changes(plan):
    c = by(plan.cleared_changes, "id")
    assert c["c1"]._cleared and c["c1"].synced_by == "lcr-import"
    assert not c["c2"]._cleared and c["c2"].synced_to_lcr is None
    assert not c["c3"]._cleared


def test_sync_writes_state_and_rerun_is_quiet(spark, inputs, tmp_path):
    out = sync_roster(spark, inputs, str(tmp_path / "v1"))
    s = out.summary.first()
    assert (s.records, s.new, s.households_flagged, s.households_restored, s.missing_members) == (13, 5, 2, 1, 5)
    assert s.flagged_households == ["Gone, Dee", "Park, Jo & Kim & Lu"]
    again = SyncPlan(SyncInputs(inputs.export_rows, out.members, out.households, out.contact_changes))
    counts = {r.change_type: r["count"] for r in again.classified.groupBy("change_type").count().collect()}
    assert counts == {"unchanged": 13}
    assert out.members.count() == 17 + 5 and out.households.count() == 13
    friend = out.members.where("id = 'm06'").first()
    assert friend.lcr_status is None and friend.household_id == "h05"


def test_empty_pull_is_refused(spark, inputs, tmp_path):
    from rosterflow.plans.sync import EmptyPullError
    empty = inputs.export_rows.where("full_name = 'nobody'").unionByName(
        export(spark, [{"full_name": ""}]))
    with pytest.raises(EmptyPullError):
        sync_roster(spark, SyncInputs(empty, inputs.members, inputs.households, inputs.contact_changes),
                    str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_result_does_not_depend_on_partitioning(spark, inputs):
    spread = SyncInputs(inputs.export_rows.repartition(7), inputs.members.repartition(5),
                        inputs.households.repartition(3), inputs.contact_changes)
    a = sorted(SyncPlan(inputs).summary().first().asDict().items())
    b = sorted(SyncPlan(spread).summary().first().asDict().items())
    assert a == b
