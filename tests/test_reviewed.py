"""Saved change sets: only approved changes that still hold are applied, and only once."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rosterflow.plans.reviewed import apply_reviewed_changes, save_for_review
from rosterflow.plans.sync import SyncInputs, SyncPlan
from rosterflow.plans.sync_reports import plan_for, sync_inputs
from rosterflow.sources.tables import read_table
from tests import builders as b


def next_tables(spark, out, inputs):
    return replace(inputs, members=read_table(spark, out, "members"), households=read_table(spark, out, "households"))


def test_outcomes(spark, tmp_path):
    people = [{"id": i, "full_name": n, "original_full_name": n, "household_id": "h"} for i, n in
              (("m1", "Ash, Ann"), ("m2", "Ash, Bo"), ("m3", "Ash, Cy"), ("m4", "Ash, Di"), ("m5", "Ash, Ed"))]
    homes = b.households(spark, [{"id": "h", "household_name": "Ash"}])
    row = lambda name, **more: {"full_name": name, "head_of_house_and_spouse": "Ash", "address_city": "Elm", **more}
    export = b.export(spark, [row("Ash, Ann"), row("Ash, Bo"), row("Ash, Cy"), row("Ash, Di"), row("Ash, Di"), row("New, Flo", preferred_name="Flo"), row("New, Guy", preferred_name="Guy"), row("Ash, Ed")])
    inputs = SyncInputs(export, b.members(spark, people), homes, b.contact_changes(spark, []))
    saved = save_for_review(SyncPlan(inputs), f"{tmp_path}/changes")
    # Bo moved, Cy was deleted, and Guy was stored by hand before the set is applied; nobody approved Ed.
    now = [dict(p, city="Oak") if p["id"] == "m2" else p for p in people if p["id"] != "m3"]
    now.append({"id": "m9", "full_name": "New, Guy", "original_full_name": "New, Guy"})
    inputs = replace(inputs, members=b.members(spark, now))
    approved = saved.where("full_name != 'Ash, Ed'").select("source_file", "row_number")
    got = {r.row_number: r.outcome for r in apply_reviewed_changes(saved, approved, inputs, f"{tmp_path}/next").collect()}
    assert got == {2: "applied", 3: "stale", 4: "stale", 5: "applied", 6: "conflict", 7: "applied", 8: "stale", 9: "not approved"}
    inputs = next_tables(spark, f"{tmp_path}/next", inputs)
    cities = {r.original_full_name: r.city for r in inputs.members.collect()}
    assert cities == {"Ash, Ann": "Elm", "Ash, Bo": "Oak", "Ash, Di": "Elm", "Ash, Ed": None, "New, Flo": "Elm", "New, Guy": None}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_a_set_is_applied_once(spark, data_root, tmp_path, sample):
    inputs = sync_inputs(spark, f"{data_root}/{sample}")
    plan = plan_for(spark, f"{data_root}/{sample}")
    saved = save_for_review(plan, f"{tmp_path}/changes")
    kinds = Counter(r.change_type for r in saved.select("change_type").collect())
    first = apply_reviewed_changes(saved, saved, inputs, f"{tmp_path}/one").collect()
    assert len(first) == kinds["new"] + kinds["changed"] + kinds["renamed"]
    done = Counter((r.change_type, r.outcome) for r in first)
    assert {o for _, o in done} <= {"applied", "conflict"} and done["new", "applied"] == kinds["new"]
    inputs = next_tables(spark, f"{tmp_path}/one", inputs)
    touched = inputs.members.where(F.col("updated_at") == F.lit(plan.pull_at)).count()
    assert touched == sum(n for (_, o), n in done.items() if o == "applied")
    again = apply_reviewed_changes(saved, saved, inputs, f"{tmp_path}/two").collect()
    assert len(again) == len(first) and "applied" not in {r.outcome for r in again}
