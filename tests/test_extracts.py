import pytest
from pyspark.sql import functions as F

from rosterflow.operators.access import filter_by_sensitivity, task_limit, visit_limit
from rosterflow.operators.extracts import extract_for, write_extract
from rosterflow.schemas import ROLES


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_extracts_equal_the_read_policy_of_each_viewer(spark, data_root, tmp_path, sample):
    visits, tasks, profiles = (spark.read.parquet(f"{data_root}/{sample}/{t}.parquet") for t in ("visits", "tasks", "profiles"))
    written = {"visits": write_extract(visits, visit_limit(), f"{tmp_path}/visits"),
               "tasks": write_extract(tasks, task_limit(), f"{tmp_path}/tasks")}
    viewers = profiles.where(F.col("id").isNotNull()).select("id", "role").distinct().collect()
    allowed = {}
    for r in filter_by_sensitivity(visits, tasks, profiles.select("id", "role", "org").dropDuplicates(["id", "role"])).collect():
        allowed.setdefault((r.viewer_id, r.table_name), []).append(r.row_id)
    read = {(role, name): [r.id for r in extract_for(rows, role).select("id").collect()]
            for role in {v.role for v in viewers} for name, rows in written.items()}
    people = {v.id for v in viewers}
    assert people
    for person in people:
        for name in written:
            want = [i for v in viewers if v.id == person for i in read[v.role, name]]
            assert sorted(map(str, want)) == sorted(map(str, allowed.get((person, name), [])))


def test_stricter_folders_are_not_read(spark, tmp_path):
    rows = spark.createDataFrame([(i, level) for i, level in enumerate([1, 2, 3, 4, 5, 9, 0, -1, None])], "id int, permission_level int")
    written = write_extract(rows, task_limit(), f"{tmp_path}/rows")
    assert written.columns == ["id", "permission_level", "open_to_level"]
    seen = {role: {r.id for r in extract_for(written, role).collect()} for role in ROLES}
    assert seen["bishop"] == {0, 1, 2, 3, 4, 5, 8}
    assert seen["bishopric"] == {2, 3, 4, 5}
    assert seen["ward_council"] == {4, 5}
    assert extract_for(written, None).count() == extract_for(written, "visitor").count() == 0
    assert written.count() == 9
    plan = extract_for(written, "ward_council")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(open_to_level" in plan


def test_empty_tables_give_empty_extracts(spark, tmp_path):
    rows = spark.createDataFrame([], "id int, permission_level int")
    assert extract_for(write_extract(rows, task_limit(), f"{tmp_path}/rows"), "bishop").count() == 0
