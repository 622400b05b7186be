"""Ranges of a JSON file give the records that a whole reading gives, wherever they are cut."""

import json
import random

import pytest

from rosterflow.sources import json_ranges
from rosterflow.sources.dumps import load_json_dump, load_large_json_dump
from rosterflow.sources.json_ranges import json_records
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("at", T.TimestampType())])


def made_up(n):
    """Texts full of what also separates records."""
    rng = random.Random(n)
    parts = ['"', "\\", "\\\\", "{", "}", "[", "]", "},{", '"}', "é", "\n", "a", " "]
    return [{"id": i, "text": None if i % 9 == 0 else "".join(rng.choice(parts) for _ in range(rng.randint(0, 30))),
             "at": f"2026-09-{i % 28 + 1:02}T10:00:00.123456Z", "more": {"list": [{"id": 7}, []]}} for i in range(n)]


@pytest.mark.parametrize("range_bytes", [7, 64, 1001, 1 << 25])
def test_any_cut_gives_all_records(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(json_ranges, "STEP_BYTES", 16)
    rows = made_up(60 if range_bytes < 100 else 400)
    (tmp_path / "bare.json").write_text(json.dumps(rows, ensure_ascii=False))
    (tmp_path / "wrapped.json").write_text(json.dumps({"snapshot": rows, "note": "{[ not a record"}, indent=1))
    (tmp_path / "none.json").write_text("[]")
    got = load_large_json_dump(spark, str(tmp_path), SCHEMA, range_bytes).collect()
    want = load_json_dump(spark, str(tmp_path), SCHEMA).collect()
    key = lambda r: (r.source_path.rsplit("/", 1)[-1], r.id, r.text, r.at)
    assert sorted(map(key, got), key=repr) == sorted((key(r) for r in want if r.id is not None), key=repr)
    assert len(got) == 2 * len(rows)


@pytest.mark.parametrize("text", ['[{"id": 1}, {"id": 2', '[{"id": 1}, {"text": "a}]'])
def test_damaged_files_are_named(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(Exception, match="broken.json"):
        json_records(spark, str(tmp_path), 10).collect()
