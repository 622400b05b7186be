"""Merging people stored more than once, also those linked only through others."""

import random
from collections import Counter, defaultdict

import pytest

from rosterflow.operators import edits
from rosterflow.operators.links import last_targets, linked_groups
from rosterflow.plans import roster_reports as rr
from rosterflow.sources.tables import Tables
from tests.builders import members


def plain_groups(pairs):
    group = {i: {i} for p in pairs for i in p}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {i: min(g) for i, g in group.items()}


def test_groups_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    name = lambda i: f"{i * 7919 % 1000:03}"
    pairs = [(name(i), name(i + 1)) for i in range(120)] + [(name(300), name(i)) for i in range(301, 340)] + [(name(i), name(400 + (i + 1) % 30)) for i in range(400, 430)]
    pairs += [(name(rng.randint(500, 700)), name(rng.randint(500, 700))) for _ in range(90)]
    df = spark.createDataFrame(pairs + [(None, "x"), ("000", None)], "a string, b string")
    assert {r.id: r.group for r in linked_groups(df, "a", "b").collect()} == plain_groups(pairs)
    assert linked_groups(df.limit(0), "a", "b").count() == 0


def test_ends_of_chains_and_circles(spark):
    links = [("a", "b"), ("b", "c"), ("c", "d"), ("e", "d"), ("p", "q"), ("q", "r"), ("r", "p"), ("s", "p"), ("z", "z")]
    got = {r.source: r.target for r in last_targets(spark.createDataFrame(links, "source string, target string"), "source", "target").collect()}
    assert got == {"a": "d", "b": "d", "c": "d", "e": "d"}


def test_chained_pairs_keep_the_last_member(spark):
    m = members(spark, [{"id": i, "full_name": i, "original_full_name": i.upper()} for i in "abcxy"])
    pairs = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("y", "x")], "keep_id string, drop_id string")
    visits = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "x"), (5, None)], "id int, member_id string")
    kept, report, children = edits.merge_duplicates(m, pairs, {"visits": (visits, "member_id")})
    assert {r.id for r in kept.collect()} == {"c", "x", "y"}
    assert {r.drop_id: (r.keep_id, r.repointed) for r in report.collect()} == {"a": ("c", 1), "b": ("c", 1)}
    assert {r.id: r.member_id for r in children["visits"].collect()} == {1: "c", 2: "c", 3: "c", 4: "x", 5: None}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_merged_tables_equal_a_plain_merge(spark, data_root, tmp_path, sample):
    root = f"{data_root}/{sample}"
    report = {r.drop_id: tuple(r)[1:] for r in rr.merged_duplicates(spark, root, out=str(tmp_path)).collect()}
    before, after = Tables(spark, root), Tables(spark, str(tmp_path))
    stored = {m.id: m for m in before["members"].collect()}
    groups = defaultdict(list)
    for i, g in plain_groups([(r.member_a, r.member_b) for r in rr.probable_duplicates(spark, root).collect()]).items():
        groups[g].append(stored[i])
    named = Counter(r[c] for name, c in rr.MEMBER_REFERENCES.items() for r in before[name].select(c).collect())
    want, names = {}, {}
    for group in groups.values():
        some = [m for m in group if m.is_non_member is not True] or group
        keep = min(m.id for m in some)
        seen = lambda m: m.lcr_last_seen_at.timestamp() if m.lcr_last_seen_at else float("-inf")
        top = min(some, key=lambda m: (-seen(m), m.id))
        names[keep] = top.original_full_name if top.original_full_name is not None else top.full_name
        want |= {m.id: (keep, names[keep], named[m.id]) for m in group if m.id != keep}
    assert report == want and want
    merged = {m.id: m for m in after["members"].collect()}
    assert set(merged) == set(stored) - set(want)
    assert all(m.original_full_name == names.get(i, stored[i].original_full_name) for i, m in merged.items())
    for name, column in rr.MEMBER_REFERENCES.items():
        rows = after[name].collect()
        assert not {r[column] for r in rows} & set(want) and after[name].columns == before[name].columns
        if name != "ministering_assignments":
            assert len(rows) == before[name].count()
    pairs = Counter((r.minister_member_id, r.household_id, r.assignment_type) for r in after["ministering_assignments"].collect())
    assert set(pairs.values()) == {1}
