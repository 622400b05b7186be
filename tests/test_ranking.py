"""Distributed ordering helpers against plain Python."""

import random

from rosterflow.operators.ranking import with_previous


def test_with_previous_matches_python(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["big"] * 8 + ["a", "b", "c"]), rnd.choice(["x", "y"]), rnd.randint(0, 20), f"e{i:04d}",
             rnd.choice([None, "v1", "v2", "v3"])) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, f string, t int, id string, v string").repartition(5)
    got = {r.id: (r._prev, r._has_prev) for r in
           with_previous(df, ["g", "f"], ["t", "id"], "v", "_prev").collect()}
    want = {}
    for key in {(g, f) for g, f, *_ in rows}:
        group = sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: (r[2], r[3]))
        for i, r in enumerate(group):
            want[r[3]] = (group[i - 1][4], True) if i else (None, False)
    assert got == want
