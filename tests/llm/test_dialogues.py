import random
from hashlib import sha256
from itertools import product as every

import pytest

from rosterflow.llm import dialogues
from rosterflow.llm.dialogues import conversation_digests, repair_conversations


def brute_force(turns):
    """The cheapest edits of a few (role initial, fault) by trying all, with up to two turns inserted at each place."""
    best = None
    for edits in every("KRD", repeat=len(turns)):
        for inserted in every(range(3), repeat=len(turns) + 1):
            audit, cost, roles = "I" * inserted[0], 3 * inserted[0], "?" * inserted[0]
            for (role, fault), edit, more in zip(turns, edits, inserted[1:]):
                if fault == "d" and edit != "D":
                    break
                cost += {"K": 0, "R": 3, "D": 4}[edit] + 3 * more + 3 * (fault == "t" and edit != "D")
                roles += {"K": role, "R": "?", "D": ""}[edit] + "?" * more
                audit += edit + "I" * more
            else:
                body = roles[1:] if roles[:1] == "s" else roles
                fits = len(body) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body)) and (body or not roles)
                if fits and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_repairs_equal_those_of_trying_everything(spark):
    rng = random.Random(3)
    # Made-up turns: the text says which fault the turn has.
    cases = [[(rng.choice("ssuuuaaax"), rng.choice("----td")) for _ in range(rng.randint(1, 5))] for _ in range(150)]
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    rows = [(c, t, roles[r], {"-": f"Turn {t}.", "t": f"cut {t}", "d": " \n"}[f]) for c, case in enumerate(cases) for t, (r, f) in enumerate(case)]
    summary, turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.cost, r.audit) for r in summary.collect()}
    for c, case in enumerate(cases):
        assert got[c] == brute_force([("-" if r == "x" else r, f) for r, f in case]), case
    repaired = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.at)):
        assert r.at == len(repaired.setdefault(r.conv_id, ""))
        repaired[r.conv_id] += r.role[0]
    for kept in repaired.values():
        assert kept.removeprefix("s").replace("ua", "") == "" and len(kept) > 1


def plain_summary(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        faults.append("blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen else
                      "truncated" if text.rstrip()[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")] + [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0]


def test_pieces_of_a_long_conversation_join(spark, monkeypatch):
    """Small batches cut conversations at any place; results must not change."""
    rng = random.Random(8)
    words = ["Yes.", "No.", "Perhaps", "Why?", "", "Go on."]
    rows = [(c, None if rng.random() < .1 else rng.randint(0, 300), rng.choice(["user", "assistant", "assistant", "system"]),
             rng.choice(words) + str(rng.randint(0, 40)) * (rng.random() < .7) + rng.choice(["", "."])) for c in (1, 1, 1, 2, None) for _ in range(120)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r for r in repair_conversations(df)[0].collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        cut = {r.conv_id: r for r in repair_conversations(df)[0].collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert whole == cut and set(whole) == {1, 2, None}
    for c, got in whole.items():
        turns = sorted(((t, r, x) for k, t, r, x in rows if k == c), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert [got.blank, got.duplicate, got.truncated, got.gaps] == plain_summary(turns)
        roles = "".join(r[0] for _, r, _ in turns)
        assert got.illegal == sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def test_odd_rows(spark):
    rows = [(1, None, None, None, 5), (1, None, None, None, 6), (2, 3, "user", "Hi.", 7), (2, 3, "user", "Hi.", 8), (3, 1, "user", "a" * 3_000_000, 9)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    summary, turns = repair_conversations(df)
    got = {r.conv_id: r for r in summary.collect()}
    assert (got[1].blank, got[1].audit, got[1].cost, got[1].gaps) == (2, "DD", 8, 0)
    assert (got[2].duplicate, got[2].audit, got[2].cost, got[2].gaps) == (1, "KDI", 7, 0)
    assert got[3].truncated == 1 and got[3].audit == "D"
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    assert digests == {2: sha256(b"user:Hi.\nassistant:").hexdigest()}
    assert repair_conversations(df.limit(0))[0].count() == 0 == repair_conversations(df.limit(0))[1].count()


def test_ropes_compare_like_their_spelling():
    rng = random.Random(1)
    parts = ["".join(rng.choice("DIKR") for _ in range(20)) for _ in range(6)]
    ropes = list(parts)
    for _ in range(60):
        ropes.append(dialogues.joined(rng.choice(ropes), rng.choice(ropes)))
    for a in ropes:
        for b in rng.sample(ropes, 10):
            assert dialogues.before(a, b) == (dialogues.spelled(a) < dialogues.spelled(b))


@pytest.mark.parametrize("text", ["0000000", "010101", "0012001200", "0", "55555550"])
def test_grammar_keeps_the_product(text):
    grammar, symbols = dialogues.Grammar(), [int(c) for c in text]
    import numpy as np
    got = grammar.compress(np.array(symbols * 2), np.array([0, len(symbols)]))
    want = dialogues.ALPHABET[symbols[0]]
    for s in symbols[1:]:
        want = dialogues.product(want, dialogues.ALPHABET[s])
    flat = lambda m: [[c and (c[0], dialogues.spelled(c[1])) for c in row] for row in m]
    assert flat(got[0]) == flat(want) == flat(got[1])
