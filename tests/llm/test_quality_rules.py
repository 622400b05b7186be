import random
import re

from rosterflow.llm.quality_rules import POLICIES, RULES, measure, passes, policy_ablation, rule_ledger


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def sample():
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a", "\x0ba\x0cb\r\nc ", "a b c d e f g h", "a " * 9, "été 🙂 | <b>\u00a0x", "\u2028a b"]
    for n in (5, 20, 80, 300):
        for kinds in (2, 10, 200):
            words = [rng.choice("abcdé#|") * rng.randint(1, 3) + str(rng.randrange(kinds)) for _ in range(n)]
            words += words[3:15] if n > 20 else []
            texts.append("".join(w + rng.choice([" ", " ", "\n", "  ", "\n\n"]) for w in words))
            texts.append("\n".join(rng.choice(["same line", "other", " ", words[0]]) for _ in range(n)))
    return texts + texts[-1:]


def test_measures_equal_a_plain_reading(spark):
    texts = sample()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: {k: v for k, v in r.asDict().items() if k != "doc_id"} for r in measure(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert measure(docs.limit(0)).count() == 0


def test_policies_and_ablations_follow_from_the_ledger(spark):
    texts = sample()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fails = {i: [r for r, rule in RULES.items() if eval(rule.replace("AND", "and"), {}, plain_measures(t))] for i, t in enumerate(texts)}
    ledger = rule_ledger(docs)
    for policy, rules in POLICIES.items():
        kept = {r.doc_id for r in ledger.where(passes(policy)).collect()}
        assert kept == {i for i, f in fails.items() if not set(f) & set(rules)}
        got = {r.rule: (r.failed, r.failed_alone) for r in policy_ablation(ledger, policy).collect()}
        assert got == {r: (sum(r in f for f in fails.values()), sum([x for x in f if x in rules] == [r] for f in fails.values()))
                       for r in rules}


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = measure(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
