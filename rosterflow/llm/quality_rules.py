"""A ledger of quality rules: each evaluated once, then combined into policies.

The ledger keeps, for every document, what was measured and a bit for each rule
that failed. A policy is a set of bits, so new versions of a policy, and what
each rule adds to one, need no second look at the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8

#: Rules by name: a document fails where the condition over its measurements holds. A rule's place is its bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Versions of the policy that decides which documents stay; versions are added, never changed.
POLICIES = {
    "basic-1": ["few_words", "repeated_words"],
    "full-1": list(RULES),
}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use; NULL and empty texts have none of anything.

    Words end at ASCII white space. ``n_repeat_words`` counts the words inside
    runs of eight words that occur at least twice in the text.
    """
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    words = text.select(
        "doc_id", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    hashed = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = hashed.withColumn("runs", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))))).drop("hashes")
    # Only texts in which a run recurs have their runs sorted to find which.
    ordered = runs.withColumn("ordered", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("runs")
    again = F.filter("ordered", lambda run, i: (
        (F.get("ordered", i - 1)["hash"].eqNullSafe(run["hash"])) | (F.get("ordered", i + 1)["hash"].eqNullSafe(run["hash"]))))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda run: run["at"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, at: F.struct((at + WINDOW).alias("end"),
                                  (done["words"] + at + WINDOW - F.greatest(done["end"], at)).alias("words")),
        lambda done: done["words"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def policy_bits(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document and ``failures``, one bit for each rule of ``RULES`` that it fails.

    The ledger is written once, so no filter on it evaluates a rule again.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return materialize(measure(docs).withColumn("failures", reduce(Column.bitwiseOR, bits)))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(POLICIES[policy]))) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule does in a policy: ``rule``, ``failed`` and ``failed_alone``, in documents.

    Without a rule, the policy would keep the documents that fail it alone.
    Documents are first counted by their failure bits, so the ledger is read once.
    """
    bits = F.col("failures").bitwiseAND(F.lit(policy_bits(POLICIES[policy])))
    counts = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_bits([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy])))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone")))
