"""From raw documents to token ids: clean a text corpus for training a language model.

``run`` applies the stages in order. Each takes what the one before kept, read
again from where it was written, and all but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.decontaminate import benchmark_overlap
from rosterflow.llm.language import UNKNOWN, identify_languages
from rosterflow.llm.pieces import decode_pieces, encode_pieces
from rosterflow.llm.repeats import remove_repeats
from rosterflow.llm.simhash import near_duplicates
from rosterflow.session import materialize
from rosterflow.sources.tables import read_table


def packed(docs: DataFrame, *names: str) -> DataFrame:
    """These columns, and all others in one, so that operators may name theirs as they like."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in names]
    return docs.select(*names, F.struct(F.lit(0).alias("c"), *others).alias("other_columns"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in rows.columns and c in DOCUMENT else F.col(f"other_columns.c{i}").alias(c)
                         for i, c in enumerate(docs.columns)])


#: Columns that stages read or change; ``packed`` gets those that its stage needs.
DOCUMENT = ("doc_id", "text", "lang")


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents without a language, and give those without a label the one found."""
    rows = packed(docs, *DOCUMENT)
    found = identify_languages(rows, F.lit(True), keep=tuple(rows.columns)).where(F.col("lang_pred") != UNKNOWN)
    return unpacked(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows.

    Different texts under one id are judged each by itself. Documents without
    an id come after all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text).alias("text"))
    copies = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("doc_id != component_id").select(
        F.col("doc_id").alias("near_copy")).distinct()
    return docs.join(copies, key == F.col("near_copy"), "left_anti").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that stand in an earlier document too; what is left of a document stays."""
    rows = packed(docs, "doc_id", "text")
    left = remove_repeats(rows, keep=("doc_id", "other_columns"), whole_characters=True)
    left = unpacked(left.select("doc_id", F.col("kept").cast("string").alias("text"), "other_columns"), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are largely passages of the benchmark; each row is judged by its own text, whatever its id."""
    rows = packed(docs, "doc_id", "text")
    found = benchmark_overlap(rows, read_table(spark, tables, "benchmark"), keep=tuple(rows.columns))
    return unpacked(found.where("NOT contaminated"), docs)


def to_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The ids of each document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated-passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", to_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``: ``doc_id``, ``tokens`` and ``text``."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
