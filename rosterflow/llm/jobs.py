"""Jobs over the stored ``documents`` and related tables, one row per document or page.

Each takes (spark, folder of tables) and reports what an operator of this
package finds, long texts and lists as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.decontaminate import benchmark_overlap
from rosterflow.llm.language import identify_languages
from rosterflow.llm.ngrams import score_texts
from rosterflow.llm.pieces import decode_pieces, encode_pieces
from rosterflow.llm.quality_model import score_quality
from rosterflow.llm.quality_rules import passes, rule_ledger
from rosterflow.llm.repeats import remove_repeats
from rosterflow.llm.simhash import near_duplicates
from rosterflow.llm.token_files import read_token_files, write_token_files
from rosterflow.llm.toxicity import score_toxicity
from rosterflow.llm.url_rules import judge_urls
from rosterflow.llm.whitening import whiten
from rosterflow.session import work_path
from rosterflow.sources.tables import read_table


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is by a language model of six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    scored = score_texts(docs, ~F.coalesce(held_out(7, 2), F.lit(False)))
    return scored.select("doc_id", F.coalesce(held_out(7, 2), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    found = identify_languages(read_table(spark, tables, "documents"), ~held_out(4, 2))
    return found.select("doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for each document, learned from the labels of two thirds of them."""
    found = score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out(3, 1))
    return found.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four fifths of them."""
    found = score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out(5, 0))
    return found.select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_word")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding along the four main directions of all of them, scaled to variance one."""
    return whiten(read_table(spark, tables, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


#: Which pages to keep out: (host, path, verdict).
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address rules allow each page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables, "pages"), rules)


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measure in each document, and whether the newest policy keeps it."""
    ledger = rule_ledger(read_table(spark, tables, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("basic-1")).alias("base_failed"), passes("full-1").alias("kept"), "failures")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids, and the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model", tokenizers)
    texts = decode_pieces(encode_pieces(read_table(spark, tables, "documents"), model), model)
    return texts.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as files of token ids, then say where each lies, as read back."""
    folder = work_path(spark, "tokens")
    write_token_files(read_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
