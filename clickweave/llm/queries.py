"""Jobs over a folder of tables, with the parameters that production runs use.

Each takes the session and the folder, and returns one row for each document with ids, counts and
digests instead of texts.
"""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    decontamination,
    jaccard_join,
    language_model,
    license_rules,
    page_text,
    quality_rules,
    sentence_pieces,
    substring_dedup,
    token_alignment,
    token_counts,
    toxicity,
)
from clickweave.sources.tables import read_table


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of ten words of benchmark items."""
    documents, items = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"])
    found = decontamination.find_passages(documents, items, window=10)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        _digest(F.concat_ws(",", "found.items")).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier document has."""
    result = substring_dedup.remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]), window=13)
    return result.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", _digest(F.col("deduplicated.kept")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), shingle=4, percent=85)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), held_out)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    result = sentence_pieces.encode(read_table(spark, folder, "documents", ["doc_id", "text"]), _tokenizer("piece_bpe_32k.model"), full=False)
    return result.select("doc_id", "encoded.n_tokens", "encoded.ids_sha256", "encoded.decoded_sha256")


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and the licence sentences it has."""
    return license_rules.find_licences(read_table(spark, folder, "documents", ["doc_id", "text"])).select("doc_id", "licence.licences", "licence.sentences")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from labels of four fifths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    result = toxicity.score_toxicity(read_table(spark, folder, "documents", ["doc_id", "text"]), labels)
    return result.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "toxicity.score", "toxicity.predicted")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it is worth keeping."""
    result = quality_rules.clean_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "base_failed", "kept")
    return result.select("doc_id", *(f"quality.{x}" for x in names))


def token_counts_of_documents(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Byte-level BPE tokens of each document, and whether it is longer than a context of ``limit`` tokens."""
    result = token_counts.count_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), _tokenizer("byte_bpe_50k.json"))
    return result.select("doc_id", "counted.n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > limit).alias("over_limit"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of each document in two vocabularies belong together, and how usual their links are."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    result = token_alignment.align(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), full=False)
    return result.drop("groups")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    result = page_text.extract_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return result.select("page_id", "url", "extracted.text", "extracted.n_chars")
