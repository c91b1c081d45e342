"""Prepare a table of documents for language-model training.

Each stage takes the session, the documents that the stage before it left, and the folder with the other
tables.  What it returns is written as Parquet and read again for the next one.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import decontamination, jaccard_join, sentence_pieces, substring_dedup, toxicity
from clickweave.session import scratch_path
from clickweave.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text, and the number of characters where there is one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]), into="_toxicity")
    return scored.where("_toxicity.score <= 0.5").drop("_toxicity")


def _one_row_of_each_id(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The least row of each id, and all rows without one; each task first finds its own least rows."""
    named = docs.where(F.col("doc_id").isNotNull())
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    least = named.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    path = scratch_path(spark, "one-row-of-each-id")
    least.union(docs.where(F.col("doc_id").isNull())).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each id, and the document with the smallest id of each group of near duplicates."""
    docs = _one_row_of_each_id(spark, docs)
    groups = jaccard_join.near_duplicates(docs, shingle=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    result = substring_dedup.remove_repeats(docs, into="_kept", in_place=True)
    return _with_text(result, F.when(F.col("_kept.n_removed") > 0, F.col("_kept.kept")).otherwise(F.col("text"))).drop("_kept")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    result = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]), into="_found")
    return _with_text(result, F.coalesce("_found.clean", "text")).drop("_found")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    result = sentence_pieces.encode(docs.select("doc_id", "text"), model, into="_encoded")
    return result.select("doc_id", "_encoded.n_tokens", "_encoded.ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
