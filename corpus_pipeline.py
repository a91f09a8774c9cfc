"""Cleaning and packing of a text corpus: each stage reads what the one before it kept.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import near_dedup, packing, quality_rules, secret_scan, substring_dedup
from pricewise.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where the documents have that column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    dropped = near_dedup.near_duplicates(docs).where("not keep").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that already stand in an earlier one; other texts stay as they are."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    joined = docs.select("doc_id", F.struct(*docs.columns).alias("own")).join(cut, "doc_id", "left")
    text = F.coalesce("kept_text", "own.text").alias("text")
    return _measured(joined.select(*[text if name == "text" else F.col(f"own.`{name}`") for name in docs.columns]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return _measured(secret_scan.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality_rules", drop_junk),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
