"""Streaming counters: running vote totals per entry and daily upload counts.

Both are Structured Streaming aggregations in update mode; the running totals
live in the state store (exactly-once through the checkpoint) and every
micro-batch logs the keys it changed.  The current value of a key is its
latest logged row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.sources.store import TableStore
from pricewise.sources.tables import SCHEMAS, read_table
from pricewise.streaming.runner import default_store, latest_per_key, run_to_end, stream_table


def vote_balance_stream(votes: DataFrame) -> DataFrame:
    """Running upvotes minus downvotes per entry named.

    Repeated deliveries of a vote_id count once across micro-batches, however late: every id seen is remembered, so a
    disk-backed state store suits large streams.  Votes with a null direction are ignored.
    """
    return votes.dropDuplicates(["vote_id"]).where("upvote IS NOT NULL").groupBy("entry_id").agg(
        F.sum(F.when(F.col("upvote"), 1).otherwise(-1)).alias("balance"))


def daily_counts_stream(entries: DataFrame) -> DataFrame:
    """Uploads and verified entries per calendar date of appended entries; late rows count on their date."""
    return (entries.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.count_if(F.col("status") == "APPROVED").alias("verified")))


def log_updates(agg: DataFrame, store: TableStore, log_name: str, checkpoint: str):
    """Run an update-mode aggregation, logging each micro-batch's changed rows with its batch number."""
    def write(batch: DataFrame, batch_id: int):
        store.append(log_name, batch.withColumn("batch", F.lit(batch_id).cast("bigint")), segment=batch_id + 1, writer=checkpoint)

    return run_to_end(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def vote_stream(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Vote totals of entries after reading every vote event file in ``tables_dir`` as a stream.

    The stream keeps only the balance of new votes; the stored votes are added here, once, and unknown entries drop out.
    """
    if store is None or checkpoint is None:
        store, checkpoint = default_store(spark, "vote-stream", None)
    votes = stream_table(spark, tables_dir, "vote_events", SCHEMAS["vote_events"], max_files)
    log_updates(vote_balance_stream(votes), store, "vote_balance_log", checkpoint)
    store.ensure("vote_balance_log", "entry_id long, balance long, batch long")
    balances = latest_per_key(store.read("vote_balance_log"), ["entry_id"], ["balance"])
    stored = read_table(spark, tables_dir, "price_entries").select(F.col("id").alias("entry_id"), F.coalesce("votes", F.lit(0)).alias("stored"))
    return balances.join(stored, "entry_id").select("entry_id", (F.col("stored") + F.col("balance")).cast("bigint").alias("votes"))


def daily_activity_stream(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Final per-day upload and verified counts after reading the entry files as a stream."""
    if store is None or checkpoint is None:
        store, checkpoint = default_store(spark, "activity-stream", None)
    entries = stream_table(spark, tables_dir, "price_entries", SCHEMAS["price_entries"], max_files)
    log_updates(daily_counts_stream(entries), store, "daily_counts_log", checkpoint)
    store.ensure("daily_counts_log", "date date, uploads long, verified long, batch long")
    return latest_per_key(store.read("daily_counts_log"), ["date"], ["uploads", "verified"])
