"""Streaming jobs: final results equal the batch jobs, also after a stop and restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewise.plans import mutations
from pricewise.sources.store import TableStore
from pricewise.streaming import counters


def split_table(src_dir, name, parts, order, direction="ascending"):
    """Copy the other tables and cut ``name`` into ``parts`` files in ``order`` (arrival order)."""
    out = tempfile.mkdtemp(prefix="pricewise-stream-in-")
    for f in os.listdir(src_dir):
        if f.endswith(".parquet") and f != f"{name}.parquet":
            shutil.copy(os.path.join(src_dir, f), out)
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by([(c, direction) for c in order])
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"{name}-{i:03d}.parquet"))
    return out


def fresh(spark, seed=None):
    base = tempfile.mkdtemp(prefix="pricewise-stream-")
    return TableStore(spark, os.path.join(base, "tables"), seed_dir=seed), os.path.join(base, "ckpt")


def test_vote_stream_equals_batch_totals(spark, sf0001):
    folder = split_table(sf0001, "vote_events", 4, ["ts", "vote_id"])
    store, ckpt = fresh(spark)
    got = {r.entry_id: r.votes for r in counters.vote_stream(spark, folder, store, ckpt, max_files=1).collect()}
    want = {r.entry_id: r.new_votes for r in mutations.apply_votes(spark, sf0001).collect()}
    assert got == want


def test_daily_activity_stream_restart_counts_once(spark, sf0001):
    folder = split_table(sf0001, "price_entries", 4, ["id"])
    store, ckpt = fresh(spark)
    # first run sees only two files, the restart sees all four
    hidden = tempfile.mkdtemp(prefix="pricewise-hidden-")
    for f in ["price_entries-002.parquet", "price_entries-003.parquet"]:
        shutil.move(os.path.join(folder, f), os.path.join(hidden, f))
    counters.daily_activity_stream(spark, folder, store, ckpt, max_files=1)
    for f in os.listdir(hidden):
        shutil.move(os.path.join(hidden, f), os.path.join(folder, f))
    got = {r.date: (r.uploads, r.verified) for r in counters.daily_activity_stream(spark, folder, store, ckpt,
                                                                                 max_files=1).collect()}
    e = spark.read.parquet(os.path.join(sf0001, "price_entries.parquet")).filter(F.col("timestamp").isNotNull())
    want = {r.date: (r.u, r.v) for r in e.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("u"), F.count_if(F.col("status") == "APPROVED").alias("v")).collect()}
    assert got == want


def test_feed_stream_restart_loads_each_row_once(spark, sf0001):
    import datetime as dt
    from pricewise.plans import ingest
    from pricewise.streaming import feed
    folder = split_table(sf0001, "gov_prices", 3, ["Arrival_Date", "Commodity", "Market"])
    store, ckpt = fresh(spark, folder)
    hidden = tempfile.mkdtemp(prefix="pricewise-hidden-")
    shutil.move(os.path.join(folder, "gov_prices-002.parquet"), os.path.join(hidden, "gov_prices-002.parquet"))
    feed.ingest_feed_stream(spark, folder, store, ckpt, max_files=1)
    shutil.move(os.path.join(hidden, "gov_prices-002.parquet"), os.path.join(folder, "gov_prices-002.parquet"))
    got = feed.ingest_feed_stream(spark, folder, store, ckpt, max_files=1)
    batch = ingest.ingest_gov_feed(spark, sf0001, dt.datetime(2030, 1, 1))
    key = ["item_name", "market", "district", "state", "price"]
    dated = F.col("timestamp") < F.lit(dt.datetime(2026, 1, 1))
    assert got.count() == got.dropDuplicates(key + ["timestamp"]).count()
    g_dated = sorted(repr(tuple(r)) for r in got.filter(dated).select(*key, "timestamp").collect())
    b_dated = sorted(repr(tuple(r)) for r in batch.filter(dated).select(*key, "timestamp").collect())
    assert got.filter(~dated).count() == batch.filter(~dated).count()
    assert g_dated == b_dated
    entries = store.read("price_entries")
    assert entries.select("id").distinct().count() == entries.count()
