"""Continuous loading of government report files as they land in a folder.

Each micro-batch runs the batch loader against the store's state *before* that
batch (segments numbered below it) and writes its rows as the batch's own
segment of every table.  Replaying a batch after a failure therefore computes
the same rows against the same state and supersedes its earlier attempt, and
rows already loaded by earlier batches are never loaded again.  Rows without a
usable date take the batch's processing time and are compared on their other
key columns with earlier undated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import ingest as I
from pricewise.sources.feeds import GOV_SCHEMA, stream_gov_csv
from pricewise.sources.store import TableStore
from pricewise.streaming.runner import default_store, run_to_end, stream_table

REPORT_SCHEMA = ("item_name string, market string, district string, state string, price double, "
                 "timestamp timestamp_ntz, user_id long, role string, status string, votes int, distance_miles int")
UNDATED_SCHEMA = "item_name string, market string, district string, state string, price double"


def feed_loader(store: TableStore, checkpoint: str):
    """The ``foreachBatch`` function that loads one micro-batch of feed rows into ``store``."""
    for name in ["commodities", "markets", "accounts", "price_entries"]:
        store.ensure(name)
    store.ensure("feed_undated_keys", UNDATED_SCHEMA)

    def load(batch: DataFrame, batch_id: int):
        seg = batch_id + 1
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        before = {n: store.read(n, before_segment=seg, writer=checkpoint)
                  for n in ["commodities", "markets", "accounts", "price_entries", "feed_undated_keys"]}
        out, new_items, new_markets, rejects, item_map, market_map = I.ingest_gov(
            batch, before["commodities"], before["markets"], before["accounts"], before["price_entries"],
            as_of, undated_seen=before["feed_undated_keys"])
        entries = I.entry_rows(out, item_map, market_map, F.col("user_id"), F.col("role"), before["price_entries"])
        undated = out.filter(F.col("timestamp") == F.lit(as_of)).select(*I.UNDATED_KEY)
        store.append("commodities", new_items, segment=seg, writer=checkpoint)
        store.append("markets", new_markets, segment=seg, writer=checkpoint)
        store.append("price_entries", entries, segment=seg, writer=checkpoint)
        store.append("feed_undated_keys", undated, segment=seg, writer=checkpoint)
        store.append("feed_rejects", rejects, segment=seg, writer=checkpoint)
        store.append("feed_stream_report", out, segment=seg, writer=checkpoint)

    return load


def ingest_feed_stream(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                       checkpoint: str | None = None, max_files: int | None = None,
                       csv_folder: str | None = None) -> DataFrame:
    """All entries appended while streaming the feed files (Parquet in ``tables_dir`` or CSV in ``csv_folder``)."""
    if store is None or checkpoint is None:
        store, checkpoint = default_store(spark, "feed-stream", tables_dir)
    source = (stream_gov_csv(spark, csv_folder, max_files) if csv_folder
              else stream_table(spark, tables_dir, "gov_prices", GOV_SCHEMA, max_files))
    run_to_end(source.writeStream.foreachBatch(feed_loader(store, checkpoint)), checkpoint)
    store.ensure("feed_stream_report", REPORT_SCHEMA)
    return store.read("feed_stream_report")
