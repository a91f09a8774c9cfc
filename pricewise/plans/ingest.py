"""Feed loading jobs: government report, market-monitor export and its series preparation.

The jobs read the feed tables from the tables folder (the same all-text
columns the CSV readers in ``pricewise.sources.feeds`` produce).  With a
``TableStore`` they also append the new entries, commodities, markets and
stewards and write the rejected rows with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import ingest as I
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables


#: Time of feed rows without a usable date, unless the caller gives another; fixed, so that a repeated load finds them again.
UNDATED = dt.datetime(2026, 1, 1)


def _src(spark, tables_dir, store):
    if store is not None:
        class _StoreTables:
            def __getattr__(self, name):
                return store.read(name)
        return _StoreTables()
    return Tables(spark, tables_dir)


def ingest_gov_feed(spark: SparkSession, tables_dir: str, as_of: dt.datetime = UNDATED,
                    store: TableStore | None = None, feed: DataFrame | None = None) -> DataFrame:
    """New price entries from the government report (bot account, votes 100, APPROVED)."""
    t = _src(spark, tables_dir, store)
    feed = feed if feed is not None else t.gov_prices
    out, new_items, new_markets, rejects, item_map, market_map = I.ingest_gov(
        feed, t.commodities, t.markets, t.accounts, t.price_entries, as_of)
    if store is not None:
        rows = I.entry_rows(out, item_map, market_map, F.col("user_id"), F.col("role"), t.price_entries)
        store.replace("gov_ingest_report", out)
        store.append("commodities", new_items)
        store.append("markets", new_markets)
        store.append("price_entries", rows)
        store.replace("gov_rejects", rejects)
        return store.read("gov_ingest_report")
    return out


def ingest_wfp_feed(spark: SparkSession, tables_dir: str, as_of: dt.datetime = UNDATED,
                    store: TableStore | None = None) -> DataFrame:
    """New price entries from the market-monitor export, each under its district's steward."""
    t = _src(spark, tables_dir, store)
    out, new_items, new_markets, new_stewards, rejects, item_map, market_map = I.ingest_wfp(
        t.wfp_prices, t.commodities, t.markets, t.accounts, t.price_entries, as_of)
    if store is not None:
        store.replace("wfp_ingest_report", out)
        store.append("commodities", new_items)
        store.append("markets", new_markets)
        store.append("accounts", new_stewards)
        stewards = store.read("accounts").select(F.col("email").alias("steward_email"),
                                                 F.col("id").alias("_steward_id"))
        with_user = out.join(stewards, "steward_email", "left")
        rows = I.entry_rows(with_user, item_map, market_map, F.col("_steward_id"), F.lit("admin"),
                            t.price_entries)
        store.append("price_entries", rows)
        store.replace("wfp_rejects", rejects)
        return store.read("wfp_ingest_report")
    return out


def preprocess_wfp_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean numbered series table of the market-monitor export."""
    return I.preprocess_wfp(Tables(spark, tables_dir).wfp_prices)


def pair_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (commodity text, district) of the market-monitor export."""
    return I.pair_sizes(Tables(spark, tables_dir).wfp_prices)


def densify_history(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Thirty synthetic daily prices per export series around its median (seeded)."""
    return I.densify(preprocess_wfp_csv(spark, tables_dir), seed)


_NUMBER = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PAIR_SIZES_SQL = """
SELECT commodity AS item_name, admin2 AS district, count(*) AS rows FROM wfp_prices
WHERE date IS DISTINCT FROM '#date' AND commodity IS NOT NULL AND admin2 IS NOT NULL
GROUP BY commodity, admin2
"""

PREPROCESSED_WFP_SQL = """
WITH r AS (
  SELECT commodity AS item_name, admin2 AS district, admin1 AS state,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS ds,
         CASE WHEN regexp_full_match(trim(price, ' \t\n\r'), """ + _NUMBER + """)
              THEN TRY_CAST(trim(price, ' \t\n\r') AS DOUBLE) END AS y
  FROM wfp_prices WHERE date IS DISTINCT FROM '#date'),
v AS (SELECT * FROM r WHERE ds IS NOT NULL AND y IS NOT NULL AND isfinite(y)),
s AS (SELECT item_name, avg(y) AS m, stddev_samp(y) AS sd FROM v GROUP BY item_name),
k AS (SELECT v.* FROM v JOIN s USING (item_name)
      WHERE abs(CASE WHEN sd IS NULL OR sd = 0 THEN 0 ELSE (y - m) / sd END) < 3),
n AS (SELECT item_name, dense_rank() OVER (ORDER BY CAST(item_name AS BLOB)) AS item_id
      FROM (SELECT DISTINCT item_name FROM k))
SELECT n.item_id, k.item_name, k.district, k.state, k.ds, k.y FROM k JOIN n USING (item_name)
"""
