"""Read-side jobs of the app: directory pages, moderators' queue and dashboard figures.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a lazy ``DataFrame``.  The SQL constants state the same results for
DuckDB over views named after the tables; tests compare both.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import dashboard as D
from pricewise.operators import directory as DIR
from pricewise.plans.mutations import source_tables
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables


def directory(spark: SparkSession, tables_dir: str, params: DIR.DirectoryParams = DIR.DirectoryParams()) -> DataFrame:
    """Searchable, paged price directory (first page, public view by default)."""
    t = Tables(spark, tables_dir)
    return DIR.directory(t.price_entries, t.commodities, t.markets, params)


def directory_json(spark: SparkSession, tables_dir: str,
                   params: DIR.DirectoryParams = DIR.DirectoryParams()) -> DataFrame:
    """The directory page as one JSON envelope ``{"total": n, "items": [...]}``."""
    first = directory(spark, tables_dir, dataclasses.replace(params, skip=0, limit=1))  # a later page may be empty
    return DIR.page_json(directory(spark, tables_dir, params), first.groupBy().agg(F.max("total")).scalar())


#: Pages of the published directory that share a folder.
CHAPTER_PAGES = 5000


def directory_pages(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The complete public directory as numbered pages of 20 entries.

    With a store, they are written to ``directory_pages``, from which ``published_page`` and ``entries_after`` read.
    """
    t = source_tables(spark, tables_dir, store)
    pages = DIR.numbered_pages(t.price_entries, t.commodities, t.markets)
    if store is None:
        return pages
    chapter = F.floor((F.col("page") - 1) / CHAPTER_PAGES).alias("chapter")
    store.replace("directory_pages", pages.select("*", chapter).repartitionByRange("pos").sortWithinPartitions("pos"), "chapter")
    return store.read("directory_pages").drop("chapter")


def published_page(store: TableStore, page: int) -> DataFrame:
    """One page of the published directory; reads the files of its folder that hold the page."""
    return store.read("directory_pages").where((F.col("chapter") == (page - 1) // CHAPTER_PAGES) & (F.col("page") == page)).drop("chapter").orderBy("pos")


def entries_after(store: TableStore, pos: int, limit: int = 20) -> DataFrame:
    """The entries that follow the one at ``pos`` in the published directory."""
    chapters = [(at - 1) // 20 // CHAPTER_PAGES for at in (pos + 1, pos + limit)]
    rows = store.read("directory_pages").where(F.col("chapter").between(*chapters) & F.col("pos").between(pos + 1, pos + limit))
    return rows.drop("chapter").orderBy("pos")


def review_queue(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 20) -> DataFrame:
    """Moderators' queue: a page of FLAGGED entries, newest first, with the total."""
    t = Tables(spark, tables_dir)
    return DIR.review_queue(t.price_entries, t.commodities, t.markets, skip, limit)


def directory_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commodity and market: approved price range, entry count and vote total."""
    t = Tables(spark, tables_dir)
    return DIR.directory_grouped(t.price_entries, t.commodities, t.markets)


def admin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard header: all entries, verified (exactly 'APPROVED') and pending."""
    return D.admin_stats(Tables(spark, tables_dir).price_entries)


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five commodities with the most entries (ties by name)."""
    t = Tables(spark, tables_dir)
    return D.top_items(t.price_entries, t.commodities)


def item_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-percent shares of the top five commodities plus an 'Others' slice, with chart colours."""
    t = Tables(spark, tables_dir)
    return D.item_share(t.price_entries, t.commodities)


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and verified entries on the seven latest dates that have entries."""
    return D.daily_activity(Tables(spark, tables_dir).price_entries)


def daily_activity_padded(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Seven daily bars, padded with zero days the way the dashboard pads them."""
    return D.daily_activity_padded(Tables(spark, tables_dir).price_entries, today)


def daily_activity_calendar(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Seven consecutive days ending at the latest active date, zeros where a day has none."""
    return D.daily_activity_calendar(Tables(spark, tables_dir).price_entries, today)


DIRECTORY_FIRST_PAGE_SQL = """
WITH rows AS (
  SELECT e.id, c.name AS item_name, e.price, m.district, m.name AS market, e.votes, e.status, e.timestamp
  FROM price_entries e JOIN commodities c ON e.item_id = c.id JOIN markets m ON e.location_id = m.id
  WHERE e.status = 'APPROVED'),
ranked AS (
  SELECT row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id DESC) AS pos, *, count(*) OVER () AS total
  FROM rows)
SELECT pos, id, item_name, price,
  CASE WHEN price IS NULL OR NOT isfinite(price) THEN NULL
       ELSE CAST(trunc(price * 0.95) AS BIGINT)::VARCHAR || ' - ' || CAST(trunc(price * 1.05) AS BIGINT)::VARCHAR
  END AS price_range,
  district, coalesce(district, 'None') || ' ' || coalesce(market, 'None') AS locality, votes, status, timestamp, total
FROM ranked WHERE pos <= 20
"""

REVIEW_QUEUE_FIRST_PAGE_SQL = """
WITH rows AS (
  SELECT e.id, c.name AS item_name, m.name AS market, m.district, e.price, e.votes, e.timestamp
  FROM price_entries e JOIN commodities c ON e.item_id = c.id JOIN markets m ON e.location_id = m.id
  WHERE e.status = 'FLAGGED'),
ranked AS (
  SELECT row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id DESC) AS pos, *, count(*) OVER () AS total
  FROM rows)
SELECT pos, id, item_name, market, district, price, votes, timestamp, total FROM ranked WHERE pos <= 20
"""

ADMIN_COUNTS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'APPROVED') AS verified,
       count(*) - count(*) FILTER (WHERE status = 'APPROVED') AS pending
FROM price_entries
"""

TOP_FIVE_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, c.name) AS INTEGER) AS rank, c.name AS item_name,
       count(*) AS entries
FROM price_entries e JOIN commodities c ON e.item_id = c.id
GROUP BY c.name ORDER BY entries DESC, item_name LIMIT 5
"""

ITEM_SHARE_SQL = """
WITH tot AS (SELECT count(*) AS total FROM price_entries),
top AS (
  SELECT c.name, count(*) AS n FROM price_entries e JOIN commodities c ON e.item_id = c.id
  GROUP BY c.name ORDER BY n DESC, c.name LIMIT 5),
shares AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS pos, name,
         CAST(CASE WHEN total > 0 THEN round_even(100.0e0 * n / total, 0) ELSE 0 END AS INTEGER) AS value
  FROM top, tot),
palette AS (
  SELECT ['#001A0C', '#004723', '#007539', '#00A34F', '#00D165', '#00FF7B', '#1FFF8B', '#5CFFAB', '#8AFFC2',
          '#B8FFDA'] AS p)
SELECT pos, name, value, p[((pos - 1) % 10) + 1] AS color FROM shares, palette
UNION ALL
SELECT CAST((SELECT count(*) FROM shares) + 1 AS INTEGER), 'Others',
       CAST(100 - coalesce((SELECT sum(value) FROM shares), 0) AS INTEGER), '#B8FFDA'
FROM tot WHERE total > 0 AND coalesce((SELECT sum(value) FROM shares), 0) < 100
"""

DAILY_ACTIVITY_LATEST_SQL = """
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS date, count(*) AS uploads,
         count(*) FILTER (WHERE status = 'APPROVED') AS verified
  FROM price_entries WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 7)
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS pos, date, strftime(date, '%b %d') AS day, uploads,
       verified
FROM d
"""

DAILY_ACTIVITY_PADDED_SQL = """
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS date, count(*) AS uploads,
         count(*) FILTER (WHERE status = 'APPROVED') AS verified
  FROM price_entries WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 7),
info AS (SELECT count(*) AS n, max(date) AS base FROM d),
pads AS (
  SELECT p AS pos, CAST(base - (7 - p + 1) * INTERVAL 1 DAY AS DATE) AS date, 0 AS uploads, 0 AS verified
  FROM info, range(1, 8 - n) t(p) WHERE n < 7),
act AS (
  SELECT row_number() OVER (ORDER BY date) + (SELECT 7 - n FROM info) AS pos, date, uploads, verified FROM d)
SELECT CAST(pos AS INTEGER) AS pos, date, strftime(date, '%b %d') AS day, CAST(uploads AS BIGINT) AS uploads,
       CAST(verified AS BIGINT) AS verified
FROM (SELECT * FROM pads UNION ALL SELECT * FROM act)
"""

DAILY_ACTIVITY_CALENDAR_SQL = """
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS date, count(*) AS uploads,
         count(*) FILTER (WHERE status = 'APPROVED') AS verified
  FROM price_entries WHERE timestamp IS NOT NULL GROUP BY 1),
spine AS (
  SELECT p AS pos, CAST((SELECT max(date) FROM d) - (7 - p) * INTERVAL 1 DAY AS DATE) AS date FROM range(1, 8) t(p))
SELECT CAST(pos AS INTEGER) AS pos, s.date, strftime(s.date, '%b %d') AS day, coalesce(uploads, 0) AS uploads,
       coalesce(verified, 0) AS verified
FROM spine s LEFT JOIN d ON s.date = d.date
"""

GROUPED_DIRECTORY_SQL = """
SELECT e.item_id, e.location_id, c.name AS item_name, c.unit, m.name AS market, m.district,
       min(CASE WHEN isfinite(e.price) THEN e.price END) AS min_price,
       max(CASE WHEN isfinite(e.price) THEN e.price END) AS max_price,
       count(*) AS entries, coalesce(sum(e.votes), 0) AS total_votes
FROM price_entries e JOIN commodities c ON e.item_id = c.id JOIN markets m ON e.location_id = m.id
WHERE e.status = 'APPROVED'
GROUP BY e.item_id, e.location_id, c.name, c.unit, m.name, m.district
"""

DIRECTORY_PAGES_SQL = """
WITH d AS (
  SELECT row_number() OVER (ORDER BY e.timestamp DESC NULLS FIRST, e.id DESC) AS pos, e.id, c.name AS item_name, e.price,
         CASE WHEN isfinite(e.price) THEN trunc(e.price * 0.95)::BIGINT || ' - ' || trunc(e.price * 1.05)::BIGINT END AS price_range,
         m.district, coalesce(m.district, 'None') || ' ' || m.name AS locality, e.votes, e.timestamp
  FROM price_entries e JOIN commodities c ON e.item_id = c.id JOIN markets m ON e.location_id = m.id WHERE e.status = 'APPROVED')
SELECT pos, (pos + 19) // 20 AS page, id, item_name, price, price_range, district, locality, votes, timestamp FROM d
"""
