"""Jobs over the approved price history: series, statistics and cleaning rules.

Every job takes a ``SparkSession`` and the tables folder and returns a lazy
``DataFrame``.  The SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import history as H
from pricewise.operators import official
from pricewise.operators import price_index as PI
from pricewise.sources.tables import Tables


def _em(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.price_entries, t.markets


def approved_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved entries with their market's district: the input of every forecasting job."""
    return H.approved_history(*_em(spark, tables_dir))


def item_price_history(spark: SparkSession, tables_dir: str, item: str = " rice ") -> DataFrame:
    """Approved prices of the commodity a user names (canonical catalogue name)."""
    t = Tables(spark, tables_dir)
    return H.item_price_history(t.price_entries, t.commodities, item)


def active_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item_id, district) pairs with approved prices."""
    return H.active_pairs(*_em(spark, tables_dir))


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample std, min, max, median and MAD per located series."""
    return H.series_stats(*_em(spark, tables_dir))


def item_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: count, mean and population std of approved finite prices."""
    return H.item_price_stats(Tables(spark, tables_dir).price_entries)


def prior_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every entry: moments of the earlier approved prices of its item."""
    return H.prior_stats(Tables(spark, tables_dir).price_entries)


def daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median approved price per series and day."""
    return H.daily_median(H.located_history(*_em(spark, tables_dir)))


def approx_daily_median(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate (rank error 1/accuracy) median per series and day with bounded memory."""
    return H.approx_daily_median(H.located_history(*_em(spark, tables_dir)), accuracy)


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production cleaning: daily medians, then the MAD or spike rule once per series."""
    return H.clean_history(*_em(spark, tables_dir))


def outliers_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level z-score cleaning (rows more than 3 sample deviations out dropped)."""
    return H.outliers_z(*_em(spark, tables_dir), strict=False)


def outliers_z_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict row-level z-score cleaning (rows 3 or more deviations out dropped)."""
    return H.outliers_z(*_em(spark, tables_dir), strict=True)


def holdout_split(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """Clean daily series labelled 'train' / 'test' (the k latest days)."""
    return H.holdout_split(H.clean_history(*_em(spark, tables_dir)), k)


def first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean days and the first / last day and price of each series."""
    return H.first_last(H.clean_history(*_em(spark, tables_dir)))


def persistence_baseline(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """The last training price carried over the k test days of each long series."""
    return H.persistence_baseline(H.clean_history(*_em(spark, tables_dir)), k)


def floor_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saturation floor and cap per series from its z-cleaned prices."""
    return H.floor_ceiling(H.outliers_z(*_em(spark, tables_dir), strict=False))


def route_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasting tier per series from its number of clean days, with the reason."""
    return H.route_models(*_em(spark, tables_dir))


_HISTORY = """
hist AS (
  SELECT e.id, e.item_id, m.district, e.price, e.timestamp
  FROM price_entries e JOIN markets m ON e.location_id = m.id
  WHERE e.status = 'APPROVED' AND m.district IS NOT NULL)"""

_CLEAN = _HISTORY + """,
pts AS (
  SELECT item_id, district, CAST(timestamp AS DATE) AS ds, price FROM hist
  WHERE timestamp IS NOT NULL AND price IS NOT NULL AND isfinite(price) AND price > 0),
daily AS (SELECT item_id, district, ds, median(price) AS y FROM pts GROUP BY item_id, district, ds),
s1 AS (
  SELECT *, count(*) OVER (PARTITION BY item_id, district) AS n, median(y) OVER (PARTITION BY item_id, district) AS med
  FROM daily),
s2 AS (SELECT *, median(abs(y - med)) OVER (PARTITION BY item_id, district) AS mad FROM s1),
clean AS (
  SELECT item_id, district, ds, y FROM s2
  WHERE CASE WHEN n < 3 THEN true
             WHEN mad > 0 THEN 0.6745e0 * abs(y - med) / mad <= 6
             WHEN med > 0 THEN y >= med / 10 AND y <= med * 10
             ELSE true END)"""

_ZROWS = _HISTORY + """,
zr AS (SELECT * FROM hist WHERE timestamp IS NOT NULL AND price IS NOT NULL AND isfinite(price)),
zg AS (SELECT item_id, district, count(*) AS n, avg(price) AS m, stddev_samp(price) AS s FROM zr
       GROUP BY item_id, district)"""

def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price level of groceries per state, chained over the commodities priced in both months."""
    t = Tables(spark, tables_dir)
    return PI.chained_index(PI.monthly_medians(t.price_entries, t.markets))


def district_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dear each district is in each year, compared over the commodities that districts share."""
    return PI.district_levels(PI.yearly_medians(*_em(spark, tables_dir)))


def compare_official_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price reported by users next to the latest official price of that commodity and district."""
    t = Tables(spark, tables_dir)
    return official.compare_official_prices(t.price_entries, t.markets, t.accounts)


OFFICIAL_COMPARISON_SQL = """
WITH e AS (SELECT e.*, m.district, e.user_id IN (SELECT id FROM accounts WHERE role = 'bot') AS fed
           FROM price_entries e LEFT JOIN markets m ON m.id = e.location_id WHERE e.timestamp IS NOT NULL),
o AS (SELECT item_id, district, timestamp, max(id) AS official_id, arg_max(price, id) AS official_price FROM e
      WHERE fed AND status = 'APPROVED' AND isfinite(price) AND price > 0 GROUP BY ALL)
SELECT r.id, r.item_id, r.district, r.status, r.price, official_id, official_price,
       CAST(floor(epoch_us(r.timestamp - o.timestamp) / 86400000000) AS INT) AS age_days,
       CASE WHEN isfinite(r.price) THEN r.price / official_price END AS ratio
FROM (SELECT * FROM e WHERE fed IS NOT TRUE AND role = 'user') r
ASOF LEFT JOIN o ON r.item_id = o.item_id AND r.district = o.district AND r.timestamp >= o.timestamp
"""


MONTHLY_PRICE_INDEX_SQL = """
WITH p AS (SELECT m.state, e.item_id, date_trunc('month', e.timestamp)::DATE AS month, median(e.price) AS p
           FROM price_entries e JOIN markets m ON e.location_id = m.id
           WHERE e.status = 'APPROVED' AND e.timestamp IS NOT NULL AND isfinite(e.price) AND e.price > 0 AND m.state IS NOT NULL GROUP BY ALL),
months AS (SELECT state, month, lag(month) OVER (PARTITION BY state ORDER BY month) AS last_month FROM (SELECT DISTINCT state, month FROM p)),
c AS (SELECT m.state, m.month, count(b.p) AS items, avg(ln(a.p / b.p)) AS change
      FROM months m JOIN p a USING (state, month)
      LEFT JOIN p b ON b.state = m.state AND b.month = m.last_month AND b.item_id = a.item_id GROUP BY ALL)
SELECT state, month, items, exp(change) AS change,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY state ORDER BY month)) AS price_index FROM c
"""

APPROVED_HISTORY_SQL = """
SELECT e.id, e.item_id, m.district, e.price, e.timestamp
FROM price_entries e JOIN markets m ON e.location_id = m.id WHERE e.status = 'APPROVED'
"""

RICE_PRICE_HISTORY_SQL = """
SELECT e.id, e.price FROM price_entries e JOIN commodities c ON e.item_id = c.id
WHERE e.status = 'APPROVED' AND c.name = 'Rice (General)'
"""

ACTIVE_PAIRS_SQL = """
SELECT DISTINCT e.item_id, m.district FROM price_entries e JOIN markets m ON e.location_id = m.id
WHERE e.status = 'APPROVED'
"""

SERIES_STATS_SQL = "WITH" + _HISTORY + """,
p AS (SELECT item_id, district, price FROM hist WHERE price IS NOT NULL AND isfinite(price) AND price > 0),
g AS (SELECT item_id, district, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
             max(price) AS max, median(price) AS median FROM p GROUP BY item_id, district),
d AS (SELECT p.item_id, p.district, median(abs(p.price - g.median)) AS mad FROM p JOIN g USING (item_id, district)
      GROUP BY p.item_id, p.district)
SELECT g.item_id, g.district, n, mean, std, min, max, median, mad FROM g JOIN d USING (item_id, district)
"""

ITEM_PRICE_STATS_SQL = """
SELECT item_id, count(*) AS n, avg(price) AS mean, stddev_pop(price) AS std FROM price_entries
WHERE status = 'APPROVED' AND price IS NOT NULL AND isfinite(price) GROUP BY item_id
"""

PRIOR_STATS_SQL = """
WITH r AS (
  SELECT id, item_id, timestamp,
         CASE WHEN status = 'APPROVED' AND price IS NOT NULL AND isfinite(price) THEN price END AS x
  FROM price_entries WHERE timestamp IS NOT NULL)
SELECT id, item_id, count(x) OVER w AS prior_n, avg(x) OVER w AS prior_mean, stddev_pop(x) OVER w AS prior_std
FROM r WINDOW w AS (PARTITION BY item_id ORDER BY timestamp, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

DAILY_MEDIAN_SQL = "WITH" + _HISTORY + """
SELECT item_id, district, CAST(timestamp AS DATE) AS ds, median(price) AS y, count(*) AS n FROM hist
WHERE timestamp IS NOT NULL AND price IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY item_id, district, CAST(timestamp AS DATE)
"""

CLEAN_DAILY_SERIES_SQL = "WITH" + _CLEAN + """
SELECT item_id, district, ds, y FROM clean
"""

ZSCORE_KEPT_ROWS_SQL = "WITH" + _ZROWS + """
SELECT zr.id, zr.item_id, zr.district, zr.timestamp, zr.price FROM zr JOIN zg USING (item_id, district)
WHERE NOT (n > 5 AND s > 0) OR abs(zr.price - m) / s <= 3
"""

ZSCORE_STRICT_KEPT_ROWS_SQL = "WITH" + _ZROWS + """
SELECT zr.id, zr.item_id, zr.district, zr.timestamp, zr.price FROM zr JOIN zg USING (item_id, district)
WHERE NOT (n > 5 AND s > 0) OR abs(zr.price - m) / s < 3
"""

HOLDOUT_SPLIT_SQL = "WITH" + _CLEAN + """
SELECT item_id, district, ds, y,
       CASE WHEN row_number() OVER (PARTITION BY item_id, district ORDER BY ds DESC) <= 7 THEN 'test' ELSE 'train'
       END AS part
FROM clean
"""

FIRST_LAST_SQL = "WITH" + _CLEAN + """
SELECT item_id, district, count(*) AS n, min(ds) AS first_ds, arg_min(y, ds) AS first_y, max(ds) AS last_ds,
       arg_max(y, ds) AS last_y
FROM clean GROUP BY item_id, district
"""

PERSISTENCE_BASELINE_SQL = "WITH" + _CLEAN + """,
r AS (SELECT *, row_number() OVER (PARTITION BY item_id, district ORDER BY ds DESC) AS rk,
             count(*) OVER (PARTITION BY item_id, district) AS cnt FROM clean)
SELECT t.item_id, t.district, t.ds, t.y AS actual, b.y AS baseline
FROM r t JOIN r b ON t.item_id = b.item_id AND t.district = b.district AND b.rk = 8
WHERE t.rk <= 7 AND t.cnt > 7
"""

FLOOR_CEILING_SQL = "WITH" + _ZROWS + """,
kept AS (SELECT zr.* FROM zr JOIN zg USING (item_id, district) WHERE NOT (n > 5 AND s > 0) OR abs(zr.price - m) / s <= 3)
SELECT item_id, district, min(price) AS min_price, max(price) AS max_price,
       greatest(1.0e0, 0.7e0 * min(price)) AS floor, 1.5e0 * max(price) AS cap
FROM kept GROUP BY item_id, district HAVING count(*) >= 10
"""

ROUTE_MODELS_SQL = "WITH" + _CLEAN + """,
inp AS (SELECT item_id, district, count(*) AS input_rows FROM hist
        WHERE timestamp IS NOT NULL AND price IS NOT NULL GROUP BY item_id, district),
cl AS (SELECT item_id, district, count(*) AS cleaned_rows FROM clean GROUP BY item_id, district),
j AS (SELECT inp.item_id, inp.district, input_rows, coalesce(cleaned_rows, 0) AS cleaned_rows
      FROM inp LEFT JOIN cl USING (item_id, district))
SELECT item_id, district, input_rows, cleaned_rows,
       CASE WHEN cleaned_rows < 30 THEN 'fallback' ELSE 'prophet' END AS method,
       CASE WHEN cleaned_rows < 10 THEN 'insufficient_clean_history'
            WHEN cleaned_rows < 30 THEN 'below_prophet_threshold' END AS warning
FROM j
"""
