"""Linear forecasts, backtests and accuracy reports as jobs over the tables folder.

The SQL constants state the same results for DuckDB over views named after
the tables; tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricewise.functions.scalars import round_exact_sql as _r
from pricewise.operators import evaluate as E
from pricewise.operators import forecast_linear as L
from pricewise.operators import history as H
from pricewise.plans.history import _CLEAN, _HISTORY
from pricewise.sources.tables import Tables

PREDICT_AT_DEFAULT = dt.datetime(2026, 1, 8, 0, 0)


def _em(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.price_entries, t.markets


def linear_rows(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Located approved rows with a timestamp and a finite price."""
    return H.valid_rows(H.located_history(entries, markets))


def strict_rows(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Located approved rows after the strict z-score rule (|z| >= 3 dropped)."""
    return H.outliers_z(entries, markets, strict=True)


def linear_forecast_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production fallback forecast: clean series, outlier rule applied twice, calendar-day slope."""
    return L.linear_forecast_calendar(H.clean_history(*_em(spark, tables_dir), passes=2))


def linear_forecast_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count linear fallback forecast over strictly z-cleaned rows."""
    return L.linear_forecast_rowcount(strict_rows(*_em(spark, tables_dir)))


def predict_at(spark: SparkSession, tables_dir: str, at: dt.datetime = PREDICT_AT_DEFAULT) -> DataFrame:
    """Row-count linear extrapolation of every approved series to the instant ``at``."""
    return L.predict_at(linear_rows(*_em(spark, tables_dir)), at)


def backtest_1step_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each series' last approved price from the rows before it (linear)."""
    return E.backtest_1step_linear(linear_rows(*_em(spark, tables_dir)))


def backtest_7step_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test pairs (actual, rounded linear prediction, baseline) of the 7-step linear backtest."""
    return E.backtest_7step_pairs(strict_rows(*_em(spark, tables_dir)))


def backtest_7step_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series error metrics of the 7-step linear backtest against persistence."""
    return E.series_metrics(backtest_7step_pairs(spark, tables_dir))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series count, mean metrics and MAPE improvement over the baseline of the 7-step backtest."""
    return E.evaluation_report(backtest_7step_linear(spark, tables_dir))


def mape_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean MAPE and series count per method of the 7-step backtest."""
    return E.mape_by_method(backtest_7step_linear(spark, tables_dir))


def micro_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled accuracy of the one-step linear backtest."""
    return E.micro_report(backtest_1step_linear(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of all 7-step backtest residuals."""
    return E.residual_histogram(backtest_7step_pairs(spark, tables_dir), bins)


def best_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series with the smallest 7-step MAPE and its seven test pairs."""
    pairs = backtest_7step_pairs(spark, tables_dir)
    return E.best_pair(E.series_metrics(pairs), pairs)


def stored_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each stored forecast run against later daily medians and a last-value baseline."""
    t = Tables(spark, tables_dir)
    daily = H.daily_median(H.located_history(t.price_entries, t.markets))
    return E.stored_forecast_accuracy(t.forecasts, daily)


_CLEAN_TWICE = _CLEAN + """,
t1 AS (
  SELECT *, count(*) OVER (PARTITION BY item_id, district) AS n, median(y) OVER (PARTITION BY item_id, district) AS med
  FROM clean),
t2 AS (SELECT *, median(abs(y - med)) OVER (PARTITION BY item_id, district) AS mad FROM t1),
clean2 AS (
  SELECT item_id, district, ds, y FROM t2
  WHERE CASE WHEN n < 3 THEN true
             WHEN mad > 0 THEN 0.6745e0 * abs(y - med) / mad <= 6
             WHEN med > 0 THEN y >= med / 10 AND y <= med * 10
             ELSE true END)"""

_ROWS = _HISTORY + """,
rows AS (SELECT * FROM hist WHERE timestamp IS NOT NULL AND price IS NOT NULL AND isfinite(price)),
ends AS (
  SELECT item_id, district, count(*) AS n, arg_min(price, (timestamp, id)) AS first_price,
         arg_max(price, (timestamp, id)) AS last_price, max(timestamp) AS last_ts
  FROM rows GROUP BY item_id, district)"""

_STRICT_ROWS = _HISTORY + """,
zr AS (SELECT * FROM hist WHERE timestamp IS NOT NULL AND price IS NOT NULL AND isfinite(price)),
zg AS (SELECT item_id, district, count(*) AS n, avg(price) AS m, stddev_samp(price) AS s FROM zr
       GROUP BY item_id, district),
rows AS (SELECT zr.* FROM zr JOIN zg USING (item_id, district) WHERE NOT (n > 5 AND s > 0) OR abs(zr.price - m) / s < 3),
ends AS (
  SELECT item_id, district, count(*) AS n, arg_min(price, (timestamp, id)) AS first_price,
         arg_max(price, (timestamp, id)) AS last_price, max(timestamp) AS last_ts
  FROM rows GROUP BY item_id, district)"""

_PAIRS7 = _STRICT_ROWS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id, district ORDER BY timestamp DESC, id DESC) AS back
           FROM rows),
tr AS (SELECT e.item_id, e.district, e.n - 7 AS n_train, e.first_price, r.price AS baseline
       FROM ends e JOIN ranked r ON e.item_id = r.item_id AND e.district = r.district AND r.back = 8 WHERE e.n >= 10),
pairs AS (
  SELECT tr.item_id, tr.district, CAST(8 - r.back AS INTEGER) AS pos, r.timestamp, r.price AS actual,
         """ + _r("greatest(0.1e0, tr.baseline + (tr.baseline - tr.first_price) / tr.n_train * (8 - r.back))", 2) + """
           AS predicted,
         tr.baseline
  FROM tr JOIN ranked r ON tr.item_id = r.item_id AND tr.district = r.district AND r.back <= 7),
metrics AS (
  SELECT item_id, district, 'fallback' AS method,
         sqrt(avg((actual - predicted) ^ 2)) AS rmse, avg(abs(actual - predicted)) AS mae,
         avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) * 100 AS mape,
         CASE WHEN var_pop(actual) * count(*) = 0 THEN 0.0e0
              ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2,
         sqrt(avg((actual - baseline) ^ 2)) AS b_rmse,
         avg(CASE WHEN actual <> 0 THEN abs((actual - baseline) / actual) END) * 100 AS b_mape
  FROM pairs GROUP BY item_id, district)"""

_BT1 = _ROWS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id, district ORDER BY timestamp DESC, id DESC) AS back
           FROM rows),
bt AS (
  SELECT e.item_id, e.district, t.timestamp, t.price AS actual,
         greatest(0.1e0, p.price + CASE WHEN e.n - 1 >= 2 THEN (p.price - e.first_price) / (e.n - 1) ELSE 0 END
                  * floor((epoch_us(t.timestamp) - epoch_us(p.timestamp)) / 86400000000.0e0)) AS predicted
  FROM ends e
  JOIN ranked t ON e.item_id = t.item_id AND e.district = t.district AND t.back = 1
  JOIN ranked p ON e.item_id = p.item_id AND e.district = p.district AND p.back = 2
  WHERE e.n >= 2)"""

CALENDAR_LINEAR_FORECAST_SQL = "WITH" + _CLEAN_TWICE + """,
fl AS (SELECT item_id, district, min(ds) AS first_ds, arg_min(y, ds) AS first_y, max(ds) AS last_ds,
              arg_max(y, ds) AS last_y FROM clean2 GROUP BY item_id, district),
sl AS (SELECT *, (last_y - first_y) / greatest(last_ds - first_ds, 1) AS slope FROM fl),
st AS (SELECT sl.*, i, greatest(0.1e0, last_y + slope * i) AS p FROM sl, range(1, 8) r(i)),
b AS (SELECT *, greatest(0.1e0, 0.9e0 * p) AS lo FROM st)
SELECT item_id, district, CAST(last_ds + CAST(i AS INTEGER) AS TIMESTAMP) AS target_date,
       """ + _r("p", 2) + """ AS predicted_price, """ + _r("lo", 2) + """ AS yhat_lower,
       """ + _r("greatest(lo, 1.1e0 * p)", 2) + """ AS yhat_upper,
       CASE WHEN slope > 0.01 THEN 'UP' WHEN slope < -0.01 THEN 'DOWN' ELSE 'STABLE' END AS trend
FROM b
"""

ROWCOUNT_LINEAR_FORECAST_SQL = "WITH" + _STRICT_ROWS + """,
sl AS (SELECT *, CASE WHEN n >= 2 THEN (last_price - first_price) / n ELSE 0.0e0 END AS slope FROM ends),
st AS (SELECT sl.*, i, greatest(0.1e0, last_price + slope * i) AS p FROM sl, range(1, 8) r(i))
SELECT item_id, district, last_ts + i * INTERVAL 1 DAY AS target_date, """ + _r("p", 2) + """ AS predicted_price,
       """ + _r("0.9e0 * p", 2) + """ AS yhat_lower, """ + _r("1.1e0 * p", 2) + """ AS yhat_upper,
       CASE WHEN slope > 0.01 THEN 'UP' WHEN slope < -0.01 THEN 'DOWN' ELSE 'STABLE' END AS trend
FROM st
"""

PREDICT_AT_SQL = "WITH" + _ROWS + """
SELECT item_id, district, last_ts AS last_timestamp,
       greatest(0.1e0, last_price + CASE WHEN n >= 2 THEN (last_price - first_price) / n ELSE 0 END
                * floor((epoch_us(TIMESTAMP '2026-01-08 00:00:00') - epoch_us(last_ts)) / 86400000000.0e0)) AS predicted
FROM ends
"""

BACKTEST_1STEP_LINEAR_SQL = "WITH" + _BT1 + """
SELECT item_id, district, timestamp, actual, predicted, actual - predicted AS residual FROM bt
"""

BACKTEST_7STEP_LINEAR_SQL = "WITH" + _PAIRS7 + """
SELECT item_id, district, method, rmse, mae, mape, r2, b_rmse, b_mape FROM metrics
"""

EVALUATION_REPORT_SQL = "WITH" + _PAIRS7 + """
SELECT count(*) AS pairs, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae, avg(mape) AS mean_mape, avg(r2) AS mean_r2,
       avg(b_rmse) AS mean_b_rmse, avg(b_mape) AS mean_b_mape,
       CASE WHEN avg(b_mape) <> 0 THEN (avg(b_mape) - avg(mape)) / avg(b_mape) * 100 END AS improvement
FROM metrics
"""

MAPE_BY_METHOD_SQL = "WITH" + _PAIRS7 + """
SELECT method, count(*) AS series, avg(mape) AS mean_mape FROM metrics GROUP BY method
"""

MICRO_REPORT_SQL = "WITH" + _BT1 + """
SELECT count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN bool_or(actual = 0) THEN 0.0e0 ELSE avg(abs((actual - predicted) / actual)) * 100 END AS mape,
       CASE WHEN var_pop(actual) * count(*) = 0 THEN 0.0e0
            ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM bt
"""

RESIDUAL_HISTOGRAM_SQL = "WITH" + _PAIRS7 + """,
res AS (SELECT actual - predicted AS r FROM pairs),
rng AS (SELECT CASE WHEN min(r) = max(r) THEN min(r) - 0.5 ELSE min(r) END AS lo,
               CASE WHEN min(r) = max(r) THEN max(r) + 0.5 ELSE max(r) END AS hi FROM res),
c AS (SELECT least(CAST(floor((r - lo) / ((hi - lo) / 50)) AS BIGINT) + 1, 50) AS bin, count(*) AS cnt
      FROM res, rng GROUP BY 1)
SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 50) AS lower, lo + b * ((hi - lo) / 50) AS upper,
       coalesce(cnt, 0) AS count
FROM rng, range(1, 51) t(b) LEFT JOIN c ON c.bin = b
WHERE lo IS NOT NULL
"""

BEST_PAIR_SQL = "WITH" + _PAIRS7 + """,
best AS (SELECT item_id, district, mape FROM metrics WHERE mape IS NOT NULL ORDER BY mape, item_id, district LIMIT 1)
SELECT p.item_id, p.district, p.pos, p.timestamp, p.actual, p.predicted, best.mape
FROM pairs p JOIN best USING (item_id, district)
"""

STORED_FORECAST_ACCURACY_SQL = "WITH" + _HISTORY + """,
daily AS (
  SELECT item_id, district, CAST(timestamp AS DATE) AS ds, median(price) AS y FROM hist
  WHERE timestamp IS NOT NULL AND price IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY 1, 2, 3),
runs AS (SELECT item_id, district, created_at, min(CAST(target_date AS DATE)) AS first_day FROM forecasts
         GROUP BY 1, 2, 3),
base AS (SELECT r.item_id, r.district, r.created_at, arg_max(d.y, d.ds) AS baseline
         FROM runs r JOIN daily d ON r.item_id = d.item_id AND r.district = d.district AND d.ds < r.first_day
         GROUP BY 1, 2, 3),
scored AS (
  SELECT f.item_id, f.district, f.created_at, f.predicted_price AS p, d.y AS a, b.baseline
  FROM forecasts f JOIN daily d ON f.item_id = d.item_id AND f.district = d.district
                                AND CAST(f.target_date AS DATE) = d.ds
  JOIN base b ON f.item_id = b.item_id AND f.district = b.district AND f.created_at = b.created_at),
m AS (
  SELECT item_id, district, created_at, count(*) AS n, avg(abs(a - p)) AS mae, sqrt(avg((a - p) ^ 2)) AS rmse,
         avg(CASE WHEN a <> 0 THEN abs((a - p) / a) END) * 100 AS mape,
         avg(abs(a - baseline)) AS bmae, sqrt(avg((a - baseline) ^ 2)) AS brmse,
         avg(CASE WHEN a <> 0 THEN abs((a - baseline) / a) END) * 100 AS bmape
  FROM scored GROUP BY 1, 2, 3)
SELECT r.item_id, r.district, r.created_at, coalesce(n, 0) AS n, """ + _r("mae", 4) + """ AS mae,
       """ + _r("rmse", 4) + """ AS rmse, """ + _r("mape", 4) + """ AS mape, """ + _r("bmae", 4) + """ AS baseline_mae,
       """ + _r("brmse", 4) + """ AS baseline_rmse, """ + _r("bmape", 4) + """ AS baseline_mape,
       coalesce(mae <= bmae, false) AS beats_baseline
FROM runs r LEFT JOIN m USING (item_id, district, created_at)
"""
