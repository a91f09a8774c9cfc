"""Linear forecasts and extrapolation, written entirely with Spark SQL functions.

Per-series first / last values come from ``min_by`` / ``max_by`` aggregates
(partial aggregation, safe for hot series); the last few rows of a series come
from ``row_number() <= k``, which Spark plans with a per-partition group limit
before the shuffle, so a hot series sends only k rows per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators.history import SERIES

HORIZON = 7


def _steps(horizon: int = HORIZON):
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def linear_forecast_calendar(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Seven daily forecasts per clean daily series from the first-to-last slope per calendar day.

    slope = (last_y - first_y) / max(days between, 1); p = max(0.1, last_y + slope·i),
    lower = max(0.1, 0.9·p), upper = max(lower, 1.1·p), each rounded to 2 decimals.
    """
    fl = clean.groupBy(*SERIES).agg(
        F.min("ds").alias("first_ds"), F.min_by("y", "ds").alias("first_y"),
        F.max("ds").alias("last_ds"), F.max_by("y", "ds").alias("last_y"))
    days = F.greatest(F.datediff("last_ds", "first_ds"), F.lit(1))
    fl = fl.withColumn("slope", (F.col("last_y") - F.col("first_y")) / days)
    out = fl.select(*SERIES, "last_ds", "last_y", "slope", _steps(horizon))
    p = F.greatest(F.lit(0.1), F.col("last_y") + F.col("slope") * F.col("step"))
    out = out.withColumn("_p", p).withColumn("_lo", F.greatest(F.lit(0.1), F.lit(0.9) * F.col("_p")))
    out = out.withColumn("_hi", F.greatest(F.col("_lo"), F.lit(1.1) * F.col("_p")))
    return out.select(
        *SERIES, F.date_add("last_ds", F.col("step")).cast("timestamp_ntz").alias("target_date"),
        S.round_exact("_p", 2).alias("predicted_price"), S.round_exact("_lo", 2).alias("yhat_lower"),
        S.round_exact("_hi", 2).alias("yhat_upper"), S.trend_label("slope").alias("trend"))


def row_series_ends(rows: DataFrame, ts: str = "timestamp", tie: str = "id") -> DataFrame:
    """n, first and last (timestamp, price) of each series of rows ordered by (timestamp, id)."""
    order = F.struct(F.col(ts), F.col(tie))
    return rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("price", order).alias("first_price"), F.min(order)[ts].alias("first_ts"),
        F.max_by("price", order).alias("last_price"), F.max(order)[ts].alias("last_ts"))


def rowcount_slope(n, first, last):
    """(last - first) / n, 0 when n < 2."""
    return F.when(n >= 2, (last - first) / n).otherwise(F.lit(0.0))


def linear_forecast_rowcount(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Seven forecasts per series of rows from the first-to-last change divided by the row count."""
    ends = row_series_ends(rows)
    ends = ends.withColumn("slope", rowcount_slope(F.col("n"), F.col("first_price"), F.col("last_price")))
    out = ends.select(*SERIES, "last_ts", "last_price", "slope", _steps(horizon))
    p = F.greatest(F.lit(0.1), F.col("last_price") + F.col("slope") * F.col("step"))
    return out.withColumn("_p", p).select(
        *SERIES, (F.col("last_ts") + F.make_dt_interval(F.col("step"))).alias("target_date"),
        S.round_exact("_p", 2).alias("predicted_price"),
        S.round_exact(F.lit(0.9) * F.col("_p"), 2).alias("yhat_lower"),
        S.round_exact(F.lit(1.1) * F.col("_p"), 2).alias("yhat_upper"), S.trend_label("slope").alias("trend"))


def whole_days(start, end):
    """Whole days from ``start`` to ``end`` rounded down (negative spans round toward minus infinity)."""
    secs = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(secs / F.lit(86_400_000_000))


def predict_at(rows: DataFrame, at: dt.datetime) -> DataFrame:
    """Row-count linear extrapolation of each series to the instant ``at`` (unrounded, at least 0.1)."""
    ends = row_series_ends(rows)
    slope = rowcount_slope(F.col("n"), F.col("first_price"), F.col("last_price"))
    days = whole_days(F.col("last_ts"), F.lit(at).cast("timestamp_ntz"))
    return ends.select(*SERIES, F.col("last_ts").alias("last_timestamp"),
                       F.greatest(F.lit(0.1), F.col("last_price") + slope * days).alias("predicted"))


def last_rows(rows: DataFrame, k: int) -> DataFrame:
    """The k latest rows of each series by (timestamp, id), with ``back`` = 1 for the latest."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return rows.withColumn("back", F.row_number().over(w)).filter(F.col("back") <= k)
