"""Serving and maintaining the stored forecasts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators.history import SERIES

FORECAST_COLUMNS = ["id", "item_id", "location_id", "district", "target_date", "predicted_price", "yhat_lower",
                    "yhat_upper", "trend", "created_at"]


def forecast_response(forecasts: DataFrame) -> DataFrame:
    """Per (item_id, district): forecast days ordered by (target_date, id) and buy advice.

    A key holds a handful of rows (7 per run), so the per-key list is small.
    """
    per = forecasts.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct(
        F.col("target_date").alias("date"), F.col("id").alias("id"), "predicted_price", "yhat_lower",
        "yhat_upper"))).alias("_rows"))
    days = F.transform("_rows", lambda r: F.struct(r["date"].alias("date"),
                                                   r["predicted_price"].alias("predicted_price"),
                                                   r["yhat_lower"].alias("yhat_lower"),
                                                   r["yhat_upper"].alias("yhat_upper")))
    first = F.element_at("_rows", 1)["predicted_price"]
    last = F.element_at("_rows", -1)["predicted_price"]
    return per.select(*SERIES, S.advice(first, last).alias("advice"), days.alias("forecast"))


def price_chart(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Daily prices joined with each series' newest forecast run; days with only one of them stay."""
    values = ["predicted_price", "yhat_lower", "yhat_upper"]
    newest = forecasts.groupBy(*SERIES).agg(F.max("created_at").alias("created_at"))
    run = forecasts.join(newest, [*SERIES, "created_at"]).groupBy(*SERIES, F.to_date("target_date").alias("day")).agg(
        F.max_by(F.struct(*values), F.struct("target_date", "id")).alias("forecast"))
    prices = daily.select(*SERIES, F.col("ds").alias("day"), F.col("y").alias("price"))
    return prices.join(run, [*SERIES, "day"], "full").select(*SERIES, "day", "price", *[f"forecast.{v}" for v in values])


def refresh_due(forecasts: DataFrame, entries: DataFrame, markets: DataFrame, every: int = 50) -> DataFrame:
    """Keys whose item received at least ``every`` entries in their district since the last forecast."""
    keys = forecasts.groupBy(*SERIES).agg(F.max("created_at").alias("last_created_at"))
    located = (entries.filter(F.col("timestamp").isNotNull()).select("item_id", "location_id", "timestamp")
               .join(markets.select(F.col("id").alias("location_id"), "district"), "location_id"))
    newer = (located.join(keys, SERIES).filter(F.col("timestamp") > F.col("last_created_at"))
             .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("new_entries")))
    out = keys.join(newer, SERIES, "left").withColumn("new_entries", F.coalesce("new_entries", F.lit(0)))
    return out.select(*SERIES, "last_created_at", F.col("new_entries").cast("bigint").alias("new_entries"),
                      (F.col("new_entries") >= every).alias("due"))


def as_forecast_rows(new: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Forecast rows of a new run in the table's shape: fresh ids, no location, created_at = run_ts."""
    rows = new.sortWithinPartitions(*SERIES, "target_date").withColumn(
        "id", F.monotonically_increasing_id() + 1)
    return rows.select("id", "item_id", F.lit(None).cast("bigint").alias("location_id"), "district",
                       F.col("target_date").cast("timestamp_ntz").alias("target_date"), "predicted_price",
                       "yhat_lower", "yhat_upper", "trend", F.lit(run_ts).cast("timestamp_ntz").alias("created_at"))


def invalidate(forecasts: DataFrame, keys: DataFrame) -> DataFrame:
    """Forecast rows that remain after removing every (item_id, district) in ``keys``."""
    return forecasts.join(keys.select(*SERIES).filter(F.col("district").isNotNull()).distinct(), SERIES, "left_anti")
