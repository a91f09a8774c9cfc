"""Forecasts for single markets, most of which have only a few prices of a commodity.

The logarithm of a price is the sum of a curve over time, which all markets of a commodity share, and of amounts for the
district, the market, the commodity in the district and the commodity in the market.  An amount counts the less, the fewer
prices speak for it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.session import cut_lineage, ship_package

PAIR = ["item_id", "location_id"]
#: Groups of prices that share an amount, each taken from what the ones before leave.
LEVELS = [["district"], ["location_id"], ["item_id", "district"], PAIR]
YEAR_DAYS = 365.25
#: Weight of a price one year old, against 1 for a new one, when a curve is fitted.
YEARLY_WEIGHT = 0.4
#: Prices further from their commodity's curve than this factor, up or down, count as this far.
LARGEST_FACTOR = 1.6


def usable_prices(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Approved finite prices above 0 that have a time and a market: ``item_id, location_id, district, timestamp, y``."""
    places = markets.select(F.col("id").alias("location_id"), "district")
    kept = (F.col("status") == "APPROVED") & F.col("timestamp").isNotNull() & S.is_finite("price") & (F.col("price") > 0)
    return entries.where(kept).select(*PAIR, "timestamp", F.ln("price").alias("y")).join(places, "location_id")


def _terms(years: np.ndarray) -> np.ndarray:
    turn = 2 * np.pi * years
    return np.column_stack([np.ones_like(years), years, np.sin(turn), np.cos(turn), np.sin(2 * turn), np.cos(2 * turn)])


def _curve(days: pd.DataFrame) -> pd.DataFrame:
    """Coefficients of ``_terms`` for one commodity from its daily medians; days far from the curve lose weight."""
    terms, y = _terms(days["years"].to_numpy()), days["y"].to_numpy()
    fixed = np.diag([1e-6, 1.0, 2.0, 2.0, 2.0, 2.0])
    base = days["n"].to_numpy() ** 0.5 * YEARLY_WEIGHT ** -days["years"].to_numpy()
    weight, middle = base, np.median(y)
    for _ in range(5):
        found = np.linalg.solve(terms.T @ (terms * weight[:, None]) + fixed, terms.T @ (weight * (y - middle)))
        off = np.abs(y - middle - terms @ found)
        weight = base / np.maximum(1, off / max(1.5 * np.median(off), 1e-6))
    found[0] += middle
    return pd.DataFrame({"item_id": [days["item_id"].iloc[0]], "curve": [found.tolist()]})


def _curve_at(years: Column) -> Column:
    c, turn = F.col("curve"), 2 * np.pi * years
    return (c[0] + c[1] * years + c[2] * F.sin(turn) + c[3] * F.cos(turn) + c[4] * F.sin(2 * turn) + c[5] * F.cos(2 * turn))


def shared_amounts(pairs: DataFrame) -> DataFrame:
    """Add ``amount`` to rows ``(item_id, location_id, district, n, total, squares)``: sums of what the curves leave.

    How far an amount is drawn to 0 follows from the data: prices of one group agree by as much as its amount varies.
    """
    left = pairs.withColumn("amount", F.lit(0.0))
    for keys in LEVELS:
        sums = left.groupBy(*keys).agg(F.sum("n").alias("_n"), F.sum("total").alias("_total"), F.sum("squares").alias("_squares"))
        sums = cut_lineage(sums.where(F.col(keys[-1]).isNotNull()))
        whole = sums.agg(F.sum(F.col("_total") ** 2 - F.col("_squares")).alias("agree"), F.sum(F.col("_n") * (F.col("_n") - 1)).alias("couples"),
                         F.sum("_squares").alias("squares"), F.sum("_n").alias("n")).first()
        if not whole["couples"] or whole["agree"] <= 0:
            continue
        between = whole["agree"] / whole["couples"]
        drawn = max(whole["squares"] / whole["n"] - between, 0.0) / between
        own = sums.select(*keys, (F.col("_total") / (F.col("_n") + F.lit(drawn))).alias("_own"))
        own_amount = F.coalesce("_own", F.lit(0.0))
        left = left.join(own, keys, "left").select(
            *PAIR, "district", "n", (F.col("total") - F.col("n") * own_amount).alias("total"),
            (F.col("squares") - 2 * own_amount * F.col("total") + F.col("n") * own_amount ** 2).alias("squares"),
            (F.col("amount") + own_amount).alias("amount"))
    return left


def forecast_markets(prices: DataFrame, as_of: dt.datetime | None = None, days: int = 7, coverage: float = 0.9) -> DataFrame:
    """``days`` forecasts, from ``as_of`` on, for every commodity and market that had a price before it.

    ``prices`` comes from ``usable_prices``.  Without ``as_of``, forecasts begin on the day after the latest price.  The
    interval holds the share ``coverage`` of the last year's prices around what the model makes of them.
    """
    ship_package(prices.sparkSession)
    if as_of is None:
        latest = prices.agg(F.max("timestamp")).first()[0] or dt.datetime(1970, 1, 1)
        as_of = dt.datetime.combine(latest.date() + dt.timedelta(days=1), dt.time())
    start = F.lit(as_of.date())
    known = prices.where(F.col("timestamp") < F.lit(as_of).cast("timestamp_ntz")).withColumn(
        "years", -F.datediff(start, F.to_date("timestamp")) / F.lit(YEAR_DAYS))
    by_day = known.groupBy("item_id", "years").agg(F.median("y").alias("y"), F.count(F.lit(1)).alias("n"))
    curves = cut_lineage(by_day.groupBy("item_id").applyInPandas(_curve, "item_id bigint, curve array<double>"))

    off = known.join(curves, "item_id").select(*PAIR, "district", "years", (F.col("y") - _curve_at(F.col("years"))).alias("off"))
    most = float(np.log(LARGEST_FACTOR))
    bounded = F.greatest(F.lit(-most), F.least(F.lit(most), F.col("off")))
    pairs = off.groupBy(*PAIR, "district").agg(F.count(F.lit(1)).alias("n"), F.sum(bounded).alias("total"), F.sum(bounded ** 2).alias("squares"))
    amounts = cut_lineage(shared_amounts(cut_lineage(pairs)).select(*PAIR, "amount"))

    tail = (1 - coverage) / 2
    errors = off.where("years >= -1").join(amounts, PAIR).agg(
        F.percentile_approx(F.col("off") - F.col("amount"), [tail, 1 - tail], 10_000)).first()[0] or [0.0, 0.0]
    ahead = amounts.join(curves, "item_id").withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    level = ahead.select(*PAIR, F.date_add(start, F.col("day")).cast("timestamp_ntz").alias("target_date"),
                         (_curve_at(F.col("day") / F.lit(YEAR_DAYS)) + F.col("amount")).alias("level"))
    return level.select(*PAIR, "target_date", F.exp("level").alias("predicted_price"), F.exp(F.col("level") + errors[0]).alias("yhat_lower"),
                        F.exp(F.col("level") + errors[1]).alias("yhat_upper"))
