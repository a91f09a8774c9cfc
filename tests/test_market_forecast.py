import datetime as dt
import os

import numpy as np
import pytest

from conftest import data_root
from pricewise.operators import market_forecast as M
from pricewise.plans import forecasts
from pricewise.sources.tables import Tables


def usable(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return M.usable_prices(t.price_entries, t.markets)


def test_forecasts_beat_the_latest_price_and_hold_their_intervals(spark):
    tables_dir, as_of = os.path.join(data_root(), "sf0.1"), dt.datetime(2024, 10, 1)
    prices = usable(spark, tables_dir).toPandas()
    keys = ["item_id", "location_id"]
    before = prices[prices.timestamp < as_of].sort_values("timestamp").groupby(keys).y.last().rename("latest").reset_index()
    found = forecasts.forecast_markets(spark, tables_dir, as_of).toPandas()
    assert len(found) == 7 * len(before) == len(found.drop_duplicates([*keys, "target_date"]))
    assert (found.predicted_price > 0).all() and (found.yhat_lower <= found.predicted_price).all()
    later = prices[(prices.timestamp >= as_of) & (prices.timestamp < as_of + dt.timedelta(days=7))].copy()
    later["target_date"] = later.timestamp.dt.normalize().astype(found.target_date.dtype)
    later = later.merge(before, on=keys).merge(found, on=[*keys, "target_date"])
    price = np.exp(later.y)
    assert len(later) >= 500
    assert np.median(abs(later.predicted_price / price - 1)) <= 0.8 * np.median(abs(np.exp(later.latest) / price - 1))
    assert 0.85 <= ((price >= later.yhat_lower) & (price <= later.yhat_upper)).mean() <= 0.95


def test_each_market_with_a_price_gets_seven_days(spark, odd):
    known = {(r.item_id, r.location_id) for r in usable(spark, odd).collect()}
    found = forecasts.forecast_markets(spark, odd).collect()
    assert {(r.item_id, r.location_id) for r in found} == known and len(found) == 7 * len(known)
    assert all(0 < r.yhat_lower <= r.yhat_upper < float("inf") for r in found)
    assert M.forecast_markets(usable(spark, odd).where("false")).count() == 0


def test_amounts_follow_the_number_of_prices(spark):
    # made-up sums: 40 districts, half of them 0.2 above and half 0.2 below the curves, with 50 prices each but for one
    rows = [(1, d, f"d{d}", n, n * x, n * (x * x + 0.01)) for d in range(40) for n, x in [(1 if d == 0 else 50, 0.2 if d % 2 else -0.2)]]
    pairs = spark.createDataFrame(rows, "item_id long, location_id long, district string, n long, total double, squares double")
    amount = {r.location_id: r.amount for r in M.shared_amounts(pairs).collect()}
    assert all(abs(abs(a) - 0.2) < 0.01 and (a > 0) == (d % 2 == 1) for d, a in amount.items() if d)
    assert -0.2 < amount[0] < -0.1
