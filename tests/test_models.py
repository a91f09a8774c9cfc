"""Properties of the model-based forecasts (their values have no closed form)."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.operators.seasonal import ModelConfig, fit_predict, tuned_config
from pricewise.plans import models as M
from pricewise.plans import evaluation
from pricewise.sources.store import TableStore


def test_model_recovers_trend_and_weekly_cycle():
    rng = np.random.default_rng(3)
    t = np.arange(19000, 19300, dtype=float)
    y = 50 + 0.1 * (t - 19000) + 4 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 0.5, len(t))
    tf = np.arange(19300, 19307, dtype=float)
    truth = 50 + 0.1 * (tf - 19000) + 4 * np.sin(2 * np.pi * tf / 7)
    yhat, lo, hi = fit_predict(t, y, np.ones_like(t), tf, ModelConfig(yearly=False, interval_width=0.9))
    assert np.max(np.abs(yhat - truth)) < 1.0
    assert np.all(lo <= yhat) and np.all(yhat <= hi)


def test_day_weights_equal_raw_rows():
    rng = np.random.default_rng(5)
    days = np.repeat(np.arange(19000, 19060, dtype=float), 3)
    y = 20 + 0.05 * (days - 19000) + rng.normal(0, 1, len(days))
    cfg = ModelConfig(yearly=False, weekly=True)
    tf = np.arange(19060, 19067, dtype=float)
    raw = fit_predict(days, y, np.ones_like(days), tf, cfg)[0]
    ud = np.unique(days)
    means = np.array([y[days == d].mean() for d in ud])
    within = float(sum(((y[days == d] - y[days == d].mean()) ** 2).sum() for d in ud))
    agg = fit_predict(ud, means, np.full(len(ud), 3.0), tf, cfg, within=within)[0]
    assert np.allclose(raw, agg, atol=1e-6)


def test_tuning_prefers_earliest_on_ties():
    t = np.arange(19000, 19040, dtype=float)
    y = np.full(len(t), 10.0)
    cfg, _ = tuned_config(t, y, np.ones_like(t), ModelConfig(tune=True, yearly=False, weekly=False))
    assert (cfg.changepoint_prior, cfg.seasonality_prior) == (0.01, 1.0)


def test_logistic_stays_inside_bounds():
    rng = np.random.default_rng(1)
    t = np.arange(19000, 19100, dtype=float)
    y = 10 + 0.5 * (t - 19000) + rng.normal(0, 1, len(t))
    yhat, lo, hi = fit_predict(t, y, np.ones_like(t), t[-1] + np.arange(1, 8), ModelConfig(growth="logistic"),
                               floor=5.0, cap=80.0)
    assert np.all((lo >= 5.0) & (hi <= 80.0))


@pytest.fixture(scope="module")
def batch(spark, sf001):
    return M.forecast_batch(spark, sf001).cache()


def test_batch_has_seven_days_per_series_and_ordered_bounds(spark, sf001, batch):
    per = batch.groupBy("item_id", "district").agg(F.count(F.lit(1)).alias("n"),
                                                   F.countDistinct("method").alias("m"))
    assert per.filter((F.col("n") != 7) | (F.col("m") != 1)).count() == 0
    clean_series = evaluation.linear_forecast_calendar(spark, sf001).select("item_id", "district").distinct()
    assert per.count() >= clean_series.count() - 5
    bad = batch.filter(~((F.col("yhat_lower") <= F.col("predicted_price")) &
                         (F.col("predicted_price") <= F.col("yhat_upper"))))
    assert bad.count() == 0
    assert set(r.method for r in batch.select("method").distinct().collect()) <= {
        "prophet", "fallback", "fallback_after_prophet_error"}


def test_batch_is_deterministic_across_partitionings(spark, sf0001):
    a = sorted(M.forecast_batch(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        b = sorted(M.forecast_batch(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_run_summary_counts_series(spark, sf001, batch):
    s = M.run_summary(spark, sf001).first()
    assert s.series == batch.select("item_id", "district").distinct().count()
    assert s.forecast_rows == batch.count()
    assert s.prophet + s.fallback + s.fallback_after_prophet_error == s.series


def test_forecast_batch_publishes_to_store(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    rows = M.forecast_batch(spark, sf0001, dt.datetime(2026, 1, 5), store)
    assert store.read("forecasts").count() == rows.count()


def test_holdout_scores_are_stored_for_each_run(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf001)
    runs = [dt.datetime(2026, 1, day) for day in (1, 2)]
    scores = [M.validate_holdout(spark, sf001, store=store, run_ts=run) for run in runs]
    stored = store.read("holdout_metrics")
    assert scores[0].count() > 0
    for run, rows in zip(runs, scores):
        kept = stored.where(F.col("run_ts") == F.lit(run).cast("timestamp_ntz")).drop("run_ts")
        assert sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))


def test_saturating_variants_clamped(spark, sf001):
    out = M.logistic_forecast(spark, sf001)
    assert out.count() % 7 == 0
    assert out.filter(F.col("predicted_price") < 1.0).count() == 0


def test_lazy_serves_stored_and_generates_missing(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    before = store.read("forecasts").count()
    out = M.forecast_lazy(spark, sf0001, store=store).cache()
    generated = out.filter(F.col("source") == "generated").count()
    assert out.filter(F.col("source") == "stored").count() > 0
    assert store.read("forecasts").count() == before + 7 * generated
    again = M.forecast_lazy(spark, sf0001, store=store)
    assert again.filter(F.col("source") == "generated").count() == 0


def test_backtests_have_one_row_per_series(spark, sf001):
    b1 = M.backtest_1step(spark, sf001)
    assert b1.count() == b1.select("item_id", "district").distinct().count()
    b7 = M.backtest_7step(spark, sf001)
    assert b7.count() == evaluation.backtest_7step_linear(spark, sf001).count()


def test_tuned_file_forecasts_of_constant_short_and_seasonal_series(spark, tmp_path):
    # made-up export: one price for years, a yearly swing, too few rows, and rows without a district
    months = [(f"{2021 + i // 12}-{i % 12 + 1:02d}-15", i) for i in range(36)]
    rows = [(day, "S", "D", "M", "flat", "KG", "250") for day, _ in months]
    rows += [(day, "S", "D", f"M{k}", "swing", "KG", str(100 + k + 30 * math.sin(i * math.pi / 6))) for day, i in months for k in (0, 1)]
    rows += [(day, "S", "D", "M", "short", "KG", "9") for day, _ in months[:19]] + [(day, "S", "nan", "M", "flat", "KG", "1") for day, _ in months]
    columns = "date string, admin1 string, admin2 string, market string, commodity string, unit string, price string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "wfp_prices.parquet"))
    got = {r.item_name: r for r in M.forecast_csv_tuned(spark, str(tmp_path)).collect()}
    assert {name: (r.n, r.status) for name, r in got.items()} == {"flat": (36, "forecast"), "swing": (72, "forecast"), "short": (19, "skipped")}
    assert all(abs(day.yhat - 250) < 2.5 for day in got["flat"].forecast) and got["flat"].rmse < 2.5
    assert [str(day.ds) for day in got["swing"].forecast] == [f"2023-12-{d}" for d in range(16, 23)]
    assert all(40 < day.yhat < 160 for day in got["swing"].forecast) and got["swing"].mae <= got["swing"].rmse
    assert got["short"].forecast is None and got["short"].rmse is None


def test_thresholds_follow_how_far_ordinary_prices_jump(spark):
    # made-up prices: one commodity within a narrow band, one with rare high prices that moderators approved, one hardly known
    steady = [100 + i % 11 for i in range(1100)]
    jumpy = [100 + i % 11 + (150 if i % 100 == 0 else 0) for i in range(1100)]
    rows = [(item, float(p), "APPROVED") for item, prices in ((1, steady), (2, jumpy), (3, [5, 6, 7])) for p in prices] + [(1, 1e9, "FLAGGED")]
    entries = spark.createDataFrame(rows, "item_id long, price double, status string")
    items = spark.createDataFrame([(1, "steady"), (2, "jumpy"), (3, "new")], "id long, name string")
    found = {r.item_name: r.threshold for r in M.adaptive_thresholds(entries, items).collect()}
    assert found["steady"] < 2 and found["jumpy"] > 8 and 2.9 < found["new"] < 3


def test_adaptive_verdicts_use_the_threshold_of_their_item(spark, sf0001):
    rows = M.flag_submission_adaptive(spark, sf0001).where("prior_n >= 2 AND prior_std > 0 AND price IS NOT NULL AND NOT isnan(price)").collect()
    assert len({r.threshold for r in rows}) > 5
    assert all((r.status == "FLAGGED") == (abs(r.price - r.prior_mean) / r.prior_std > r.threshold) for r in rows if math.isfinite(r.price))
