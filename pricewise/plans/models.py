"""Model-based forecast jobs: the nightly batch, its variants, lazy serving and model backtests.

Every variant is a configuration of the seasonal model in
``pricewise.operators.seasonal`` plus its own cleaning rule, size gates and
fallback; the linear fallbacks are the DataFrame forecasts of
``pricewise.operators.forecast_linear``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators import evaluate as E
from pricewise.operators import forecast_linear as L
from pricewise.operators import forecasts_table as FT
from pricewise.operators import history as H
from pricewise.operators import ingest as I
from pricewise.operators import submissions as SUB
from pricewise.operators.seasonal import PRIOR_GRID, ModelConfig, day_points, forecast_series, weighted_days
from pricewise.plans.evaluation import linear_rows, strict_rows
from pricewise.plans.forecasts import RUN_TS_DEFAULT, publish_forecasts
from pricewise.plans.mutations import approved_keys, judged_submissions, new_entries, source_tables, store_submissions
from pricewise.session import cut_lineage
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables

SERIES = H.SERIES

# Variant configurations.
PRODUCTION = ModelConfig(growth="linear", yearly=True, weekly=True, daily=False, interval_width=0.90)
TUNED_LOGISTIC = ModelConfig(growth="logistic", yearly=True, weekly=False, tune=True, tune_min_points=0)
FINAL_LOG_LOGISTIC = ModelConfig(growth="logistic", yearly=True, weekly=True, daily=True, interval_width=0.95,
                                 tune=True, tune_min_points=15)
MODULAR = ModelConfig(growth="logistic", yearly=True, weekly=True)
SIMPLE = ModelConfig(growth="linear", yearly=False, weekly=False, interval_width=0.95)
NOTEBOOK = ModelConfig(growth="linear", yearly=False, weekly=True, interval_width=0.95)
CSV_TUNED = ModelConfig(growth="linear", yearly=True, weekly=False)

OUT = ["item_id", "district", "target_date", "predicted_price", "yhat_lower", "yhat_upper", "trend", "method",
       "warning"]


def _t(spark, tables_dir, store: TableStore | None = None):
    """Price entries and markets, from the store when one is given."""
    if store is not None:
        return store.read("price_entries"), store.read("markets")
    t = Tables(spark, tables_dir)
    return t.price_entries, t.markets


#: No published price is lower.
LEAST_PRICE = 0.1


def _rounded(model_rows: DataFrame, floor_cap: bool = False) -> DataFrame:
    """Round the three values to 2 decimals; saturating variants stay in [floor, cap], others at ``LEAST_PRICE`` or more."""
    cols = {}
    for c, src in [("predicted_price", "yhat"), ("yhat_lower", "yhat_lower"), ("yhat_upper", "yhat_upper")]:
        v = S.round_exact(src, 2)
        cols[c] = S.clamp(v, "floor", "cap") if floor_cap else F.greatest(v, F.lit(LEAST_PRICE))
    return model_rows.withColumns(cols)


def clean_points(clean: DataFrame) -> DataFrame:
    """Training points of clean daily series (one per day, weight 1)."""
    return clean.select(*SERIES, F.unix_date("ds").cast("double").alias("t"), "y", F.lit(1.0).alias("w"),
                        F.col("ds").cast("timestamp_ntz").alias("_last_ts"))


def history_trend(clean: DataFrame) -> DataFrame:
    """Trend label of each clean series from its first-to-last change per calendar day."""
    fl = H.first_last(clean)
    slope = (F.col("last_y") - F.col("first_y")) / F.greatest(F.datediff("last_ds", "first_ds"), F.lit(1))
    return fl.select(*SERIES, S.trend_label(slope).alias("trend"))


# -- production ------------------------------------------------------------------
def production_batch(entries: DataFrame, markets: DataFrame, cfg: ModelConfig = PRODUCTION,
                     min_clean: int = 10, seasonal_min: int = 30, series: DataFrame | None = None) -> DataFrame:
    """Clean each series, route it by its clean days and forecast 7 days (model or linear fallback).

    With ``series`` (item_id, district), only these are forecast.
    """
    clean = cut_lineage(H.clean_history(entries, markets, series=series))
    sizes = clean.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
    seasonal_keys = sizes.filter(F.col("n") >= seasonal_min).select(*SERIES)
    model = forecast_series(clean_points(clean.join(seasonal_keys, SERIES, "left_semi")), SERIES, cfg)
    model = cut_lineage(model)
    ok = model.filter(F.col("error").isNull())
    failed = model.filter(F.col("error").isNotNull()).groupBy(*SERIES).agg(F.first("error").alias("error"))
    seasonal_rows = _rounded(ok).join(history_trend(clean), SERIES).select(
        *SERIES, "target_date", "predicted_price", "yhat_lower", "yhat_upper", "trend",
        F.lit("prophet").alias("method"), F.lit(None).cast("string").alias("warning"))
    fallback_keys = (sizes.filter(F.col("n") < seasonal_min).select(
        *SERIES, F.lit("fallback").alias("method"),
        F.when(F.col("n") < min_clean, "insufficient_clean_history").otherwise("below_prophet_threshold")
        .alias("warning"))
        .unionByName(failed.select(*SERIES, F.lit("fallback_after_prophet_error").alias("method"),
                                   F.col("error").alias("warning"))))
    fallback_series = H.mad_filter(clean.join(fallback_keys.select(*SERIES), SERIES, "left_semi"))
    fallback_rows = L.linear_forecast_calendar(fallback_series).join(fallback_keys, SERIES)
    return seasonal_rows.unionByName(fallback_rows.select(*OUT))


def forecast_batch(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS_DEFAULT,
                   store: TableStore | None = None) -> DataFrame:
    """Nightly job: forecasts of every series with its method; with a store, replaces the forecasts table."""
    rows = production_batch(*_t(spark, tables_dir, store))
    if store is not None:
        rows = cut_lineage(rows)
        publish_forecasts(store, FT.as_forecast_rows(rows, run_ts))
    return rows


def refresh_touched_forecasts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS_DEFAULT,
                              store: TableStore | None = None) -> DataFrame:
    """New forecasts of the series whose stored ones a batch of submissions made stale: those that gained an approved price.

    The result is what the nightly batch would give these series over the entries with the new ones.  Only their
    entries go into it.  With a store, the submissions are stored, and the new rows take the place of the old ones
    of the same series.
    """
    t = source_tables(spark, tables_dir, store)
    judged = cut_lineage(judged_submissions(t))
    added, new_items, new_markets = new_entries(judged, t)
    added = cut_lineage(added)
    touched = cut_lineage(approved_keys(judged, t.commodities.unionByName(new_items)).join(t.forecasts.select(*SERIES).distinct(), SERIES, "left_semi"))
    markets = t.markets.unionByName(new_markets)
    entries = t.price_entries.unionByName(added.select(*t.price_entries.columns))
    rows = production_batch(entries, markets, series=touched).drop("warning")
    if store is None:
        return rows
    rows, kept = cut_lineage(rows), t.forecasts.join(touched, SERIES, "left_anti").select(*t.forecasts.columns)
    top = t.forecasts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = FT.as_forecast_rows(rows, run_ts).withColumn("id", F.col("id") + top)
    forecasts = cut_lineage(kept.unionByName(fresh))
    store_submissions(judged, t, store)
    store.replace("forecasts", forecasts)
    return rows


def seasonal_forecast(spark: SparkSession, tables_dir: str, cfg: ModelConfig = PRODUCTION,
                      min_days: int = 30) -> DataFrame:
    """Seven-day forecasts with 90 % intervals for clean series of at least ``min_days`` days."""
    entries, markets = _t(spark, tables_dir)
    clean = H.clean_history(entries, markets)
    keys = clean.groupBy(*SERIES).count().filter(F.col("count") >= min_days).select(*SERIES)
    out = forecast_series(clean_points(clean.join(keys, SERIES, "left_semi")), SERIES, cfg)
    return _rounded(out.filter(F.col("error").isNull())).select(
        *SERIES, "target_date", "predicted_price", "yhat_lower", "yhat_upper")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series processed, forecast rows written, series per method and number of fallback series."""
    rows = production_batch(*_t(spark, tables_dir))
    per = rows.groupBy(*SERIES).agg(F.first("method").alias("method"), F.count(F.lit(1)).alias("rows"))
    return per.agg(
        F.count(F.lit(1)).alias("series"), F.sum("rows").alias("forecast_rows"),
        F.count_if(F.col("method") == "prophet").alias("prophet"),
        F.count_if(F.col("method") == "fallback").alias("fallback"),
        F.count_if(F.col("method") == "fallback_after_prophet_error").alias("fallback_after_prophet_error"),
        F.count_if(F.col("method") != "prophet").alias("fallbacks"))


def validate_holdout(spark: SparkSession, tables_dir: str, cfg: ModelConfig = PRODUCTION, k: int = 7,
                     min_days: int = 37, store: TableStore | None = None, run_ts: dt.datetime = RUN_TS_DEFAULT) -> DataFrame:
    """Score the seasonal model on each long series' last k clean days against persistence.

    With a store, its entries are scored and the scores are added to its table ``holdout_metrics`` under ``run_ts``.
    """
    entries, markets = _t(spark, tables_dir, store)
    clean = H.holdout_split(H.clean_history(entries, markets), k)
    sizes = clean.groupBy(*SERIES).count().filter(F.col("count") >= min_days).select(*SERIES)
    clean = clean.join(sizes, SERIES, "left_semi")
    train, test = clean.filter(F.col("part") == "train"), clean.filter(F.col("part") == "test")
    test = test.withColumn("step", F.row_number().over(Window.partitionBy(*SERIES).orderBy("ds")))
    targets = test.select(*SERIES, "step", F.col("ds").cast("timestamp_ntz").alias("target_ts"))
    pred = forecast_series(clean_points(train.drop("part")), SERIES, cfg, targets=targets)
    base = train.groupBy(*SERIES).agg(F.max_by("y", "ds").alias("baseline"))
    pairs = (pred.filter(F.col("error").isNull()).join(test.select(*SERIES, "step", F.col("y").alias("actual")),
                                                       [*SERIES, "step"])
             .join(base, SERIES))
    scores = E.holdout_metrics(pairs.withColumn("predicted", F.col("yhat")), SERIES)
    if store is not None:
        scores = cut_lineage(scores)
        store.append("holdout_metrics", scores.withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")))
    return scores


# -- variants --------------------------------------------------------------------
def _bounds(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy(*SERIES).agg(F.min("price").alias("_min"), F.max("price").alias("_max"))
    return agg.select(*SERIES, F.greatest(F.lit(1.0), F.lit(0.7) * F.col("_min")).alias("floor"),
                      (F.lit(1.5) * F.col("_max")).alias("cap"))


def _model_variant(rows: DataFrame, cfg: ModelConfig, min_rows: int, log_scale: bool, saturating: bool,
                   future_from: str = "timestamp") -> DataFrame:
    sizes = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
    eligible = rows.join(sizes.filter(F.col("n") >= min_rows).select(*SERIES), SERIES, "left_semi")
    bounds = _bounds(eligible) if saturating else None
    pts = day_points(eligible, SERIES, "timestamp", "price", log_scale)
    out = forecast_series(pts, SERIES, cfg, bounds=bounds, log_scale=log_scale, future_from=future_from)
    if bounds is not None:
        out = out.join(bounds, SERIES)
    return out


def _variant_rows(out: DataFrame, saturating: bool, method: str = "prophet") -> DataFrame:
    return _rounded(out.filter(F.col("error").isNull()), floor_cap=saturating).select(
        *SERIES, "target_date", "predicted_price", "yhat_lower", "yhat_upper", F.lit("STABLE").alias("trend"),
        F.lit(method).alias("method"), F.lit(None).cast("string").alias("warning"))


def _rowcount_fallback(rows: DataFrame, keys: DataFrame, warning: str) -> DataFrame:
    fb = L.linear_forecast_rowcount(rows.join(keys, SERIES, "left_semi"))
    return fb.select(*SERIES, "target_date", "predicted_price", "yhat_lower", "yhat_upper", "trend",
                     F.lit("fallback").alias("method"), F.lit(warning).alias("warning"))


def forecast_tuned_logistic(spark: SparkSession, tables_dir: str, min_rows: int = 20) -> DataFrame:
    """Strict z-cleaned rows; saturating model tuned on a 7-point holdout from ``min_rows`` rows, else linear."""
    rows = cut_lineage(strict_rows(*_t(spark, tables_dir)))
    out = cut_lineage(_model_variant(rows, TUNED_LOGISTIC, min_rows, log_scale=False, saturating=True))
    model_rows = _variant_rows(out, saturating=True)
    done = model_rows.select(*SERIES).distinct()
    rest = rows.select(*SERIES).distinct().join(done, SERIES, "left_anti")
    return model_rows.unionByName(_rowcount_fallback(rows, rest, "fallback"))


def forecast_final_log_logistic(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> DataFrame:
    """z-cleaned rows on log scale; saturating model with daily, weekly and yearly terms, clamped."""
    rows = H.outliers_z(*_t(spark, tables_dir), strict=False)
    out = _model_variant(rows, FINAL_LOG_LOGISTIC, min_rows, log_scale=True, saturating=True)
    return _variant_rows(out, saturating=True)


def logistic_forecast(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> DataFrame:
    """Saturating growth between floor and cap on log prices (fast settings), inverted, rounded, clamped."""
    rows = H.outliers_z(*_t(spark, tables_dir), strict=False)
    out = _model_variant(rows, MODULAR, min_rows, log_scale=True, saturating=True)
    return _variant_rows(out, saturating=True)


def tune_forecast(spark: SparkSession, tables_dir: str, min_rows: int = 15) -> DataFrame:
    """Chosen changepoint and seasonality priors per series (holdout RMSE on prices, earliest config on ties)."""
    rows = H.outliers_z(*_t(spark, tables_dir), strict=False)
    out = _model_variant(rows, FINAL_LOG_LOGISTIC, min_rows, log_scale=True, saturating=True)
    return out.groupBy(*SERIES).agg(F.first("changepoint_prior").alias("changepoint_prior_scale"),
                                    F.first("seasonality_prior").alias("seasonality_prior_scale"),
                                    F.max("n_points").alias("points"))


def forecast_simple_linear(spark: SparkSession, tables_dir: str, model_min: int = 10,
                           fallback_min: int = 2) -> DataFrame:
    """Non-seasonal linear model from ``model_min`` rows, row-count linear fallback from ``fallback_min``."""
    rows = cut_lineage(linear_rows(*_t(spark, tables_dir)))
    out = _model_variant(rows, SIMPLE, model_min, log_scale=False, saturating=False)
    model_rows = _variant_rows(out, saturating=False)
    sizes = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
    rest = sizes.filter(F.col("n") >= fallback_min).select(*SERIES).join(
        model_rows.select(*SERIES).distinct(), SERIES, "left_anti")
    return model_rows.unionByName(_rowcount_fallback(rows, rest, "fallback"))


def forecast_notebook_densified(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Market-monitor export: z-cleaned, densified to 30 synthetic days per series, weekly-seasonal model."""
    dense = I.densify(I.preprocess_wfp(Tables(spark, tables_dir).wfp_prices), seed)
    keys = ["item_name", "district"]
    pts = dense.select(*keys, F.unix_date("ds").cast("double").alias("t"), "y", F.lit(1.0).alias("w"),
                       F.col("ds").cast("timestamp_ntz").alias("_last_ts"))
    out = forecast_series(pts, keys, NOTEBOOK)
    return _rounded(out.filter(F.col("error").isNull())).select(
        *keys, "target_date", "predicted_price", "yhat_lower", "yhat_upper")


def forecast_csv_tuned(spark: SparkSession, tables_dir: str, min_rows: int = 20, holdout: int = 6) -> DataFrame:
    """Market-monitor export: seven-day forecast of every (item, district) series, with priors tuned on its last rows.

    Each pair of priors is tried on the last ``holdout`` rows by date; the one with the smallest error is fitted again to all
    rows.  Series of fewer than ``min_rows`` rows, or that no model fits, are reported as skipped.
    """
    keys = ["item_id", "item_name", "district"]
    rows = I.preprocess_wfp(Tables(spark, tables_dir).wfp_prices).where("district IS NOT NULL AND district <> 'nan'")
    rows = cut_lineage(rows.select(*keys, F.col("ds").cast("timestamp_ntz").alias("ts"), "y"))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(sizes.where(F.col("n") >= min_rows), keys)
    latest = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("y").desc())
    test = rows.withColumn("step", F.row_number().over(latest)).where(F.col("step") <= holdout)
    # the test rows are taken out of their days' totals, so that no series is sorted as a whole
    train = rows.select(*keys, "ts", "y", F.lit(1).alias("times")).unionByName(test.select(*keys, "ts", "y", F.lit(-1).alias("times")))
    train = train.groupBy(*keys, "ts", "y").agg(F.sum("times").alias("times")).where("times > 0")
    priors = F.explode(F.sequence(F.lit(0), F.lit(len(PRIOR_GRID) - 1))).alias("prior")
    tried = forecast_series(weighted_days(train, keys).select("*", priors), [*keys, "prior"], CSV_TUNED,
                            targets=test.select(*keys, "step", F.col("ts").alias("target_ts"), priors))
    off = F.col("yhat") - F.col("y")
    best = tried.where("error IS NULL").join(test.select(*keys, "step", "y"), [*keys, "step"]).groupBy(*keys, "prior").agg(
        F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(F.abs(off)).alias("mae")).groupBy(*keys).agg(
        F.min(F.struct("rmse", "prior", "mae")).alias("best"))
    best = cut_lineage(best.select(*keys, "best.*"))
    points = weighted_days(rows.withColumn("times", F.lit(1)), keys).join(best.select(*keys, "prior"), keys)
    days = F.array_sort(F.collect_list(F.struct(F.to_date("target_date").alias("ds"), "yhat")))
    final = forecast_series(points, [*keys, "prior"], CSV_TUNED).where("error IS NULL").groupBy(*keys).agg(
        F.first("changepoint_prior").alias("changepoint_prior"), F.first("seasonality_prior").alias("seasonality_prior"), days.alias("forecast"))
    out = sizes.join(final.join(best, keys), keys, "left")
    return out.select(*keys, "n", F.when(F.col("forecast").isNull(), "skipped").otherwise("forecast").alias("status"),
                      "changepoint_prior", "seasonality_prior", "rmse", "mae", "forecast")


def forecast_lazy(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None,
                  store: TableStore | None = None, min_rows: int = 10,
                  run_ts: dt.datetime = RUN_TS_DEFAULT) -> DataFrame:
    """Answer forecast requests: stored rows where they exist, else generate (and append) them.

    ``keys`` (item_id, district) defaults to every active series.  Keys without
    stored rows are forecast with the live saturating variant; keys with too
    little data get the message 'Insufficient data'.
    """
    t = Tables(spark, tables_dir) if store is None else None
    forecasts = store.read("forecasts") if store is not None else t.forecasts
    entries = store.read("price_entries") if store is not None else t.price_entries
    markets = store.read("markets") if store is not None else t.markets
    if keys is None:
        keys = H.active_pairs(entries, markets).filter(F.col("district").isNotNull())
    keys = keys.select(*SERIES).distinct()
    stored_keys = forecasts.select(*SERIES).distinct()
    missing = keys.join(stored_keys, SERIES, "left_anti")
    located = H.valid_rows(H.located_history(entries, markets)).join(missing, SERIES, "left_semi")
    rows = H.zscore_filter(located, SERIES, strict=False)
    out = _model_variant(rows, MODULAR, min_rows, log_scale=True, saturating=True)
    generated = _variant_rows(out, saturating=True)
    highest = forecasts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).select("id").scalar()
    new_rows = FT.as_forecast_rows(generated, run_ts).withColumn("id", F.col("id") + highest)
    if store is not None:
        new_rows = cut_lineage(new_rows)
        store.append("forecasts", new_rows)
        serving = store.read("forecasts")
    else:
        serving = forecasts.unionByName(new_rows)
    resp = FT.forecast_response(serving.join(keys, SERIES, "left_semi"))
    src = keys.join(stored_keys.withColumn("_stored", F.lit(True)), SERIES, "left")
    out = src.join(resp, SERIES, "left")
    return out.select(
        *SERIES, F.when(F.col("_stored"), "stored").when(F.col("forecast").isNotNull(), "generated")
        .otherwise("none").alias("source"), "advice", "forecast",
        F.when(F.col("forecast").isNull(), "Insufficient data").alias("message"))


# -- model backtests -----------------------------------------------------------------
def backtest_1step(spark: SparkSession, tables_dir: str, cfg: ModelConfig = ModelConfig(),
                   min_train: int = 10) -> DataFrame:
    """Hold out each series' last row; model from ``min_train`` training rows, else linear extrapolation."""
    rows = cut_lineage(linear_rows(*_t(spark, tables_dir)))
    linear = E.backtest_1step_linear(rows)
    last = L.last_rows(rows, 1)
    train = rows.join(last.select("id"), "id", "left_anti")
    sizes = train.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
    big = train.join(sizes.filter(F.col("n") >= min_train).select(*SERIES), SERIES, "left_semi")
    targets = last.select(*SERIES, F.lit(1).alias("step"), F.col("timestamp").alias("target_ts"))
    pred = forecast_series(day_points(big, SERIES, "timestamp", "price"), SERIES, cfg, targets=targets)
    model = pred.filter(F.col("error").isNull()).select(*SERIES, F.col("yhat").alias("_model"))
    out = linear.join(model, SERIES, "left")
    predicted = F.coalesce("_model", "predicted")
    return out.select(*SERIES, "timestamp", "actual", predicted.alias("predicted"),
                      (F.col("actual") - predicted).alias("residual"),
                      F.when(F.col("_model").isNotNull(), "prophet").otherwise("linear").alias("method"))


def backtest_7step(spark: SparkSession, tables_dir: str, cfg: ModelConfig = TUNED_LOGISTIC,
                   model_min: int = 27) -> DataFrame:
    """Seven-step backtest of the tuned variant: model from ``model_min`` rows, linear fallback below."""
    rows = cut_lineage(strict_rows(*_t(spark, tables_dir)))
    pairs = E.backtest_7step_pairs(rows)
    test_ids = L.last_rows(rows, 7)
    train = rows.join(test_ids.select("id"), "id", "left_anti")
    sizes = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
    big = train.join(sizes.filter(F.col("n") >= model_min).select(*SERIES), SERIES, "left_semi")
    bounds = _bounds(big)
    targets = test_ids.select(*SERIES, (F.lit(8) - F.col("back")).alias("step"), F.col("timestamp").alias("target_ts"))
    pred = forecast_series(day_points(big, SERIES, "timestamp", "price"), SERIES, cfg, bounds=bounds,
                           targets=targets).join(bounds, SERIES)
    model = _rounded(pred.filter(F.col("error").isNull()), floor_cap=True).select(
        *SERIES, F.col("step").alias("pos"), F.col("predicted_price").alias("_model"))
    j = pairs.join(model, [*SERIES, "pos"], "left")
    has_model = F.max(F.col("_model").isNotNull().cast("int")).over(Window.partitionBy(*SERIES)) == 1
    j = j.withColumn("_use", has_model)
    j = j.withColumn("predicted", F.when(F.col("_use"), F.col("_model")).otherwise(F.col("predicted")))
    metrics_model = E.series_metrics(j.filter(F.col("_use")), "prophet")
    metrics_fb = E.series_metrics(j.filter(~F.col("_use")), "fallback")
    return metrics_model.unionByName(metrics_fb)


# -- submissions -------------------------------------------------------------------
def adaptive_thresholds(entries: DataFrame, commodities: DataFrame, base: float = 3.0, share: float = 0.995,
                        weight: float = 100.0) -> DataFrame:
    """Per commodity name: the z-score that ``share`` of its own approved prices stay within.

    Volatile commodities, whose ordinary prices jump far, get a wider band and steady ones a narrower band.  ``base`` counts
    as much as ``weight`` prices, so a commodity with a short history stays near it.
    """
    moments = SUB.stored_item_moments(entries, commodities).where("b_n >= 2 AND b_m2 > 0").select(
        "item_name", "b_n", "b_mean", F.sqrt(F.col("b_m2") / F.col("b_n")).alias("deviation"))
    prices = entries.where((F.col("status") == "APPROVED") & S.is_finite("price")).select("item_id", "price").join(
        commodities.select(F.col("id").alias("item_id"), F.col("name").alias("item_name")), "item_id").join(moments, "item_name")
    z = F.abs(F.col("price") - F.col("b_mean")) / F.col("deviation")
    usual = prices.groupBy("item_name", "b_n").agg(F.percentile_approx(z, share, 10000).alias("usual"))
    return usual.select("item_name", ((F.col("b_n") * F.col("usual") + weight * base) / (F.col("b_n") + weight)).alias("threshold"))


def flag_submission_adaptive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission verdicts with a per-commodity threshold instead of the fixed 3 deviations."""
    t = Tables(spark, tables_dir)
    thresholds = adaptive_thresholds(t.price_entries, t.commodities)
    subs = SUB.prepare_submissions(t.submissions)
    judged = SUB.judge_submissions(subs, SUB.stored_item_moments(t.price_entries, t.commodities), thresholds)
    return judged.join(thresholds.select("item_name", "threshold"), "item_name", "left").select(
        "submission_id", "item_name", "price", F.coalesce("threshold", F.lit(3.0)).alias("threshold"), "status",
        "prior_n", "prior_mean", "prior_std")
