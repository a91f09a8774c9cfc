"""Seasonal forecasting per series: additive trend + Fourier seasonality, fitted in NumPy.

The model follows the additive design of Taylor & Letham, "Forecasting at
Scale" (2018): a piecewise-linear trend with changepoints in the first 80 % of
the history, Fourier terms for yearly (order 10), weekly (order 3) and daily
(order 4) seasonality, and priors that become ridge penalties (changepoint
scale and seasonality scale).  Saturating growth fits the logit of the
position between floor and cap.  It is a regularised least-squares fit, not a
reimplementation of any particular library: numbers differ from sampling-based
fits, and accuracy is checked by backtests against the persistence baseline.

Scale: the training points of a series are aggregated to one row per day
(mean and count) before the fit, and the fit weights each day by its count.
For day-resolution features this gives the same coefficients as fitting the
raw rows, while a group never holds more rows than the history has days, so a
commodity with a third of all entries cannot overload a task.  The fits run in
one ``mapInPandas`` pass over partitions sorted by series key (Arrow batches,
many series per Python call); everything around it is DataFrame code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.session import ship_package

PRIOR_GRID = [(0.01, 1.0), (0.01, 10.0), (0.1, 1.0), (0.1, 10.0)]


@dataclass(frozen=True)
class ModelConfig:
    growth: str = "linear"          # "linear" or "logistic"
    yearly: bool = True
    weekly: bool = True
    daily: bool = False
    interval_width: float = 0.80
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    tune: bool = False               # choose priors from PRIOR_GRID by holdout error
    tune_min_points: int = 15
    tune_holdout: int = 7
    tune_on_original_scale: bool = True  # when the fit is on log1p prices


def _fourier(t: np.ndarray, period: float, order: int) -> list[np.ndarray]:
    cols = []
    for k in range(1, order + 1):
        x = 2.0 * math.pi * k * t / period
        cols += [np.sin(x), np.cos(x)]
    return cols


class _Design:
    """Feature builder fixed by the training time range."""

    def __init__(self, t: np.ndarray, w: np.ndarray, cfg: ModelConfig):
        self.cfg = cfg
        self.t0 = float(t.min())
        self.span = max(float(t.max()) - self.t0, 1.0)
        # changepoints at evenly spaced row positions of the first part of the history,
        # counting each point as ``w`` rows (so day aggregates place them like raw rows)
        order = np.argsort(t, kind="stable")
        s, ws = (t[order] - self.t0) / self.span, w[order]
        keep = s <= cfg.changepoint_range
        s, ws = s[keep], ws[keep]
        rows = float(ws.sum())
        n_cp = int(min(cfg.n_changepoints, max(rows - 2, 0)))
        if n_cp and rows > 1:
            pos = np.linspace(0, rows - 1, n_cp + 2)[1:-1].round()
            idx = np.searchsorted(np.cumsum(ws), pos, side="right")
            self.cps = np.unique(s[np.minimum(idx, len(s) - 1)])
        else:
            self.cps = np.array([])

    def matrix(self, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Design matrix and a column kind per column: 0 free, 1 changepoint, 2 seasonality."""
        cfg = self.cfg
        s = (t - self.t0) / self.span
        cols = [np.ones_like(s), s] + [np.maximum(s - c, 0.0) for c in self.cps]
        kind = [0, 0] + [1] * len(self.cps)
        seas = []
        if cfg.yearly:
            seas += _fourier(t, 365.25, 10)
        if cfg.weekly:
            seas += _fourier(t, 7.0, 3)
        if cfg.daily:
            seas += _fourier(t, 1.0, 4)
        cols += seas
        kind += [2] * len(seas)
        return np.column_stack(cols), np.array(kind)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix products without BLAS threads: these fits are small and run many at a time, one per
    worker, where multi-threaded BLAS only adds contention."""
    return np.einsum("ij,j->i", a, b, optimize=False) if b.ndim == 1 else np.einsum(
        "ij,jk->ik", a, b, optimize=False)


class _Fit:
    """Everything of a fit that does not depend on the priors, so that a grid of priors is cheap.

    Points may be day aggregates: y the day mean, w the number of raw rows and
    ``within`` the raw rows' total sum of squares about their day means (linear
    growth; for saturating growth the day means are fitted as they are).
    """

    def __init__(self, t, y, w, t_future, cfg: ModelConfig, floor=None, cap=None, within: float = 0.0):
        if len(t) < 2:
            raise ValueError("need at least two points")
        self.cfg, self.floor, self.cap = cfg, floor, cap
        if cfg.growth == "logistic":
            if floor is None or cap is None or not cap > floor:
                raise ValueError("logistic growth needs cap > floor")
            p = np.clip((y - floor) / (cap - floor), 1e-3, 1 - 1e-3)
            target = np.log(p / (1 - p))
            within = 0.0
        else:
            target = y
        self.scale = float((w * np.abs(target)).sum() / w.sum()) or 1.0
        yv = target / self.scale
        design = _Design(t, w, cfg)
        x, self.kind = design.matrix(t)
        self.xf, _ = design.matrix(t_future)
        xw = x * w[:, None]
        self.gram = np.einsum("ij,ik->jk", xw, x, optimize=False)
        self.rhs = np.einsum("ij,i->j", xw, yv, optimize=False)
        self.x, self.yv, self.w = x, yv, w
        self.within = within / self.scale ** 2
        self.ridge = 1e-9 * (np.trace(self.gram) / len(self.gram) + 1.0)
        self.dof = max(w.sum() - 2.0, 1.0)
        beta = np.linalg.solve(self.gram + np.eye(len(self.gram)) * self.ridge, self.rhs)
        self.s2 = max(self._sse(beta) / self.dof, 1e-12)
        self.n_eff = max(float(w.sum()), 1.0)
        self.horizon = np.maximum(t_future - t.max(), 0.0)

    def _sse(self, beta) -> float:
        resid = self.yv - _dot(self.x, beta)
        return float((self.w * resid ** 2).sum() + self.within)

    def predict(self, changepoint_prior: float, seasonality_prior: float, interval_width: float):
        # MAP step: priors as ridge penalties scaled by the noise level of the unpenalised fit
        pen = np.where(self.kind == 1, 1.0 / (2.0 * changepoint_prior ** 2),
                       np.where(self.kind == 2, 1.0 / seasonality_prior ** 2, 0.0))
        beta = np.linalg.solve(self.gram + np.diag(pen * self.s2 + self.ridge), self.rhs)
        sigma = math.sqrt(max(self._sse(beta) / self.dof, 0.0))
        mean = _dot(self.xf, beta)
        spread = sigma * np.sqrt(1.0 + self.horizon / self.n_eff)
        z = NormalDist().inv_cdf(0.5 + interval_width / 2.0)
        lo, hi = (mean - z * spread) * self.scale, (mean + z * spread) * self.scale
        mean = mean * self.scale
        if self.cfg.growth == "logistic":
            floor, cap = self.floor, self.cap

            def back(v):
                return floor + (cap - floor) / (1.0 + np.exp(-np.clip(v, -500.0, 500.0)))
            return back(mean), back(lo), back(hi)
        return mean, lo, hi


def fit_predict(t: np.ndarray, y: np.ndarray, w: np.ndarray, t_future: np.ndarray, cfg: ModelConfig,
                floor: float | None = None, cap: float | None = None, within: float = 0.0
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on (t days, y, weight) and return (yhat, lower, upper) at ``t_future``."""
    fit = _Fit(t, y, w, t_future, cfg, floor, cap, within)
    return fit.predict(cfg.changepoint_prior, cfg.seasonality_prior, cfg.interval_width)


def tuned_config(t, y, w, cfg: ModelConfig, floor=None, cap=None, log_scale=False) -> tuple[ModelConfig, float]:
    """Priors from PRIOR_GRID with the smallest holdout RMSE (earliest wins ties); defaults when too short."""
    k = cfg.tune_holdout
    if len(t) < max(cfg.tune_min_points, k + 2):
        return cfg, float("nan")
    order = np.argsort(t, kind="stable")
    t, y, w = t[order], y[order], w[order]
    tr, te = slice(0, len(t) - k), slice(len(t) - k, len(t))
    try:
        fit = _Fit(t[tr], y[tr], w[tr], t[te], cfg, floor, cap)
    except (ValueError, np.linalg.LinAlgError):
        return cfg, float("nan")
    best, best_rmse = cfg, float("inf")
    actual = np.expm1(y[te]) if log_scale and cfg.tune_on_original_scale else y[te]
    for cp, sp in PRIOR_GRID:
        try:
            pred, _, _ = fit.predict(cp, sp, cfg.interval_width)
        except np.linalg.LinAlgError:
            continue
        if log_scale and cfg.tune_on_original_scale:
            pred = np.expm1(pred)
        rmse = float(np.sqrt(np.mean((actual - pred) ** 2)))
        if rmse < best_rmse:
            best, best_rmse = replace(cfg, changepoint_prior=cp, seasonality_prior=sp), rmse
    return best, best_rmse


def day_points(rows: DataFrame, keys: list[str], ts: str, value: str, log_scale: bool = False) -> DataFrame:
    """One training point per series and calendar day: mean value, count and the day's time in days."""
    v = F.log1p(F.col(value)) if log_scale else F.col(value)
    return rows.groupBy(*keys, F.to_date(ts).alias("_day")).agg(
        F.avg(v).alias("y"), F.count(F.lit(1)).cast("double").alias("w"),
        (F.var_pop(v) * F.count(F.lit(1))).alias("ss"), F.max(ts).alias("_last_ts")).select(
        *keys, (F.unix_date("_day").cast("double")).alias("t"), "y", "w", "ss", "_last_ts")


def weighted_days(rows: DataFrame, keys: list[str]) -> DataFrame:
    """As ``day_points``, from rows of ``ts`` and ``y`` that each stand for ``times`` equal ones."""
    n = F.sum("times")
    mean = F.sum(F.col("times") * F.col("y")) / n
    spread = F.greatest(F.lit(0.0), F.sum(F.col("times") * F.col("y") * F.col("y")) - n * mean * mean)
    return rows.groupBy(*keys, F.to_date("ts").alias("_day")).agg(
        mean.alias("y"), n.cast("double").alias("w"), spread.alias("ss"), F.max("ts").alias("_last_ts")).select(
        *keys, F.unix_date("_day").cast("double").alias("t"), "y", "w", "ss", "_last_ts")


def forecast_series(points: DataFrame, keys: list[str], cfg: ModelConfig, horizon: int = 7,
                    bounds: DataFrame | None = None, log_scale: bool = False,
                    future_from: str = "day", targets: DataFrame | None = None) -> DataFrame:
    """Fit every series of day points and forecast it.

    ``points``: keys, t (days since epoch), y, w, [ss], _last_ts.  ``bounds``
    (keys, floor, cap) is required for saturating growth; with ``log_scale`` the
    bounds are given on the price scale and the fit runs on log1p.  Forecast
    instants are the ``horizon`` days after the last day (``future_from='day'``,
    midnight) or after the last timestamp, time kept (``'timestamp'``), or the
    rows of ``targets`` (keys, step, target_ts) when given; target rows travel in
    the same grouped input as the training points, marked by a step number.  A key
    named ``prior`` is a place in ``PRIOR_GRID`` and sets the priors of its series.

    Output: keys, step, target_date, yhat, yhat_lower, yhat_upper (price scale,
    unrounded), n_points, changepoint_prior, seasonality_prior, error.
    """
    ship_package(points.sparkSession)
    spark = points.sparkSession
    pts = points.select(
        *keys, F.col("t").cast("double").alias("t"), F.col("y").cast("double").alias("y"),
        F.col("w").cast("double").alias("w"),
        (F.col("ss") if "ss" in points.columns else F.lit(0.0)).cast("double").alias("ss"),
        (F.unix_micros(F.col("_last_ts").cast("timestamp")).cast("double") / 1e6).alias("_last_sec"),
        F.lit(None).cast("int").alias("_step"), F.lit(None).cast("double").alias("_target_sec"))
    if targets is not None:
        tg = targets.select(
            *keys, F.lit(None).cast("double").alias("t"), F.lit(None).cast("double").alias("y"),
            F.lit(None).cast("double").alias("w"), F.lit(None).cast("double").alias("ss"),
            F.lit(None).cast("double").alias("_last_sec"), F.col("step").cast("int").alias("_step"),
            (F.unix_micros(F.col("target_ts").cast("timestamp")).cast("double") / 1e6).alias("_target_sec"))
        # only series that have training points are fitted
        pts = pts.unionByName(tg.join(points.select(*keys).distinct(), keys, "left_semi"))
    if bounds is not None:
        data = pts.join(bounds.select(*keys, "floor", "cap"), keys, "left")
    else:
        data = pts.withColumn("floor", F.lit(None).cast("double")).withColumn("cap", F.lit(None).cast("double"))
    key_fields = [f for f in data.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("step", T.IntegerType()), T.StructField("target_sec", T.DoubleType()),
        T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()), T.StructField("n_points", T.LongType()),
        T.StructField("changepoint_prior", T.DoubleType()), T.StructField("seasonality_prior", T.DoubleType()),
        T.StructField("error", T.StringType())])
    names = [f.name for f in out_schema.fields]
    use_targets = targets is not None

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        step_col = pdf["_step"].to_numpy()
        is_target = ~pd.isna(step_col)
        train = pdf[~is_target]
        if use_targets:
            tgt = pdf[is_target]
            if train.empty or tgt.empty:
                return pd.DataFrame(columns=names)
            order = np.argsort(tgt["_step"].to_numpy(float), kind="stable")
            steps = tgt["_step"].to_numpy(np.int32)[order]
            target_sec = tgt["_target_sec"].to_numpy(float)[order]
        t = train["t"].to_numpy(float)
        order = np.argsort(t, kind="stable")
        t, y, w = t[order], train["y"].to_numpy(float)[order], train["w"].to_numpy(float)[order]
        floor, cap = pdf["floor"].iloc[0], pdf["cap"].iloc[0]
        floor = None if pd.isna(floor) else float(floor)
        cap = None if pd.isna(cap) else float(cap)
        if log_scale and floor is not None and cap is not None:
            floor, cap = math.log1p(floor), math.log1p(cap)
        if not use_targets:
            steps = np.arange(1, horizon + 1, dtype=np.int32)
            if future_from == "timestamp":
                target_sec = float(np.nanmax(train["_last_sec"].to_numpy(float))) + 86400.0 * steps
            else:
                target_sec = (float(t.max()) + steps) * 86400.0
        t_future = np.floor(target_sec / 86400.0)
        c, err = cfg, None
        if "prior" in keys:
            c = replace(cfg, **dict(zip(("changepoint_prior", "seasonality_prior"), PRIOR_GRID[int(pdf["prior"].iloc[0])])))
        try:
            if cfg.tune:
                c, _ = tuned_config(t, y, w, cfg, floor, cap, log_scale)
            within = float(np.nansum(train["ss"].to_numpy(float)))
            yhat, lo, hi = fit_predict(t, y, w, t_future, c, floor, cap, within)
            if log_scale:
                yhat, lo, hi = np.expm1(yhat), np.expm1(lo), np.expm1(hi)
        except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
            yhat = lo = hi = np.full(len(steps), np.nan)
            err = f"{type(exc).__name__}: {exc}"
        out = {k: [pdf[k].iloc[0]] * len(steps) for k in keys}
        out.update({"step": steps, "target_sec": target_sec, "yhat": yhat, "yhat_lower": np.minimum(lo, hi),
                    "yhat_upper": np.maximum(lo, hi), "n_points": len(t), "changepoint_prior": c.changepoint_prior,
                    "seasonality_prior": c.seasonality_prior, "error": err})
        return pd.DataFrame(out, columns=names)

    def fit_partition(batches):
        """Series arrive sorted by key; fit each complete series, carrying a series that is cut
        by a batch boundary over to the next batch (a series is bounded by its number of days)."""
        pending = None
        for pdf in batches:
            if pending is not None and len(pending):
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            kdf = pdf[keys].astype(object).where(pdf[keys].notna(), "\x00null")
            gid = kdf.ne(kdf.shift()).any(axis=1).cumsum().to_numpy()
            last = gid == gid[-1]
            pending = pdf[last]
            done = pdf[~last]
            if len(done):
                parts_out = [fit_one(g) for _, g in done.groupby(gid[~last], sort=False)]
                yield pd.concat(parts_out, ignore_index=True)
        if pending is not None and len(pending):
            yield fit_one(pending)

    # The fits are CPU-bound Python: spread the series over every core instead of letting
    # adaptive execution coalesce the (small) training table into a few partitions, and fit
    # all series of a partition in one Python call instead of one call per series.
    parts = max(spark.sparkContext.defaultParallelism, 1) * 2
    out = data.repartition(parts, *keys).sortWithinPartitions(*keys).mapInPandas(fit_partition, out_schema)
    return out.withColumn("target_date", F.timestamp_seconds("target_sec").cast("timestamp_ntz")).drop(
        "target_sec")
