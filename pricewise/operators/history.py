"""Approved price history, daily series and the cleaning rules.

Two kinds of groups appear here:

* raw rows per series or item -- unbounded, a single commodity may hold a large
  share of all rows.  These are only ever aggregated with ``groupBy`` (partial
  aggregation before the shuffle) and joined back on the small aggregate;
* daily series per (item_id, district) -- at most one row per calendar day, so
  a series is bounded by the length of the history, not by the data volume.
  Window functions over a whole series are used only on these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S

SERIES = ["item_id", "district"]


def approved_history(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Entries with status exactly 'APPROVED' joined to their market: id, item_id, district, price, timestamp."""
    m = markets.select(F.col("id").alias("location_id"), "district")
    return (entries.filter(F.col("status") == "APPROVED")
            .select("id", "item_id", "location_id", "price", "timestamp")
            .join(m, "location_id")
            .select("id", "item_id", "district", "price", "timestamp"))


def located_history(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Approved history restricted to entries whose market has a district."""
    return approved_history(entries, markets).filter(F.col("district").isNotNull())


def valid_rows(hist: DataFrame) -> DataFrame:
    """History rows usable as observations: timestamp present and a finite price."""
    return hist.filter(F.col("timestamp").isNotNull() & S.is_finite("price"))


def active_pairs(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct (item_id, district) of approved entries."""
    return approved_history(entries, markets).select(*SERIES).distinct()


def daily_points(hist: DataFrame) -> DataFrame:
    """(item_id, district, ds, price) with a date and a finite positive price."""
    return (hist.select(*SERIES, F.to_date("timestamp").alias("ds"), "price")
            .filter(F.col("ds").isNotNull() & S.is_finite("price") & (F.col("price") > 0)))


def daily_median(hist: DataFrame) -> DataFrame:
    """Exact median price and number of prices per series and day."""
    return daily_points(hist).groupBy(*SERIES, "ds").agg(
        F.median("price").alias("y"), F.count(F.lit(1)).alias("n"))


def approx_daily_median(hist: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median within a rank error of 1/accuracy per series and day, with bounded memory per group."""
    return daily_points(hist).groupBy(*SERIES, "ds").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("y"), F.count(F.lit(1)).alias("n"))


def mad_filter(daily: DataFrame, passes: int = 1) -> DataFrame:
    """Drop outlying days of each daily series.

    With at least 3 days, med = median y and MAD = median |y - med|: when MAD > 0
    keep 0.6745·|y - med|/MAD <= 6, otherwise (med > 0) keep med/10 <= y <= 10·med.
    Shorter series are kept whole.  ``passes`` applies the rule repeatedly (the
    production fallback cleans an already clean series a second time).
    """
    w = Window.partitionBy(*SERIES)
    out = daily.select(*SERIES, "ds", "y")
    for _ in range(passes):
        out = out.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_med", F.median("y").over(w))
        out = out.withColumn("_mad", F.median(F.abs(F.col("y") - F.col("_med"))).over(w))
        keep = (F.when(F.col("_n") < 3, True)
                .when(F.col("_mad") > 0, F.lit(0.6745) * F.abs(F.col("y") - F.col("_med")) / F.col("_mad") <= 6)
                .when(F.col("_med") > 0, (F.col("y") >= F.col("_med") / 10) & (F.col("y") <= F.col("_med") * 10))
                .otherwise(True))
        out = out.filter(keep).select(*SERIES, "ds", "y")
    return out


def clean_history(entries: DataFrame, markets: DataFrame, passes: int = 1, series: DataFrame | None = None) -> DataFrame:
    """Production cleaning: located approved history (of ``series`` only, when given) -> daily medians -> MAD / spike rule."""
    hist = located_history(entries, markets)
    if series is not None:
        hist = hist.join(series, SERIES, "left_semi")
    return mad_filter(daily_median(hist).select(*SERIES, "ds", "y"), passes)


def series_stats(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """n, mean, sample std, min, max, median and MAD of each located series' positive finite prices."""
    pts = located_history(entries, markets).filter(S.is_finite("price") & (F.col("price") > 0)).select(
        *SERIES, "price")
    stats = pts.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"), F.max("price").alias("max"), F.median("price").alias("median"))
    mad = (pts.join(stats.select(*SERIES, "median"), SERIES)
           .groupBy(*SERIES).agg(F.median(F.abs(F.col("price") - F.col("median"))).alias("mad")))
    return stats.join(mad, SERIES).select(*SERIES, "n", "mean", "std", "min", "max", "median", "mad")


def item_price_stats(entries: DataFrame) -> DataFrame:
    """Per item: count, mean and population std of approved finite prices (all districts, all time)."""
    return (entries.filter((F.col("status") == "APPROVED") & S.is_finite("price"))
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"),
                                    F.stddev_pop("price").alias("std")))


def item_price_history(entries: DataFrame, commodities: DataFrame, item: str) -> DataFrame:
    """Approved prices of the commodity whose catalogue name matches the user's text after canonicalisation."""
    name = commodities.select("id", "name").filter(F.col("name") == S.canonical_item(F.lit(item)))
    return (entries.filter(F.col("status") == "APPROVED").select("id", "item_id", "price")
            .join(name.select(F.col("id").alias("item_id")), "item_id", "left_semi").select("id", "price"))


def zscore_filter(rows: DataFrame, keys: list[str], strict: bool, min_n: int = 5) -> DataFrame:
    """Row-level z-score rule per group: with n > min_n and sample std > 0 keep |x - mean|/std <= 3 (< 3 if strict).

    Group moments are a partial aggregation joined back to the rows, so a hot
    group is never gathered into one task.
    """
    m = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg("price").alias("_m"),
                                F.stddev_samp("price").alias("_s"))
    z = F.abs(F.col("price") - F.col("_m")) / F.col("_s")
    ok = z < 3 if strict else z <= 3
    keep = F.when((F.col("_n") > min_n) & (F.col("_s") > 0), ok).otherwise(True)
    return rows.join(m, keys).filter(keep).drop("_n", "_m", "_s")


def outliers_z(entries: DataFrame, markets: DataFrame, strict: bool = False) -> DataFrame:
    """Located, valid approved rows kept by the z-score rule (``strict``: |z| < 3, else <= 3)."""
    rows = valid_rows(located_history(entries, markets))
    return zscore_filter(rows, SERIES, strict).select("id", "item_id", "district", "timestamp", "price")


def holdout_split(clean: DataFrame, k: int = 7) -> DataFrame:
    """Label the k latest days of each clean daily series 'test', the rest 'train'."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("ds").desc())
    return clean.withColumn("_r", F.row_number().over(w)).select(
        *SERIES, "ds", "y", F.when(F.col("_r") <= k, "test").otherwise("train").alias("part"))


def first_last(clean: DataFrame) -> DataFrame:
    """Number of clean days and the first / last day and price of each series."""
    return clean.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.min("ds").alias("first_ds"), F.min_by("y", "ds").alias("first_y"),
        F.max("ds").alias("last_ds"), F.max_by("y", "ds").alias("last_y"))


def persistence_baseline(clean: DataFrame, k: int = 7) -> DataFrame:
    """For series longer than k days: each of the k test days with the last training price."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("ds").desc())
    ranked = clean.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy(*SERIES)))
    ranked = ranked.filter(F.col("_n") > k)
    base = ranked.filter(F.col("_r") == k + 1).select(*SERIES, F.col("y").alias("baseline"))
    return (ranked.filter(F.col("_r") <= k).join(base, SERIES)
            .select(*SERIES, "ds", F.col("y").alias("actual"), "baseline"))


def floor_ceiling(z_rows: DataFrame, min_rows: int = 10) -> DataFrame:
    """Saturation bounds per series: floor = max(1, 0.7·min), cap = 1.5·max over at least ``min_rows`` rows."""
    agg = z_rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"), F.min("price").alias("min_price"),
                                      F.max("price").alias("max_price"))
    return agg.filter(F.col("_n") >= min_rows).select(
        *SERIES, "min_price", "max_price",
        F.greatest(F.lit(1.0), F.lit(0.7) * F.col("min_price")).alias("floor"),
        (F.lit(1.5) * F.col("max_price")).alias("cap"))


def route_models(entries: DataFrame, markets: DataFrame, min_clean: int = 10, seasonal_min: int = 30) -> DataFrame:
    """Forecasting tier per series from its number of clean days, with the reason."""
    hist = located_history(entries, markets)
    inputs = (hist.filter(F.col("timestamp").isNotNull() & F.col("price").isNotNull())
              .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("input_rows")))
    cleaned = clean_history(entries, markets).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("cleaned_rows"))
    out = inputs.join(cleaned, SERIES, "left").withColumn("cleaned_rows", F.coalesce("cleaned_rows", F.lit(0)))
    n = F.col("cleaned_rows")
    return out.select(
        *SERIES, "input_rows", F.col("cleaned_rows").cast("bigint").alias("cleaned_rows"),
        F.when(n < seasonal_min, "fallback").otherwise("prophet").alias("method"),
        F.when(n < min_clean, "insufficient_clean_history").when(n < seasonal_min, "below_prophet_threshold")
        .alias("warning"))


def prior_stats(entries: DataFrame, bucket_micros: int = 86_400_000_000) -> DataFrame:
    """Per entry: count, mean and population std of earlier approved finite prices of the same item.

    Entries without a timestamp are left out; order within an item is (timestamp, id).
    """
    from pricewise.operators.running import prior_moments

    rows = (entries.filter(F.col("timestamp").isNotNull())
            .select("id", "item_id", "price", "timestamp",
                    ((F.col("status") == "APPROVED") & S.is_finite("price")).alias("_inc")))
    out = prior_moments(rows, ["item_id"], "timestamp", "id", "price", "_inc", bucket_micros)
    return out.select("id", "item_id", "prior_n", "prior_mean", "prior_std")
