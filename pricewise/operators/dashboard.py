"""Dashboard figures: header counts, top commodities, share chart, daily bars.

All figures are aggregates with map-side partial aggregation, so a commodity
holding a large share of the entries never lands whole in one task; the
ranking steps run on the already aggregated (small) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S


def _approved():
    return F.col("status") == "APPROVED"


def admin_stats(entries: DataFrame) -> DataFrame:
    """One row: total entries, verified (status exactly 'APPROVED') and pending (all others, null included)."""
    return entries.agg(F.count(F.lit(1)).alias("total"), F.count_if(_approved()).alias("verified")).select(
        "total", "verified", (F.col("total") - F.col("verified")).alias("pending"))


def item_counts(entries: DataFrame, commodities: DataFrame) -> DataFrame:
    """Entries per commodity name over the inner join (aggregated on item_id before the join)."""
    per_id = entries.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    c = commodities.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"))
    return per_id.join(c, "item_id").groupBy("item_name").agg(F.sum("n").alias("entries"))


def top_items(entries: DataFrame, commodities: DataFrame, k: int = 5) -> DataFrame:
    """The k commodity names with the most entries, ties by name ascending."""
    order = [F.col("entries").desc(), F.col("item_name").asc()]
    top = item_counts(entries, commodities).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item_name",
                      F.col("entries").cast("bigint").alias("entries"))


def item_share(entries: DataFrame, commodities: DataFrame, k: int = 5) -> DataFrame:
    """Whole-percent share of all entries for the top k commodities, plus an 'Others' slice."""
    total = entries.groupBy().count().scalar()
    top = top_items(entries, commodities, k)
    value = F.when(total > 0, F.bround(F.lit(100.0) * F.col("entries") / total, 0)).otherwise(F.lit(0.0))
    shares = top.select(F.col("rank").alias("pos"), F.col("item_name").alias("name"),
                        value.cast("int").alias("value"), S.share_colour(F.col("rank") - 1).alias("color"))
    summed = shares.agg(F.coalesce(F.sum("value"), F.lit(0)).alias("s"), F.count(F.lit(1)).alias("c"))
    others = summed.filter((F.col("s") < 100) & (total > 0)).select(
        (F.col("c") + 1).cast("int").alias("pos"), F.lit("Others").alias("name"),
        (F.lit(100) - F.col("s")).cast("int").alias("value"), F.lit(S.SHARE_PALETTE[-1]).alias("color"))
    return shares.unionByName(others)


def daily_counts(entries: DataFrame) -> DataFrame:
    """Uploads and verified entries per calendar date; null timestamps skipped."""
    return (entries.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("uploads"), F.count_if(_approved()).alias("verified")))


def _with_day(df: DataFrame) -> DataFrame:
    return df.select(F.col("pos").cast("int").alias("pos"), "date", S.day_label("date").alias("day"),
                     F.col("uploads").cast("bigint").alias("uploads"),
                     F.col("verified").cast("bigint").alias("verified"))


def daily_activity(entries: DataFrame, days: int = 7) -> DataFrame:
    """The latest ``days`` dates that have entries, ascending (gaps not filled)."""
    latest = daily_counts(entries).orderBy(F.col("date").desc()).limit(days)
    return _with_day(latest.withColumn("pos", F.row_number().over(Window.orderBy("date"))))


def daily_activity_padded(entries: DataFrame, today: dt.date | None = None, days: int = 7) -> DataFrame:
    """Daily bars padded to ``days`` rows with zero days the way the dashboard pads them.

    With n < days active dates and base = the latest of them (``today`` when none),
    the padding rows carry dates base - (i + n) for i = days - n down to 1.  The
    date base - n is therefore skipped and labels may repeat; this mirrors the
    dashboard and is kept on purpose.
    """
    base_today = F.lit(today) if today is not None else F.current_date()
    act = daily_activity(entries, days)
    info = act.agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
    pads = (info.filter(F.col("n") < days)
            .select("n", F.coalesce("last", base_today).alias("base"),
                    F.explode(F.sequence(F.lit(1), F.lit(days) - F.col("n"))).alias("p")))
    pads = pads.select(
        F.col("p").alias("pos"),
        F.date_sub("base", (F.lit(days) - F.col("n") - F.col("p") + 1 + F.col("n")).cast("int")).alias("date"),
        F.lit(0).cast("bigint").alias("uploads"), F.lit(0).cast("bigint").alias("verified"))
    n_pad = F.greatest(F.lit(0), F.lit(days) - info.select("n").scalar())
    shifted = act.select((F.col("pos") + n_pad).alias("pos"), "date", "uploads", "verified")
    return _with_day(pads.unionByName(shifted))


def daily_activity_calendar(entries: DataFrame, today: dt.date | None = None, days: int = 7) -> DataFrame:
    """``days`` consecutive dates ending at the latest active date (``today`` when none), zeros filled."""
    base_today = F.lit(today) if today is not None else F.current_date()
    counts = daily_counts(entries)
    last = counts.agg(F.max("date").alias("last")).select(F.coalesce("last", base_today).alias("last"))
    spine = last.select(F.explode(F.sequence(F.lit(1), F.lit(days))).alias("pos"), "last").select(
        "pos", F.date_sub("last", (F.lit(days) - F.col("pos")).cast("int")).alias("date"))
    out = spine.join(counts, "date", "left").select(
        "pos", "date", F.coalesce("uploads", F.lit(0)).alias("uploads"),
        F.coalesce("verified", F.lit(0)).alias("verified"))
    return _with_day(out)
