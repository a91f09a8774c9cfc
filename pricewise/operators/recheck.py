"""The submission check applied afterwards to history that was stored without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.session import cut_lineage


def recheck_history(entries: DataFrame, limit: float = 3.0, margin: float = 1e-9) -> DataFrame:
    """Approved entries whose price lies too far from the others of its item: ``id, item_id, price, round, mean, std``.

    Each round flags the prices more than ``limit`` deviations from the mean of those left, until one flags nothing.  Prices
    that are no finite number are flagged at once.  Rounds work on distinct prices with their numbers, which are far fewer than
    entries.
    """
    approved = entries.where("status = 'APPROVED'").select("id", "item_id", "price")
    left = cut_lineage(approved.where(S.is_finite("price")).groupBy("item_id", "price").agg(F.count(F.lit(1)).alias("n")))
    flagged, turn = left.where("false").selectExpr("item_id", "price", "0 AS round", "0D AS mean", "0D AS std"), 0
    while True:
        turn += 1
        means = left.groupBy("item_id").agg((F.sum(F.col("n") * F.col("price")) / F.sum("n")).alias("mean"))
        off = F.col("price") - F.col("mean")
        spread = left.join(means, "item_id").groupBy("item_id", "mean").agg(F.sqrt(F.sum(F.col("n") * off * off) / F.sum("n")).alias("std"))
        far = (F.col("std") > 0) & (F.abs(off) / F.when(F.col("std") > 0, F.col("std")) - limit > margin)
        judged = cut_lineage(left.join(spread, "item_id").withColumn("far", F.coalesce(far, F.lit(False))))
        found = judged.where("far")
        if found.isEmpty():
            break
        flagged = flagged.unionByName(found.select("item_id", "price", F.lit(turn).alias("round"), "mean", "std"))
        # only items that lost a price can lose more
        left = judged.where("NOT far").join(found.select("item_id").distinct(), "item_id", "left_semi").select("item_id", "price", "n")
    unusable = approved.where(~S.is_finite("price")).select(
        "id", "item_id", "price", F.lit(1).alias("round"), F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"))
    return approved.join(flagged, ["item_id", "price"]).select("id", "item_id", "price", "round", "mean", "std").unionByName(unusable)
