"""Price levels over time that do not depend on which commodities happen to be priced."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.session import ship_package


def monthly_medians(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Median approved price above 0 per state, item and month."""
    prices = entries.where((F.col("status") == "APPROVED") & S.is_finite("price") & (F.col("price") > 0) & F.col("timestamp").isNotNull())
    states = markets.where("state IS NOT NULL").select(F.col("id").alias("location_id"), "state")
    month = F.trunc(F.to_date("timestamp"), "month")
    return prices.select("item_id", "location_id", "price", month.alias("month")).join(states, "location_id").groupBy(
        "state", "item_id", "month").agg(F.median("price").alias("p"))


def chained_index(medians: DataFrame, base: float = 100.0) -> DataFrame:
    """Per state and month, the mean change since the state's last month with prices, and the index that it adds up to.

    The change is the geometric mean over items priced in both months; without any, the index stays.
    """
    by_month = Window.partitionBy("state").orderBy("month")
    months = medians.select("state", "month").distinct().withColumn("last_month", F.lag("month").over(by_month))
    earlier = medians.select("state", "item_id", F.col("month").alias("last_month"), F.col("p").alias("last_p"))
    changes = medians.join(months, ["state", "month"]).join(earlier, ["state", "item_id", "last_month"]).groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("items"), F.avg(F.ln(F.col("p") / F.col("last_p"))).alias("log_change"))
    level = F.sum(F.coalesce("log_change", F.lit(0.0))).over(by_month)
    return months.join(changes, ["state", "month"], "left").select(
        "state", "month", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), F.exp("log_change").alias("change"),
        (F.lit(base) * F.exp(level)).alias("price_index"))


def yearly_medians(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Median approved price above 0 per year, item and district."""
    prices = entries.where((F.col("status") == "APPROVED") & S.is_finite("price") & (F.col("price") > 0) & F.col("timestamp").isNotNull())
    districts = markets.where("district IS NOT NULL").select(F.col("id").alias("location_id"), "district")
    return prices.select("item_id", "location_id", "price", F.year("timestamp").alias("year")).join(districts, "location_id").groupBy(
        "year", "item_id", "district").agg(F.median("price").alias("p"))


def _levels(prices: pd.DataFrame) -> pd.DataFrame:
    """Price levels of one year's districts from its medians."""
    districts, d = np.unique(prices["district"].to_numpy(dtype=object), return_inverse=True)
    items, i = np.unique(prices["item_id"].to_numpy(), return_inverse=True)
    y = np.log(prices["p"].to_numpy())
    group = np.arange(len(districts))
    while True:  # the smallest district number spreads along shared items
        by_item = np.full(len(items), len(districts))
        np.minimum.at(by_item, i, group[d])
        spread = group.copy()
        np.minimum.at(spread, d, by_item[i])
        if (spread == group).all():
            break
        group = spread
    # least squares over items, with each district at the mean of what its items leave; one item of each group is fixed at 0
    priced = np.bincount(d, minlength=len(districts))
    has = np.zeros((len(districts), len(items)))
    has[d, i] = 1
    left = np.diag(has.sum(axis=0)) - has.T @ (has / priced[:, None])
    right = np.bincount(i, y - (np.bincount(d, y) / priced)[d], len(items))
    free = np.setdiff1d(np.arange(len(items)), np.unique(by_item, return_index=True)[1])
    amount = np.zeros(len(items))
    amount[free] = np.linalg.solve(left[np.ix_(free, free)], right[free])
    level = np.bincount(d, y - amount[i]) / priced
    level -= (np.bincount(group, level) / np.maximum(np.bincount(group), 1))[group]
    return pd.DataFrame({"year": prices["year"].iloc[0], "district": districts, "items": priced, "comparison_group": districts[group],
                         "price_level": 100 * np.exp(level)})


def district_levels(medians: DataFrame) -> DataFrame:
    """How dear each district is in each year, as 100 times its ratio to the geometric mean of comparable districts.

    The logarithm of a price is explained by its item and its district, by least squares.  Districts are comparable when
    shared items link them, directly or through others; the first of them names the group.  A task solves one year, which
    has at most one row for each item and district, however many prices there are.
    """
    ship_package(medians.sparkSession)
    return medians.groupBy("year").applyInPandas(
        _levels, "year int, district string, items bigint, comparison_group string, price_level double")
