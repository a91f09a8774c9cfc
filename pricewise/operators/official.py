"""Prices reported by users next to the latest official price of the same commodity and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.session import cut_lineage

PLACE = ["item_id", "district"]


def latest_official(rows: DataFrame) -> DataFrame:
    """Fill ``official`` of every row with the largest one up to its place in ``(timestamp, reported, id)`` order.

    ``official`` is null or a struct that begins with time and id.  Rows are dealt into ranges of the order, so that a
    commodity and district with many rows is spread over several tasks; each range then takes over what came before it.
    """
    order = ["timestamp", "reported", "id"]
    sliced = cut_lineage(rows.repartitionByRange(*PLACE, *order).withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy(*PLACE, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*PLACE).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.where("official IS NOT NULL").groupBy(*PLACE, "_slice").agg(F.max("official").alias("_last"))
    slices = sliced.where("district IS NOT NULL").select(*PLACE, "_slice").distinct().join(carried, [*PLACE, "_slice"], "left")
    slices = slices.select(*PLACE, "_slice", F.max("_last").over(before).alias("_before")).where("_before IS NOT NULL")
    return (sliced.withColumn("official", F.max("official").over(inside)).join(slices, [*PLACE, "_slice"], "left")
            .withColumn("official", F.coalesce("official", "_before")).drop("_slice", "_before"))


def compare_official_prices(entries: DataFrame, markets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every price reported by a user with the latest official price at or before its time.

    Official prices are approved entries of the feed's accounts (role ``bot``).  Markets without a district have none.
    """
    feeds = accounts.where("role = 'bot'").select(F.col("id").alias("user_id"), F.lit(True).alias("fed")).distinct()
    places = markets.select(F.col("id").alias("location_id"), "district")
    known = (entries.where("timestamp IS NOT NULL").select("id", "item_id", "location_id", "user_id", "role", "status", "price", "timestamp")
             .join(feeds, "user_id", "left").join(places, "location_id", "left"))
    usable = F.col("fed") & (F.col("status") == "APPROVED") & S.is_finite("price") & (F.col("price") > 0) & F.col("district").isNotNull()
    rows = known.select("id", *PLACE, "status", "price", "timestamp", F.col("fed").isNull().alias("reported"),
                        F.when(usable, F.struct("timestamp", "id", "price")).alias("official"), "role")
    rows = rows.where("official IS NOT NULL OR (reported AND role = 'user')").drop("role")
    age = F.floor((F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(F.col("official.timestamp").cast("timestamp")))
                  / F.lit(86_400_000_000)).cast("int")
    return latest_official(rows).where("reported").select(
        "id", *PLACE, "status", "price", F.col("official.id").alias("official_id"), F.col("official.price").alias("official_price"),
        age.alias("age_days"), F.when(S.is_finite("price"), F.col("price") / F.col("official.price")).alias("ratio"))
