"""Merging of catalogue rows and price observations that were stored more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import scalars as S


def kept_ids(rows: DataFrame, same: list[Column]) -> DataFrame:
    """``id`` and ``kept_id`` of every row: the smallest id among those equal in ``same``, where null equals null."""
    keyed = rows.select("id", F.struct(*same).alias("same"))
    return keyed.join(keyed.groupBy("same").agg(F.min("id").alias("kept_id")), "same").select("id", "kept_id")


def pointed(rows: DataFrame, column: str, kept: DataFrame) -> DataFrame:
    """``rows`` with the ids in ``column`` replaced by those that stay; ids of missing rows are left as they are."""
    changed = kept.where("id <> kept_id").select(F.col("id").alias(column), "kept_id")
    return rows.join(changed, column, "left").withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns)


def merge_duplicates(commodities: DataFrame, markets: DataFrame, entries: DataFrame, forecasts: DataFrame) -> dict[str, DataFrame]:
    """The four tables without duplicates, ``copies`` of each remaining entry and ``removed`` entries with their ``kept_id``.

    Commodities are equal by canonical name, markets by name, district and state.  Entries are one observation if they agree
    in commodity, market, time and price; without a time or a number as price an entry always stays.
    """
    items = kept_ids(commodities, [S.canonical_item("name").alias("name")])
    places = kept_ids(markets, [F.col("name"), F.col("district"), F.col("state")])
    entries = pointed(pointed(entries, "item_id", items), "location_id", places)
    alone = F.col("timestamp").isNull() | F.col("price").isNull() | F.isnan("price")
    observation = ["item_id", "location_id", "timestamp", "price", F.when(alone, F.col("id")).alias("alone")]
    # the struct starts with the id, so the row with the smallest one is kept, and partial results go to the shuffle
    row = F.struct("id", *[F.col(c) for c in entries.columns if c != "id"])
    groups = entries.groupBy(*observation).agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("copies"))
    kept = groups.select(*[F.col(f"row.{c}").alias(c) for c in entries.columns], "copies")
    several = groups.where("copies > 1").select("item_id", "location_id", "timestamp", "price", F.col("row.id").alias("kept_id"))
    removed = entries.select("id", "item_id", "location_id", "timestamp", "price").join(
        several, ["item_id", "location_id", "timestamp", "price"]).where("id <> kept_id").select("id", "kept_id")
    return {
        "commodities": commodities.join(items.where("id = kept_id").select("id"), "id", "left_semi").withColumn("name", S.canonical_item("name")),
        "markets": markets.join(places.where("id = kept_id").select("id"), "id", "left_semi"),
        "forecasts": pointed(pointed(forecasts, "item_id", items), "location_id", places),
        "price_entries": kept.drop("copies"), "copies": kept.select("id", "item_id", "location_id", "copies"), "removed": removed,
    }
