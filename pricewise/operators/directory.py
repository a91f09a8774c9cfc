"""Price directory, moderators' queue and the grouped directory.

A page is produced with an ordered limit (``TakeOrderedAndProject``): each
partition keeps only its best ``skip + limit`` rows before one small merge, so
no global sort or single-partition window over all entries is needed.  The
total is a scalar subquery over the same filtered rows (a partial/final count).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators.numbering import number_rows


@dataclass(frozen=True)
class DirectoryParams:
    is_admin: bool = False
    status: str | None = None
    item: str | None = None
    district: str | None = None
    skip: int = 0
    limit: int = 20


def entries_with_names(entries: DataFrame, commodities: DataFrame, markets: DataFrame) -> DataFrame:
    """price_entries inner-joined to their commodity and market."""
    c = commodities.select(F.col("id").alias("_cid"), F.col("name").alias("item_name"), F.col("unit"))
    m = markets.select(F.col("id").alias("_mid"), F.col("name").alias("market"), "district", "state")
    return (entries.join(c, entries.item_id == c._cid, "inner")
            .join(m, entries.location_id == m._mid, "inner")
            .drop("_cid", "_mid"))


def visible(df: DataFrame, is_admin: bool, status: str | None) -> DataFrame:
    """Non-admins see exactly 'APPROVED'; admins see the given status, or everything."""
    if not is_admin:
        return df.filter(F.col("status") == "APPROVED")
    if status is not None:
        return df.filter(F.col("status") == status)
    return df


def search(df: DataFrame, item: str | None, district: str | None) -> DataFrame:
    """Containment filters on commodity name and on district or market name; blank text filters nothing."""
    if item is not None and item.strip():
        df = df.filter(S.contains_ci("item_name", item.strip()))
    if district is not None and district.strip():
        d = district.strip()
        df = df.filter(S.contains_ci("district", d) | S.contains_ci("market", d))
    return df


def page(df: DataFrame, order: list, skip: int, limit: int) -> DataFrame:
    """Rows skip+1 .. skip+limit of ``order`` with their 1-based overall position and the total count."""
    total = df.groupBy().count().scalar()
    top = df.orderBy(*order).offset(skip).limit(limit) if skip else df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn("pos", (F.row_number().over(w) + F.lit(skip)).cast("bigint")).withColumn("total", total)


def directory(entries: DataFrame, commodities: DataFrame, markets: DataFrame,
              params: DirectoryParams = DirectoryParams()) -> DataFrame:
    """Visible, searched and ordered page of the directory."""
    rows = entries_with_names(entries.select("id", "item_id", "location_id", "price", "votes", "status", "timestamp"),
                              commodities, markets)
    rows = search(visible(rows, params.is_admin, params.status), params.item, params.district)
    searching = bool(params.item) or bool(params.district)
    key = "votes" if searching else "timestamp"
    order = [F.col(key).desc_nulls_first(), F.col("id").desc()]
    out = page(rows, order, params.skip, params.limit)
    return out.select(
        "pos", "id", "item_name", "price", S.price_range("price").alias("price_range"), "district",
        S.locality("district", "market").alias("locality"), "votes", "status", "timestamp", "total")


def review_queue(entries: DataFrame, commodities: DataFrame, markets: DataFrame,
                 skip: int = 0, limit: int = 20) -> DataFrame:
    """Page of FLAGGED entries, newest first."""
    rows = entries_with_names(entries.select("id", "item_id", "location_id", "price", "votes", "status", "timestamp"),
                              commodities, markets)
    rows = rows.filter(F.col("status") == "FLAGGED")
    order = [F.col("timestamp").desc_nulls_first(), F.col("id").desc()]
    return page(rows, order, skip, limit).select(
        "pos", "id", "item_name", "market", "district", "price", "votes", "timestamp", "total")


def numbered_pages(entries: DataFrame, commodities: DataFrame, markets: DataFrame, page_rows: int = 20) -> DataFrame:
    """The whole public directory with the place and page of every entry, in the order of its first page."""
    rows = visible(entries.select("id", "item_id", "location_id", "price", "votes", "status", "timestamp"), False, None)
    rows = entries_with_names(rows, commodities, markets).select(
        "id", "item_name", "price", S.price_range("price").alias("price_range"), "district", S.locality("district", "market").alias("locality"),
        "votes", "timestamp")
    numbered = number_rows(rows, [F.col("timestamp").desc_nulls_first(), F.col("id").desc()])
    return numbered.select("pos", F.ceil(F.col("pos") / page_rows).cast("bigint").alias("page"), *rows.columns)


def page_json(page_df: DataFrame, total: Column, item_cols: list[str] | None = None) -> DataFrame:
    """One-row JSON envelope ``{"total": n, "items": [...]}`` of a page (items in position order, null fields included)."""
    cols = item_cols or [c for c in page_df.columns if c != "total"]
    agg = page_df.groupBy().agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("items"))
    return agg.select(F.to_json(F.struct(F.coalesce(total, F.lit(0)).alias("total"), "items"),
                                {"ignoreNullFields": "false"}).alias("json"))


def directory_grouped(entries: DataFrame, commodities: DataFrame, markets: DataFrame) -> DataFrame:
    """Per commodity and market: approved price range, entry count and vote total.

    Aggregated on the entry keys first (partial aggregation before the shuffle),
    then the few group rows are joined to the dimension tables.
    """
    approved = entries.filter(F.col("status") == "APPROVED")
    finite = S.is_finite("price")
    agg = approved.groupBy("item_id", "location_id").agg(
        F.min(F.when(finite, F.col("price"))).alias("min_price"),
        F.max(F.when(finite, F.col("price"))).alias("max_price"),
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.col("votes").cast("bigint")), F.lit(0)).cast("bigint").alias("total_votes"))
    c = commodities.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"), "unit")
    m = markets.select(F.col("id").alias("location_id"), F.col("name").alias("market"), "district")
    return agg.join(c, "item_id").join(m, "location_id").select(
        "item_id", "location_id", "item_name", "unit", "market", "district", "min_price", "max_price", "entries",
        "total_votes")
