"""Loading the price feeds: parsing, rejecting, de-duplicating and resolving catalogue ids.

All steps are joins and aggregations: rows already stored are removed with a
null-safe anti-join on the six key columns (a shuffle join, the stored side
grows with the data), and new commodities, markets and stewards are found
among the *distinct* keys only.  Parsed rows and new rows are each computed once
and kept, since reports, entries, catalogue rows and rejects all need them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators import mutate as M
from pricewise.session import cut_lineage

ENTRY_KEY = ["item_name", "market", "district", "state", "timestamp", "price"]


def _as_of(as_of: dt.datetime | None) -> Column:
    if as_of is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(as_of).cast("timestamp_ntz")


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_anti")


def stored_keys(entries: DataFrame, commodities: DataFrame, markets: DataFrame,
                incoming: DataFrame | None = None) -> DataFrame:
    """(item_name, market, district, state, timestamp, price) of stored entries.

    With ``incoming`` rows, only entries of the commodities and markets those rows
    name are returned: the catalogue ids are resolved on the (small) dimension
    tables first, so the large entry table is filtered by a semi-join on ids
    before any key comparison.
    """
    c = commodities.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"))
    m = markets.select(F.col("id").alias("location_id"), F.col("name").alias("market"), "district", "state")
    if incoming is not None:
        c = c.join(incoming.select("item_name").distinct(), "item_name", "left_semi")
        keys = incoming.select("market", "district", "state").distinct()
        m = m.join(keys, (m.market == keys.market) & m.district.eqNullSafe(keys.district)
                   & m.state.eqNullSafe(keys.state), "left_semi")
        entries = (entries.join(c.select("item_id"), "item_id", "left_semi")
                   .join(m.select("location_id"), "location_id", "left_semi"))
    return entries.join(c, "item_id").join(m, "location_id").select(*ENTRY_KEY)


def parse_gov(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Typed rows of the government report with a reject reason (null when usable)."""
    price = S.parse_number("Modal_x0020_Price")
    day = S.parse_day("Arrival_Date", "dd/MM/yyyy")
    rows = feed.select(F.col("Commodity").alias("item_name"), F.col("Market").alias("market"),
                       F.col("District").alias("district"), F.col("State").alias("state"),
                       price.alias("price"), F.coalesce(day, _as_of(as_of)).alias("timestamp"),
                       day.isNotNull().alias("dated"), F.col("Modal_x0020_Price").alias("raw_price"))
    reason = (F.when(F.col("raw_price").isNull(), "price missing")
              .when(F.col("price").isNull(), "price not a number")
              .when(~S.is_finite("price"), "price not finite"))
    return rows.withColumn("reject_reason", reason)


UNDATED_KEY = ["item_name", "market", "district", "state", "price"]


def ingest_gov(feed: DataFrame, commodities: DataFrame, markets: DataFrame, accounts: DataFrame,
               entries: DataFrame, as_of: dt.datetime | None = None, undated_seen: DataFrame | None = None):
    """Government report -> (new entry rows, new commodities, new markets, rejects, item map, market map).

    Entry rows carry the catalogue key, the bot's user id and the feed defaults;
    duplicates within the feed and rows the bot already stored are dropped.
    With ``undated_seen`` (the keys of earlier rows without a usable date), rows
    without a usable date are compared on their other key columns only, so a
    re-run with a later ``as_of`` does not load them twice.
    """
    parsed = cut_lineage(parse_gov(feed, as_of))
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "item_name", "market", "district", "state", "raw_price", "timestamp", "reject_reason")
    ok = parsed.filter(F.col("reject_reason").isNull())
    bot = accounts.filter(F.col("role") == "bot").agg(F.min("id").alias("bot_id"))
    bot_id = bot.select("bot_id").scalar()
    bot_entries = entries.filter(F.col("user_id") == bot_id)
    if undated_seen is None:
        ok = ok.select(*ENTRY_KEY).dropDuplicates(ENTRY_KEY)
        fresh = _null_safe_anti(ok, stored_keys(bot_entries, commodities, markets, ok), ENTRY_KEY)
    else:
        dated = ok.filter(F.col("dated")).select(*ENTRY_KEY).dropDuplicates(ENTRY_KEY)
        dated = _null_safe_anti(dated, stored_keys(bot_entries, commodities, markets, dated), ENTRY_KEY)
        undated = ok.filter(~F.col("dated")).select(*ENTRY_KEY).dropDuplicates(UNDATED_KEY)
        undated = _null_safe_anti(undated, undated_seen.select(*UNDATED_KEY), UNDATED_KEY)
        fresh = dated.unionByName(undated)
    fresh = cut_lineage(fresh)
    out = fresh.select(*ENTRY_KEY, bot_id.alias("user_id"), F.lit("user").alias("role"),
                       F.lit("APPROVED").alias("status"), F.lit(100).alias("votes"),
                       F.lit(0).alias("distance_miles"))
    item_map, new_items = M.resolve_items(fresh.select("item_name"), commodities, unit="kg")
    market_map, new_markets = M.resolve_markets(fresh.select("market", "district", "state"), markets)
    return out, new_items, new_markets, rejects, item_map, market_map


def parse_wfp(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Typed market-monitor rows (tag rows removed) with a reject reason (null when usable)."""
    rows = feed.filter(~F.col("date").eqNullSafe("#date"))
    price = S.parse_number("price")
    ts = F.coalesce(S.parse_day("date", "yyyy-MM-dd"), _as_of(as_of))
    out = rows.select(S.canonical_item("commodity").alias("item_name"), F.lower("unit").alias("unit"),
                      F.col("market"), F.col("admin2").alias("district"), F.col("admin1").alias("state"),
                      price.alias("price"), ts.alias("timestamp"), F.col("price").alias("raw_price"))

    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "nan")

    reason = (F.when(F.col("raw_price").isNull(), "price missing")
              .when(F.col("price").isNull(), "price not a number")
              .when(~S.is_finite("price"), "price not finite")
              .when(missing("market"), "market missing")
              .when(missing("state"), "state missing")
              .when(missing("district"), "district missing"))
    return out.withColumn("reject_reason", reason)


def ingest_wfp(feed: DataFrame, commodities: DataFrame, markets: DataFrame, accounts: DataFrame,
               entries: DataFrame, as_of: dt.datetime | None = None):
    """Market-monitor export -> (entry rows, new commodities, new markets, new stewards, rejects, maps)."""
    parsed = cut_lineage(parse_wfp(feed, as_of))
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "item_name", "market", "district", "state", "raw_price", "timestamp", "reject_reason")
    ok = parsed.filter(F.col("reject_reason").isNull())
    units = ok.groupBy("item_name").agg(F.min("unit").alias("unit"))
    kept = ok.select(*ENTRY_KEY).dropDuplicates(ENTRY_KEY)
    fresh = cut_lineage(_null_safe_anti(kept, stored_keys(entries, commodities, markets, kept), ENTRY_KEY))
    out = fresh.select(*ENTRY_KEY, S.steward_email("district").alias("steward_email"),
                       F.lit("admin").alias("role"), F.lit("APPROVED").alias("status"), F.lit(100).alias("votes"))
    item_map, new_items = M.resolve_items(fresh.select("item_name"), commodities)
    new_items = new_items.drop("unit").join(units.withColumnRenamed("item_name", "name"), "name", "left").select(
        "id", "name", "unit")
    market_map, new_markets = M.resolve_markets(fresh.select("market", "district", "state"), markets)
    stewards = fresh.select("district").distinct().withColumn("email", S.steward_email("district"))
    missing_stewards = stewards.join(accounts.select("email"), "email", "left_anti").groupBy("email").agg(
        F.min("district").alias("district"))
    new_stewards = M.next_ids(missing_stewards, accounts, ["email"]).select(
        "id", "email", F.concat(F.col("district"), F.lit(" Admin")).alias("full_name"), F.lit("admin").alias("role"))
    return out, new_items, new_markets, new_stewards, rejects, item_map, market_map


def entry_rows(out: DataFrame, item_map: DataFrame, market_map: DataFrame, user_id: Column, role: Column,
               existing_entries: DataFrame, distance: Column | None = None) -> DataFrame:
    """price_entries rows for ingested keys, with catalogue ids and fresh entry ids."""
    rows = out.join(item_map, "item_name")
    rows = rows.join(market_map.withColumnRenamed("market", "_m").withColumnRenamed("district", "_d")
                     .withColumnRenamed("state", "_s"),
                     (rows.market == F.col("_m")) & rows.district.eqNullSafe(F.col("_d"))
                     & rows.state.eqNullSafe(F.col("_s")))
    rows = rows.select("item_id", "location_id", user_id.alias("user_id"), role.alias("role"), "price",
                       (distance if distance is not None else F.lit(0)).cast("int").alias("distance_miles"),
                       F.lit(100).alias("votes"), F.lit("APPROVED").alias("status"), "timestamp")
    rows = M.stable_row_ids(rows, existing_entries, ["item_id", "location_id", "timestamp", "price"])
    return rows.select("id", "item_id", "location_id", "user_id", "role", "price", "distance_miles", "votes",
                       "status", "timestamp")


def preprocess_wfp(feed: DataFrame) -> DataFrame:
    """Clean numbered series table of the market-monitor export.

    Tag rows dropped; ds parsed (yyyy-MM-dd), y parsed; rows without ds or a finite
    y dropped; per item text, rows with |z| >= 3 (sample deviation; z = 0 when it
    is null or 0) dropped; item_id = dense rank of the item text among kept rows.
    """
    rows = feed.filter(~F.col("date").eqNullSafe("#date")).select(
        F.col("commodity").alias("item_name"), F.col("admin2").alias("district"), F.col("admin1").alias("state"),
        S.parse_day("date", "yyyy-MM-dd").cast("date").alias("ds"),
        S.parse_number("price").alias("y"))
    rows = rows.filter(F.col("ds").isNotNull() & S.is_finite("y"))
    stats = rows.groupBy("item_name").agg(F.avg("y").alias("_m"), F.stddev_samp("y").alias("_s"))
    z = F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(0.0)).otherwise((F.col("y") - F.col("_m")) / F.col("_s"))
    kept = rows.join(stats, "item_name", "left").filter(F.abs(z) < 3).drop("_m", "_s")
    names = kept.select("item_name").distinct()
    ranked = names.withColumn(
        "item_id", F.dense_rank().over(Window.orderBy(F.col("item_name").cast("binary"))).cast("bigint"))
    return kept.join(ranked, "item_name").select("item_id", "item_name", "district", "state", "ds", "y")


def pair_sizes(feed: DataFrame) -> DataFrame:
    """Rows per (commodity text, district) of the market-monitor export, tag rows excluded."""
    rows = feed.filter(~F.col("date").eqNullSafe("#date")).select(
        F.col("commodity").alias("item_name"), F.col("admin2").alias("district"))
    return rows.filter(F.col("item_name").isNotNull() & F.col("district").isNotNull()).groupBy(
        "item_name", "district").agg(F.count(F.lit(1)).alias("rows"))


def _unit_hash(seed: int, salt: int, *cols) -> Column:
    """A uniform number in (0, 1] from a hash of the columns (independent of partitioning)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 1.0) / F.lit(float(2 ** 53))


def densify(series: DataFrame, seed: int = 42, depth: int = 30, vol: float = 0.02) -> DataFrame:
    """Replace each (item_name, district) group by ``depth`` synthetic daily prices around its median.

    ds = latest ds - d for d = 0..depth-1; y = round(N(median, vol·median), 2).  The
    normal draws come from a hash of (seed, group, d) via Box-Muller, so the same
    seed gives the same rows whatever the partitioning.
    """
    g = series.filter(F.col("district").isNotNull()).groupBy("item_name", "district").agg(
        F.min("item_id").alias("item_id"), F.min("state").alias("state"), F.max("ds").alias("last_ds"),
        F.median("y").alias("med"))
    rows = g.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("d"))
    u1 = _unit_hash(seed, 1, F.col("item_name"), F.col("district"), F.col("d"))
    u2 = _unit_hash(seed, 2, F.col("item_name"), F.col("district"), F.col("d"))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    y = S.round_exact(F.col("med") + F.lit(vol) * F.col("med") * z, 2)
    return rows.select("item_id", "item_name", "district", "state", F.date_sub("last_ds", F.col("d")).alias("ds"),
                       y.alias("y"))
