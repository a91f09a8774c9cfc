"""Moderation, votes, sign-ups and catalogue upserts as set-based jobs.

Each job returns its report plus the rewritten table(s); writing them is the
caller's choice (see ``pricewise.plans.mutations``).  Upserts assign new ids
only to the *new distinct keys* (small), never by ranking the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import scalars as S


def once(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per delivery key (repeated deliveries are identical copies)."""
    return df.dropDuplicates([key])


def next_ids(new_keys: DataFrame, existing: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Give each new key row an id above the existing maximum, dense in ``order`` (keys are few)."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top")).select("_top").scalar()
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return new_keys.withColumn(id_col, (top + F.row_number().over(w)).cast("bigint"))


def stable_row_ids(df: DataFrame, existing: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Unique ids above the existing maximum for a possibly large set of new rows.

    Rows are sorted inside their partitions so that a recomputed partition gets
    the same ids; no global ordering or single-partition step is needed.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top")).select("_top").scalar()
    return df.sortWithinPartitions(*order).withColumn(id_col, top + 1 + F.monotonically_increasing_id())


# -- votes ---------------------------------------------------------------------
def vote_deltas(votes: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counted deltas per existing entry, entry ids named by votes that do not exist)."""
    v = once(votes, "vote_id").filter(F.col("upvote").isNotNull())
    per = v.groupBy("entry_id").agg(
        (F.count_if(F.col("upvote")) - F.count_if(~F.col("upvote"))).alias("delta"))
    ids = entries.select(F.col("id").alias("entry_id"), F.col("votes").alias("old_votes"))
    found = per.join(ids, "entry_id")
    missing = per.join(ids, "entry_id", "left_anti").select("entry_id")
    return found, missing


def apply_votes(votes: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Report (entry_id, old_votes, delta, new_votes), the updated entries and the missing ids."""
    found, missing = vote_deltas(votes, entries)
    report = found.select("entry_id", "old_votes", F.col("delta").cast("bigint").alias("delta"),
                          (F.coalesce(F.col("old_votes").cast("bigint"), F.lit(0)) + F.col("delta"))
                          .cast("bigint").alias("new_votes"))
    upd = report.select(F.col("entry_id").alias("id"), "new_votes")
    new_entries = entries.join(upd, "id", "left").withColumn(
        "votes", F.when(F.col("new_votes").isNotNull(), F.col("new_votes").cast("int")).otherwise(F.col("votes"))
    ).select(*entries.columns)
    return report, new_entries, missing


# -- moderation ------------------------------------------------------------------
def actions_of(actions: DataFrame, kind: str) -> DataFrame:
    """Moderation actions of one kind, each delivery once."""
    return once(actions, "action_id").filter(F.col("action") == kind)


def delete_entries(actions: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report (entry_id, found) per distinct deleted id, and the entries without the found ones."""
    named = actions_of(actions, "delete").select("entry_id").distinct()
    ids = entries.select(F.col("id").alias("entry_id"), F.lit(True).alias("found"))
    report = named.join(ids, "entry_id", "left").select("entry_id", F.coalesce("found", F.lit(False)).alias("found"))
    kept = entries.join(named.withColumnRenamed("entry_id", "id"), "id", "left_anti")
    return report, kept


def set_status(actions: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest status change per entry by (ts, action_id); report found/old/new and the updated entries."""
    latest = actions_of(actions, "set_status").groupBy("entry_id").agg(
        F.max_by("status", F.struct("ts", "action_id")).alias("_new"))
    cur = entries.select(F.col("id").alias("entry_id"), F.col("status").alias("old_status"), F.lit(True).alias("_f"))
    j = latest.join(cur, "entry_id", "left")
    found = F.coalesce("_f", F.lit(False))
    report = j.select("entry_id", found.alias("found"), "old_status",
                      F.when(found, F.col("_new")).alias("new_status"))
    upd = latest.select(F.col("entry_id").alias("id"), "_new", F.lit(True).alias("_hit"))
    new_entries = entries.join(upd, "id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("status"))).select(*entries.columns)
    return report, new_entries


def resolve_items(names: DataFrame, commodities: DataFrame, unit: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Map distinct catalogue names (column ``item_name``) to ids, creating missing ones.

    Returns (name -> item_id map, new commodity rows).
    """
    distinct = names.select("item_name").filter(F.col("item_name").isNotNull()).distinct()
    known = commodities.groupBy(F.col("name").alias("item_name")).agg(F.min("id").alias("item_id"))
    new = distinct.join(known, "item_name", "left_anti")
    new = next_ids(new, commodities, ["item_name"]).select(
        "id", F.col("item_name").alias("name"), F.lit(unit).cast("string").alias("unit"))
    mapping = known.unionByName(new.select(F.col("name").alias("item_name"), F.col("id").alias("item_id")))
    return mapping, new


def resolve_markets(keys: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map distinct (market, district, state) to market ids (null-safe equality), creating missing ones.

    Returns (key -> location_id map, new market rows).
    """
    k = keys.select("market", "district", "state").filter(F.col("market").isNotNull()).distinct()
    m = markets.select(F.col("id").alias("location_id"), F.col("name").alias("_n"), F.col("district").alias("_d"),
                       F.col("state").alias("_s"))
    cond = ((k.market == m._n) & k.district.eqNullSafe(m._d) & k.state.eqNullSafe(m._s))
    hit = k.join(m, cond).groupBy("market", "district", "state").agg(F.min("location_id").alias("location_id"))
    new = k.join(m, cond, "left_anti")
    new = next_ids(new, markets, ["market", "district", "state"])
    new_rows = new.select("id", F.col("market").alias("name"), "district", "state")
    mapping = hit.unionByName(new.select("market", "district", "state", F.col("id").alias("location_id")))
    return mapping, new_rows


def update_entries(actions: DataFrame, entries: DataFrame, commodities: DataFrame, markets: DataFrame):
    """Apply edits in (ts, action_id) order; the last non-null price, last non-blank item and last
    non-blank market name win, the market keeping the district and state of the entry's market.

    Returns (report, updated entries, new commodities, new markets, missing ids).
    """
    upd = actions_of(actions, "update")
    order = F.struct("ts", "action_id")
    has_item = ~S.is_blank("item_name")
    has_loc = ~S.is_blank("location_name")
    per = upd.groupBy("entry_id").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("_price"),
        F.max_by(S.canonical_item("item_name"), F.when(has_item, order)).alias("_item"),
        F.max_by(S.strip_ws("location_name"), F.when(has_loc, order)).alias("_loc"))
    cur = (entries.select(F.col("id").alias("entry_id"), "item_id", "location_id", "price")
           .join(commodities.select(F.col("id").alias("item_id"), F.col("name").alias("_cur_item")), "item_id", "left")
           .join(markets.select(F.col("id").alias("location_id"), F.col("name").alias("_cur_market"),
                                F.col("district"), F.col("state")), "location_id", "left"))
    j = per.join(cur, "entry_id")
    missing = per.join(cur.select("entry_id"), "entry_id", "left_anti").select("entry_id")
    j = j.select("entry_id", F.coalesce("_price", "price").alias("price"),
                 F.coalesce("_item", "_cur_item").alias("item_name"), "_item", "item_id",
                 F.coalesce("_loc", "_cur_market").alias("market"), "_loc", "location_id", "district", "state")
    item_map, new_items = resolve_items(j.filter(F.col("_item").isNotNull()).select("item_name"), commodities)
    market_map, new_markets = resolve_markets(j.filter(F.col("_loc").isNotNull()).select("market", "district", "state"),
                                              markets)
    j = j.join(item_map.withColumnRenamed("item_id", "_new_item_id"), "item_name", "left")
    mm = market_map.select(F.col("market").alias("_mm"), F.col("district").alias("_md"), F.col("state").alias("_ms"),
                           F.col("location_id").alias("_new_loc_id"))
    j = j.join(mm, (j.market == mm._mm) & j.district.eqNullSafe(mm._md) & j.state.eqNullSafe(mm._ms), "left") \
        .drop("_mm", "_md", "_ms")
    final = j.select(
        "entry_id", "price", "item_name", "market", "district", "state",
        F.when(F.col("_item").isNotNull(), F.col("_new_item_id")).otherwise(F.col("item_id")).alias("_item_id"),
        F.when(F.col("_loc").isNotNull(), F.col("_new_loc_id")).otherwise(F.col("location_id")).alias("_loc_id"))
    report = final.select("entry_id", "price", "item_name", "market", "district", "state")
    changes = final.select(F.col("entry_id").alias("id"), F.col("price").alias("_p"), "_item_id", "_loc_id",
                           F.lit(True).alias("_hit"))
    new_entries = entries.join(changes, "id", "left").select(
        *[F.when(F.col("_hit"), F.col(src)).otherwise(F.col(c)).alias(c) if src else F.col(c)
          for c, src in [(c, {"price": "_p", "item_id": "_item_id", "location_id": "_loc_id"}.get(c))
                         for c in entries.columns]])
    return report, new_entries, new_items, new_markets, missing


# -- accounts -------------------------------------------------------------------
def register_users(signups: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accept the first signup per email (by ts, signup_id) whose email is not yet taken.

    Returns (accepted report, new account rows, rejected signups with reason).
    """
    s = once(signups, "signup_id")
    first = s.groupBy("email").agg(F.min(F.struct("ts", "signup_id")).alias("_first"))
    taken = accounts.select("email").distinct()
    firsts = s.join(first, "email").filter(
        (F.col("ts") == F.col("_first.ts")) & (F.col("signup_id") == F.col("_first.signup_id"))).drop("_first")
    accepted = firsts.join(taken, "email", "left_anti")
    report = accepted.select("signup_id", "email", "full_name", F.coalesce("role", F.lit("user")).alias("role"))
    new_accounts = stable_row_ids(report, accounts, ["signup_id"]).select("id", "email", "full_name", "role")
    rejected = s.join(report.select("signup_id"), "signup_id", "left_anti").join(
        taken.withColumn("_taken", F.lit(True)), "email", "left").select(
        "signup_id", "email", F.when(F.col("_taken"), "email already registered")
        .otherwise("email repeated in batch").alias("reason"))
    return report, new_accounts, rejected


def district_stewards(markets: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One steward email per distinct district; whether the account exists; new steward accounts."""
    d = markets.select("district").filter(F.col("district").isNotNull()).distinct().withColumn(
        "email", S.steward_email("district"))
    acc = accounts.select("email", F.col("id").alias("user_id"))
    report = d.join(acc, "email", "left").select("district", "email", F.col("user_id").isNotNull().alias("exists"),
                                                 "user_id")
    missing = report.filter(~F.col("exists")).groupBy("email").agg(F.min("district").alias("district"))
    new_accounts = next_ids(missing, accounts, ["email"]).select(
        "id", "email", F.concat(F.col("district"), F.lit(" Admin")).alias("full_name"), F.lit("admin").alias("role"))
    return report, new_accounts
