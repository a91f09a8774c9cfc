"""The moderation log as a whole: status changes, edits and deletions applied in the order they were made.

An entry's final state follows from its last change of each kind before its first deletion, so grouped aggregates give the
same result as applying the actions one by one, also for an entry with very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators import places as PL
from pricewise.operators.mutate import actions_of, once, resolve_items

KINDS = ["set_status", "update", "delete"]


def current_places(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """``entry_id`` with the market, district and state of each entry whose market exists."""
    return entries.select(F.col("id").alias("entry_id"), "location_id").join(
        markets.select(F.col("id").alias("location_id"), F.col("name").alias("market"), "district", "state"), "location_id").drop("location_id")


def market_moves(actions: DataFrame, entries: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every edit that names a market, with the market it moves its entry to and whether it created that market.

    An entry keeps the district and state of its market, so they are those it had before all moves.  Returns the moves and
    the created markets.
    """
    named = actions_of(actions, "update").where(~S.is_blank("location_name")).select(
        "action_id", "entry_id", S.strip_ws("location_name").alias("market"), F.struct("ts", "action_id").alias("used"))
    moves = named.join(current_places(entries, markets).drop("market"), "entry_id")
    matched, created = PL.match_exact(moves, markets)
    matched = matched.select(*[F.col(c).alias(f"to_{c}") for c in PL.PLACE], "location_id", "created_by")
    same = F.lit(True)
    for c in PL.PLACE:
        same = same & F.col(c).eqNullSafe(F.col(f"to_{c}"))
    return moves.join(matched, same).select(
        "action_id", "entry_id", "location_id", *PL.PLACE,
        F.coalesce(F.col("created_by") == F.col("used"), F.lit(False)).alias("created")), PL.as_markets(created)


def moderate(actions: DataFrame, entries: DataFrame, commodities: DataFrame, markets: DataFrame):
    """Apply all actions; returns (report, changed entries, deleted ids, missed actions, new items, new markets).

    An action is missed when its entry never existed or was deleted before.  The report has one row for each entry named,
    with its final values unless it is gone.  Items and markets are created for final values only.
    """
    log = once(actions, "action_id").where(F.col("action").isin(KINDS)).withColumn("at", F.struct("ts", "action_id"))
    ends = log.where("action = 'delete'").groupBy("entry_id").agg(F.min("at").alias("deleted_at"))
    known = entries.select(F.col("id").alias("entry_id"), F.lit(True).alias("known"))
    log = log.join(ends, "entry_id", "left")
    in_time = F.col("deleted_at").isNull() | (F.col("at") <= F.col("deleted_at"))

    def last(value, condition):
        return F.max_by(value, F.when(condition, F.col("at")))

    edit = F.col("action") == "update"
    per = log.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(in_time).alias("in_time"), F.max("deleted_at").isNotNull().alias("ended"),
        (F.count_if(F.col("action") == "set_status") > 0).alias("restated"),
        last(F.col("status"), F.col("action") == "set_status").alias("new_status"),
        last(F.col("price"), edit & F.col("price").isNotNull()).alias("new_price"),
        last(S.canonical_item("item_name"), edit & ~S.is_blank("item_name")).alias("new_item"),
        last(S.strip_ws("location_name"), edit & ~S.is_blank("location_name")).alias("new_market")).join(known, "entry_id", "left")
    found = F.coalesce("known", F.lit(False))
    per = per.select("*", found.alias("found"), (found & F.col("ended")).alias("deleted"),
                     F.when(found, F.col("in_time")).otherwise(F.lit(0)).alias("applied"))

    names = commodities.select(F.col("id").alias("item_id"), F.col("name").alias("old_item"))
    places = markets.select(F.col("id").alias("location_id"), F.col("name").alias("old_market"), "district", "state")
    kept = (per.where("found AND NOT ended").drop("known")
            .join(entries.withColumnRenamed("id", "entry_id"), "entry_id").join(names, "item_id", "left").join(places, "location_id", "left")
            .withColumns({"status": F.when(F.col("restated"), F.col("new_status")).otherwise(F.col("status")),
                          "price": F.coalesce("new_price", "price"), "item_name": F.coalesce("new_item", "old_item"),
                          "market": F.coalesce("new_market", "old_market")}))
    items, new_items = resolve_items(kept.where("new_item IS NOT NULL").select("item_name"), commodities)
    moved = kept.where("new_market IS NOT NULL").select(*PL.PLACE, F.lit(0).alias("used"))
    matched, created = PL.match_exact(moved, markets)
    matched = matched.select(*[F.col(c).alias(f"to_{c}") for c in PL.PLACE], F.col("location_id").alias("to_id"))
    same = F.col("new_market").eqNullSafe(F.col("to_market"))
    for c in ("district", "state"):
        same = same & F.col(c).eqNullSafe(F.col(f"to_{c}"))
    changed = (kept.join(items.withColumnRenamed("item_id", "new_item_id"), "item_name", "left").join(matched, same, "left")
               .withColumns({"item_id": F.when(F.col("new_item").isNotNull(), F.col("new_item_id")).otherwise(F.col("item_id")),
                             "location_id": F.when(F.col("new_market").isNotNull(), F.col("to_id")).otherwise(F.col("location_id"))}))
    values = ["status", "price", "item_name", "market", "district", "state"]
    report = per.join(kept.select("entry_id", *values), "entry_id", "left").select(
        "entry_id", "found", "deleted", "applied", (F.col("actions") - F.col("applied")).alias("missed"), *values)
    missed = log.join(known, "entry_id", "left").where(F.col("known").isNull() | ~in_time).select(
        "action_id", "entry_id", "action", "ts",
        F.when(F.col("known").isNull(), "entry not found").otherwise("entry deleted before").alias("reason"))
    new_rows = changed.select(*[F.col("entry_id").alias("id") if c == "id" else F.col(c) for c in entries.columns])
    return report, new_rows, per.where("deleted").select(F.col("entry_id").alias("id")), missed, new_items, PL.as_markets(created)


def learned_thresholds(actions: DataFrame, entries: DataFrame, prior: DataFrame, usual: float = 3.0) -> DataFrame:
    """Per item, the z-score above which a price is best flagged, by what moderators decided about its prices.

    An entry is good if its latest status change made it APPROVED, bad if that made it FLAGGED or REJECTED or if it was
    deleted.  Of ``usual`` and all z-scores that occur, the threshold with the fewest errors wins, then the nearest to
    ``usual``, then the larger.  ``prior`` has the statistics of ``prior_stats``.
    """
    from pricewise.operators.numbering import running_totals

    rulings = once(actions, "action_id").where(F.col("action").isin("set_status", "delete")).groupBy("entry_id").agg(
        F.max_by(F.struct("action", "status"), F.struct("ts", "action_id")).alias("last"))
    bad = (F.when(F.col("last.action") == "delete", True).when(F.col("last.status") == "APPROVED", False)
           .when(F.col("last.status").isin("FLAGGED", "REJECTED"), True))
    judged = rulings.select(F.col("entry_id").alias("id"), bad.alias("bad")).where("bad IS NOT NULL")
    prices = entries.where(S.is_finite("price")).select("id", "price")
    scored = judged.join(prices, "id").join(prior.where("prior_n >= 2 AND prior_std > 0"), "id").select(
        "item_id", "bad", (F.abs(F.col("price") - F.col("prior_mean")) / F.col("prior_std")).alias("z"))
    counts = scored.groupBy("item_id", "z").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    totals = scored.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviewed"), F.count_if("bad").alias("all_bad"),
        F.count_if(F.col("bad") == (F.col("z") <= usual)).alias("errors_at_usual"))
    nearest = F.struct("errors", F.abs(F.col("z") - usual).alias("off"), (-F.col("z")).alias("less"))
    errors = F.col("sum_bad") + F.col("reviewed") - F.col("all_bad") - F.col("sum_good")
    best = running_totals(counts, "item_id", "z", ["bad", "good"]).join(totals, "item_id").withColumn("errors", errors).groupBy(
        "item_id").agg(F.min(nearest).alias("best"))
    at_usual = F.struct(F.col("errors_at_usual").alias("errors"), F.lit(0.0).alias("off"), F.lit(-usual).alias("less"))
    return totals.join(best, "item_id").withColumn("best", F.least("best", at_usual)).select(
        "item_id", "reviewed", F.col("all_bad").alias("bad"), (-F.col("best.less")).alias("threshold"), F.col("best.errors").alias("errors"),
        F.col("errors_at_usual").alias("errors_at_3"))
