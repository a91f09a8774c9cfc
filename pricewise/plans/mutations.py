"""Write-side jobs: votes, moderation, sign-ups, stewards and price submissions.

Every job computes its report from the tables folder.  When a ``TableStore`` is
given, the job also writes its changes: rewritten tables become a new
generation (readers switch atomically), new rows are appended as a segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import mutate as M
from pricewise.operators import places as PL
from pricewise.operators import submissions as SUB
from pricewise.session import cut_lineage
from pricewise.sources.store import TableStore
from pricewise.sources.tables import SCHEMAS, Tables


def source_tables(spark: SparkSession, tables_dir: str, store: TableStore | None):
    """Read tables from the store when one is given (its latest state), else from the folder."""
    if store is not None:
        class _StoreTables:
            def __getattr__(self, name):
                return store.read(name)
        return _StoreTables()
    return Tables(spark, tables_dir)


def apply_votes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Vote totals after a batch of up/down votes; unknown entries are reported, not applied."""
    t = source_tables(spark, tables_dir, store)
    report, new_entries, missing = M.apply_votes(t.vote_events, t.price_entries)
    if store is not None:
        store.replace("price_entries", new_entries)
        store.replace("vote_rejects", missing.withColumn("reason", F.lit("entry not found")))
    return report


def delete_entries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Entries named by delete actions, with whether they existed; a store also removes them."""
    t = source_tables(spark, tables_dir, store)
    report, kept = M.delete_entries(t.admin_actions, t.price_entries)
    if store is not None:
        store.replace("delete_report", report)
        store.replace("price_entries", kept)
        report = store.read("delete_report")
    return report


def set_status(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest status change per entry; a store also writes the new statuses."""
    t = source_tables(spark, tables_dir, store)
    report, new_entries = M.set_status(t.admin_actions, t.price_entries)
    if store is not None:
        store.replace("status_report", report)
        store.replace("price_entries", new_entries)
        report = store.read("status_report")
    return report


def update_entries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Final state of edited entries; a store also writes them and any new commodities and markets."""
    t = source_tables(spark, tables_dir, store)
    report, new_entries, new_items, new_markets, missing = M.update_entries(
        t.admin_actions, t.price_entries, t.commodities, t.markets)
    if store is not None:
        store.replace("update_report", report)
        store.append("commodities", new_items)
        store.append("markets", new_markets)
        store.replace("update_rejects", missing.withColumn("reason", F.lit("entry not found")))
        store.replace("price_entries", new_entries)
        report = store.read("update_report")
    return report


def register_users(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Accepted sign-ups; a store also appends them to accounts and writes the rejects."""
    t = source_tables(spark, tables_dir, store)
    report, new_accounts, rejected = M.register_users(t.signups, t.accounts)
    if store is not None:
        store.replace("signup_report", report)
        store.append("accounts", new_accounts)
        store.replace("signup_rejects", rejected)
        report = store.read("signup_report")
    return report


def district_stewards(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Steward email per district and whether the account exists; a store creates missing ones."""
    t = source_tables(spark, tables_dir, store)
    report, new_accounts = M.district_stewards(t.markets, t.accounts)
    if store is not None:
        store.replace("steward_report", report)
        store.append("accounts", new_accounts)
        report = store.read("steward_report")
    return report


def judged_submissions(t) -> DataFrame:
    """Every distinct submission with its account, verdict and the history that it was judged by."""
    subs = SUB.prepare_submissions(t.submissions)
    judged = SUB.judge_submissions(subs, SUB.stored_item_moments(t.price_entries, t.commodities))
    accounts = t.accounts.groupBy("email").agg(F.min(F.struct("id", "role")).alias("account"))
    return judged.join(accounts, "email", "left").withColumns(
        {"user_id": F.col("account.id"), "role": F.coalesce("account.role", F.lit("user"))}).drop("account")


def new_entries(judged: DataFrame, t) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The price entries of judged submissions, with the names of their items and markets, and new items and markets."""
    items, new_items = M.resolve_items(judged.select("item_name"), t.commodities)
    used = F.struct("ts", "submission_id")
    places = judged.select(F.col("location_name").alias("market"), "district", "state", used.alias("used"))
    matched, created = PL.match_submitted(places, t.markets)
    matched = matched.select("at", *[F.col(c).alias(f"given_{c}") for c in PL.PLACE])
    same = ((F.col("location_name") == F.col("given_market")) & F.col("district").eqNullSafe(F.col("given_district"))
            & F.col("state").eqNullSafe(F.col("given_state")))
    rows = judged.join(items, "item_name").join(matched, same).select(
        "submission_id", "item_id", "at.location_id", "item_name", "at.market", "at.district", "at.state", "user_id", "role", "price",
        F.coalesce(F.round("distance_miles").try_cast("int"), F.lit(0)).alias("distance_miles"), F.lit(0).alias("votes"), "status",
        F.col("ts").alias("timestamp"))
    rows = M.stable_row_ids(rows, t.price_entries, ["submission_id"])
    return rows.select("submission_id", "id", *[c for c in rows.columns if c not in ("submission_id", "id")]), new_items, PL.as_markets(created)


def submit_prices(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Judge, store and apply a batch of price submissions.

    Report: one row per distinct submission with the verdict and the history
    moments used.  With a store, it also does what ``submit_prices_entries`` does there.
    """
    judged = judged_submissions(source_tables(spark, tables_dir, store))
    report = ["submission_id", "item_name", "user_id", "role", "price", "status", "prior_n", "prior_mean", "prior_std"]
    if store is None:
        return judged.select(*report)
    judged = cut_lineage(judged)
    store_submissions(judged, source_tables(spark, tables_dir, store), store)
    return judged.select(*report)


def submit_prices_entries(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The price entries that a batch of submissions appends, with the names of their items and markets.

    A null or empty district or state matches any market of the submitted name.  With a store, the entries and new
    commodities (unit null) and markets are appended, and stored forecasts of every approved (item, submitted district) are
    removed.
    """
    t = source_tables(spark, tables_dir, store)
    judged = cut_lineage(judged_submissions(t))
    return new_entries(judged, t)[0] if store is None else store_submissions(judged, t, store)


def approved_keys(judged: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, district) of approved submissions; ``items`` has all commodities."""
    return (judged.where("status = 'APPROVED' AND district IS NOT NULL")
            .join(items.groupBy(F.col("name").alias("item_name")).agg(F.min("id").alias("item_id")), "item_name")
            .select("item_id", "district").distinct())


def store_submissions(judged: DataFrame, t, store: TableStore) -> DataFrame:
    """Write what a judged batch changes; returns its entries."""
    entries, new_items, new_markets = new_entries(judged, t)
    entries, new_items, new_markets = cut_lineage(entries), cut_lineage(new_items), cut_lineage(new_markets)
    stale = approved_keys(judged, t.commodities.unionByName(new_items))
    store.replace("forecasts", t.forecasts.join(stale, ["item_id", "district"], "left_anti"))
    store.append("commodities", new_items)
    store.append("markets", new_markets)
    store.append("price_entries", entries.select(*SCHEMAS["price_entries"].names))
    return entries


VOTE_TOTALS_SQL = """
WITH v AS (SELECT DISTINCT vote_id, entry_id, upvote FROM vote_events WHERE upvote IS NOT NULL),
d AS (SELECT entry_id, count(*) FILTER (WHERE upvote) - count(*) FILTER (WHERE NOT upvote) AS delta
      FROM v GROUP BY entry_id)
SELECT d.entry_id, e.votes AS old_votes, d.delta, coalesce(e.votes, 0) + d.delta AS new_votes
FROM d JOIN price_entries e ON e.id = d.entry_id
"""

DELETED_IDS_SQL = """
WITH d AS (SELECT DISTINCT entry_id FROM admin_actions WHERE action = 'delete')
SELECT d.entry_id, e.id IS NOT NULL AS found FROM d LEFT JOIN price_entries e ON e.id = d.entry_id
"""

LATEST_STATUS_SQL = """
WITH a AS (SELECT DISTINCT action_id, entry_id, status, ts FROM admin_actions WHERE action = 'set_status'),
l AS (SELECT entry_id, arg_max(status, (ts, action_id)) AS s FROM a GROUP BY entry_id)
SELECT l.entry_id, e.id IS NOT NULL AS found, e.status AS old_status, CASE WHEN e.id IS NOT NULL THEN l.s END AS new_status
FROM l LEFT JOIN price_entries e ON e.id = l.entry_id
"""

ACCEPTED_SIGNUPS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY ts, signup_id) AS k FROM signups)
SELECT signup_id, email, full_name, coalesce(role, 'user') AS role FROM f
WHERE k = 1 AND email NOT IN (SELECT email FROM accounts)
"""

DISTRICT_STEWARDS_SQL = """
WITH d AS (SELECT DISTINCT district FROM markets WHERE district IS NOT NULL),
s AS (SELECT district, 'admin_' || lower(regexp_replace(district, '[^\\p{L}\\p{N}]', '', 'g')) || '@example.org' AS email
      FROM d)
SELECT s.district, s.email, a.id IS NOT NULL AS exists, a.id AS user_id FROM s LEFT JOIN accounts a ON a.email = s.email
"""
