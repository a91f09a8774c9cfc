"""Jobs over the moderation log as a whole, and what it teaches about the submission check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import history as H
from pricewise.operators import moderation as MOD
from pricewise.plans.mutations import source_tables
from pricewise.session import cut_lineage
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables


def apply_moderation(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Final state of every entry that moderators named, after all their actions in order.

    With a store, the entries, new commodities (unit null) and markets are written, and the actions that came too late or
    named no entry are written to ``moderation_rejects`` with the reason.
    """
    t = source_tables(spark, tables_dir, store)
    report, changed, deleted, missed, new_items, new_markets = MOD.moderate(t.admin_actions, t.price_entries, t.commodities, t.markets)
    if store is None:
        return report
    report, changed, new_items, new_markets = map(cut_lineage, (report, changed, new_items, new_markets))
    touched = changed.select("id").unionByName(deleted)
    entries = t.price_entries.join(touched, "id", "left_anti").select(*changed.columns).unionByName(changed)
    store.replace("moderation_rejects", missed)
    store.append("commodities", new_items)
    store.append("markets", new_markets)
    store.replace("price_entries", entries)
    return report


def update_entries_markets(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The market to which each moderator's edit moves a price entry; a store also gets the markets that are missing."""
    t = source_tables(spark, tables_dir, store)
    moves, created = MOD.market_moves(t.admin_actions, t.price_entries, t.markets)
    if store is not None:
        moves = cut_lineage(moves)
        store.append("markets", created)
    return moves


def calibrate_flagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commodity, the z-score threshold that agrees best with what moderators decided, and its errors."""
    t = Tables(spark, tables_dir)
    return MOD.learned_thresholds(t.admin_actions, t.price_entries, H.prior_stats(t.price_entries))


LEARNED_THRESHOLDS_SQL = """
WITH last AS (SELECT entry_id, arg_max({'a': action, 's': status}, (ts, action_id)) AS l
              FROM (SELECT DISTINCT action_id, entry_id, action, status, ts FROM admin_actions WHERE action IN ('set_status', 'delete'))
              GROUP BY entry_id),
ruled AS (SELECT entry_id, CASE WHEN l.a = 'delete' OR l.s IN ('FLAGGED', 'REJECTED') THEN 1 WHEN l.s = 'APPROVED' THEN 0 END AS bad
          FROM last),
hist AS (SELECT id, item_id, price, timestamp, status = 'APPROVED' AND price IS NOT NULL AND isfinite(price) AS ok
         FROM price_entries WHERE timestamp IS NOT NULL),
prior AS (SELECT e.id, e.item_id, e.price, r.bad, count(h.id) AS n, avg(h.price) AS m, stddev_pop(h.price) AS s,
                 min(h.price) = max(h.price) AS same
          FROM ruled r JOIN hist e ON e.id = r.entry_id
          JOIN hist h ON h.item_id = e.item_id AND h.ok AND (h.timestamp, h.id) < (e.timestamp, e.id)
          WHERE r.bad IS NOT NULL AND e.price IS NOT NULL AND isfinite(e.price) GROUP BY ALL),
z AS (SELECT item_id, bad, abs(price - m) / s AS z FROM prior WHERE n >= 2 AND NOT same),
cuts AS (SELECT DISTINCT item_id, z AS t FROM z UNION SELECT DISTINCT item_id, 3.0 FROM z),
e AS (SELECT c.item_id, c.t, count(*) AS reviewed, sum(z.bad)::BIGINT AS bad,
             count(*) FILTER (WHERE (z.z > c.t) <> (z.bad = 1)) AS errors, count(*) FILTER (WHERE (z.z > 3) <> (z.bad = 1)) AS errors_at_3
      FROM cuts c JOIN z USING (item_id) GROUP BY c.item_id, c.t)
SELECT item_id, reviewed, bad, t AS threshold, errors, errors_at_3 FROM e
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY errors, abs(t - 3), t DESC) = 1
"""
