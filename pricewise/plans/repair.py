"""Jobs that bring old data into shape: duplicates in the stored tables, and text exports of price entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators import merge, recheck
from pricewise.plans.mutations import source_tables
from pricewise.session import cut_lineage
from pricewise.sources.store import TableStore
from pricewise.sources.tables import SCHEMAS


def merge_duplicates(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The price entries that remain after merging, and how many rows each stands for.

    With a store, the merged tables are written, and every removed entry id goes to ``merged_entries`` with the id that
    replaces it.  Running the job again changes nothing.
    """
    t = source_tables(spark, tables_dir, store)
    merged = merge.merge_duplicates(t.commodities, t.markets, t.price_entries, t.forecasts)
    if store is None:
        return merged["copies"]
    report, removed = cut_lineage(merged["copies"]), cut_lineage(merged["removed"])
    written = {name: cut_lineage(merged[name]) for name in ("commodities", "markets", "forecasts", "price_entries")}
    store.replace("merged_entries", removed)
    for name, rows in written.items():
        store.replace(name, rows)
    return report


def recheck_history(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approved entries that the submission check would not have let pass; a store also marks them FLAGGED."""
    t = source_tables(spark, tables_dir, store)
    flagged = recheck.recheck_history(t.price_entries)
    if store is not None:
        flagged = cut_lineage(flagged)
        marked = t.price_entries.join(flagged.select("id", "round"), "id", "left").withColumn(
            "status", F.when(F.col("round").isNotNull(), "FLAGGED").otherwise(F.col("status")))
        store.replace("price_entries", marked.select(*t.price_entries.columns))
    return flagged


def typed_entries(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price entries from a table of texts with the columns of ``price_entries``, and the rows that cannot be read.

    Times with an offset are converted to UTC, those without one are UTC.  A text that its column's type cannot hold makes
    the row unreadable; the rejected rows keep their texts and get a ``reason``.
    """
    types = {field.name: field.dataType.simpleString() for field in SCHEMAS["price_entries"]}
    typed = {name: S.utc_time(name) if name == "timestamp" else F.col(name).try_cast(kind) for name, kind in types.items()}
    read = export.select(F.struct(*types).alias("text"), F.struct(*[value.alias(name) for name, value in typed.items()]).alias("typed"))
    lost = [F.when(F.col(f"text.{c}").isNotNull() & F.col(f"typed.{c}").isNull(), F.lit(f"unreadable {c}")) for c in types]
    read = read.withColumn("reason", F.coalesce(*lost))
    return read.where("reason IS NULL").select("typed.*"), read.where("reason IS NOT NULL").select("text.*", "reason")


def load_entry_export(export: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Typed price entries of a text export; a store also gets the rejected rows, as ``export_rejects``."""
    entries, rejected = typed_entries(export)
    if store is not None:
        store.replace("export_rejects", rejected)
    return entries


MERGED_ENTRIES_SQL = r"""
WITH names AS (SELECT id, regexp_replace(name, '^[\s\x1c-\x1f\x{85}\x{a0}]+|[\s\x1c-\x1f\x{85}\x{a0}]+$', '', 'g') AS name FROM commodities),
canonical AS (SELECT id, CASE WHEN lower(name) IN ('lentils', 'rice', 'wheat', 'sugar', 'milk', 'potatoes', 'onions', 'tomatoes', 'tea', 'salt',
                                                   'chickpeas')
                              THEN upper(name[1]) || lower(name[2:]) || ' (General)' ELSE name END AS name FROM names),
items AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept FROM canonical),
places AS (SELECT id, min(id) OVER (PARTITION BY name, district, state) AS kept FROM markets),
e AS (SELECT e.id, coalesce(i.kept, e.item_id) AS item_id, coalesce(p.kept, e.location_id) AS location_id, e.timestamp, e.price,
             CASE WHEN e.timestamp IS NULL OR e.price IS NULL OR isnan(e.price) THEN e.id END AS alone
      FROM price_entries e LEFT JOIN items i ON i.id = e.item_id LEFT JOIN places p ON p.id = e.location_id)
SELECT min(id) AS id, item_id, location_id, count(*) AS copies FROM e GROUP BY item_id, location_id, timestamp, price, alone
"""
