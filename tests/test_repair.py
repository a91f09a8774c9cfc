import datetime as dt
import math
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pricewise.functions import scalars as S
from pricewise.plans import repair as P
from pricewise.sources.store import TableStore
from pricewise.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def doubled(spark, sf0001):
    """Tables as after a second, careless load: items and markets again under new ids, entries again that name them."""
    folder = tempfile.mkdtemp(prefix="pricewise-doubled-")
    step = 1_000_000
    for name in ("commodities", "markets", "price_entries", "forecasts"):
        rows = spark.read.parquet(table_path(sf0001, name))
        again = rows.where("id % 3 = 0").withColumn("id", F.col("id") + step)
        if name == "commodities":
            again = again.withColumn("name", F.concat(F.lit("\t "), F.regexp_replace("name", r" \(General\)$", ""), F.lit("\n")))
        if name == "price_entries":
            again = again.withColumn("item_id", F.when(F.col("item_id") % 3 == 0, F.col("item_id") + step).otherwise(F.col("item_id")))
        if name == "forecasts":
            again = again.withColumn("item_id", F.col("item_id") + F.when(F.col("item_id") % 3 == 0, step).otherwise(0))
        rows.unionByName(again).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("which", ["sf001", "odd", "doubled"])
def test_merged_entries_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(P.merge_duplicates(spark, tables_dir), P.MERGED_ENTRIES_SQL, tables_dir)


def test_merging_twice_changes_nothing(spark, doubled, sf0001):
    def state():
        return {name: sorted(map(str, store.read(name).collect())) for name in ("commodities", "markets", "price_entries", "forecasts")}

    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=doubled)
    before = {r.id for r in store.read("price_entries").collect()}
    report = P.merge_duplicates(spark, doubled, store).collect()
    removed = {r.id: r.kept_id for r in store.read("merged_entries").collect()}
    kept = {r.id: r.copies for r in report}
    assert kept.keys() | removed.keys() == before and not kept.keys() & removed.keys() and set(removed.values()) <= kept.keys()
    assert all(kept[i] == 1 + list(removed.values()).count(i) for i in set(removed.values()))
    once = state()
    for name in ("commodities", "markets"):
        assert once[name] == sorted(map(str, spark.read.parquet(table_path(sf0001, name)).collect()))
    items = {r.id for r in store.read("commodities").collect()}
    assert {r.item_id for r in store.read("forecasts").collect()} <= items
    again = P.merge_duplicates(spark, doubled, store).collect()
    assert state() == once and all(r.copies == 1 for r in again) and store.read("merged_entries").count() == 0


def test_text_entries_are_typed_or_set_aside(spark):
    # made-up export rows: time text and what it means in UTC; None: the row cannot be read
    noon = dt.datetime(2024, 3, 1, 12, 0, 0, 250)
    times = [("2024-03-01T17:30:00.000250+05:30", noon), ("2024-03-01T09:00:00.000250-03:00", noon), ("2024-03-01 12:00:00.000250", noon),
             ("2024-03-01T12:00:00.000250Z", noon), ("2024-03-01T14:00:00.000250+02", noon), ("2024-02-30T12:00:00+00:00", None), ("unknown", None)]
    rows = [(str(i), "1", "2", None, " user ", "NaN", None, "-3", "", text) for i, (text, _) in enumerate(times)]
    rows += [("90", "1", "2", None, None, None, None, None, None, None), ("91", "1", "2", None, None, "dear", None, None, None, None)]
    export = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SCHEMAS["price_entries"].names))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"))
            read = P.load_entry_export(export, store)
            assert read.schema == SCHEMAS["price_entries"]
            read = {r.id: r for r in read.collect()}
            assert {i: r.timestamp for i, r in read.items()} == {i: t for i, (_, t) in enumerate(times) if t} | {90: None}
            assert read[0].role == " user " and read[0].price != read[0].price and read[0].votes == -3 and read[0].status == ""
            reasons = {r.id: r.reason for r in store.read("export_rejects").collect()}
            assert reasons == {"5": "unreadable timestamp", "6": "unreadable timestamp", "91": "unreadable price"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_search_text_with_a_backslash(spark):
    names = spark.createDataFrame([("a\\b",), ("ab",), ("aXb",)], "name string")
    assert [r.name for r in names.where(S.contains_ci("name", "A\\B")).collect()] == ["a\\b"]
    assert names.where(S.contains_ci("name", "a_b")).count() == 2


def replay_rounds(tables_dir):
    """Flag round by round over plain lists of prices."""
    left, out = {}, {}
    for i, item, price in duck(tables_dir).execute("SELECT id, item_id, price FROM price_entries WHERE status = 'APPROVED'").fetchall():
        if price is None or not math.isfinite(price):
            out[i] = 1
        else:
            left.setdefault(item, {})[i] = price
    for prices in left.values():
        turn, far = 0, True
        while far:
            turn += 1
            mean, std = statistics.fmean(prices.values()), statistics.pstdev(prices.values())
            far = [i for i, p in prices.items() if std > 0 and abs(p - mean) / std - 3 > 1e-9]
            for i in far:
                out[i] = turn
                del prices[i]
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_rechecked_history_equals_a_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=tables_dir)
    found = {r.id: r.round for r in P.recheck_history(spark, tables_dir, store).collect()}
    assert found == replay_rounds(tables_dir) and max(found.values()) > 1
    assert {r.id for r in store.read("price_entries").where("status = 'FLAGGED'").collect()} >= found.keys()
    assert P.recheck_history(spark, tables_dir, store).count() == 0
