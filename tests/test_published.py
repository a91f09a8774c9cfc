import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pricewise.operators import numbering
from pricewise.operators import price_index as PI
from pricewise.plans import dashboard, history, models
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_directory_pages_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(dashboard.directory_pages(spark, tables_dir), dashboard.DIRECTORY_PAGES_SQL, tables_dir)


def test_published_pages_are_read_alone(spark, sf001, monkeypatch):
    monkeypatch.setattr(dashboard, "CHAPTER_PAGES", 7)
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf001)
    pages = {r.pos: r for r in dashboard.directory_pages(spark, sf001, store).collect()}
    assert sorted(pages) == list(range(1, len(pages) + 1))
    first = dashboard.directory(spark, sf001).collect()
    assert [pages[i].id for i in range(1, 21)] == [r.id for r in sorted(first, key=lambda r: r.pos)]
    deep = dashboard.published_page(store, 29)
    assert [r.pos for r in deep.collect()] == list(range(561, 581))
    assert [r.id for r in dashboard.entries_after(store, 139).collect()] == [pages[i].id for i in range(140, 160)]  # from two folders
    assert len(deep.inputFiles()) > 0 and "PartitionFilters: [isnotnull(chapter" in deep._jdf.queryExecution().toString()


def test_numbers_and_running_totals_of_skewed_rows(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 < 2, 0).otherwise(F.col("id") % 7).alias("key"), (F.col("id") * 7919 % 3001).alias("at"),
                                    (F.col("id") % 5).alias("x"))
    numbered = numbering.number_rows(rows, [F.col("key").desc(), "at"]).collect()
    assert [r.pos for r in sorted(numbered, key=lambda r: (-r.key, r["at"]))] == list(range(1, 3001))
    sums = {}
    for r in sorted(numbering.running_totals(rows, "key", "at", ["x"]).collect(), key=lambda r: (r.key, r["at"])):
        sums[r.key] = sums.get(r.key, 0) + r.x
        assert r.sum_x == sums[r.key]
    assert numbering.number_rows(rows.where("false"), ["at"]).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_index_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(history.price_index(spark, tables_dir), history.MONTHLY_PRICE_INDEX_SQL, tables_dir)


def test_price_index_ignores_the_choice_of_items(spark):
    # made-up medians: item 2 is dear and not always priced, item 3 never meets its own earlier price
    rows = [("s", 1, "2024-01-01", 10.0), ("s", 2, "2024-01-01", 900.0), ("s", 1, "2024-02-01", 20.0), ("s", 3, "2024-05-01", 5.0),
            ("s", 1, "2024-06-01", 1.0), ("s", 3, "2024-06-01", 10.0), ("t", 1, "2024-06-01", 4.0)]
    medians = spark.createDataFrame(rows, "state string, item_id int, month string, p double")
    got = [(r.state, r.month[5:7], r["items"], r.change, round(r.price_index, 6)) for r in PI.chained_index(medians).orderBy("state", "month").collect()]
    assert got == [("s", "01", 0, None, 100.0), ("s", "02", 1, 2.0, 200.0), ("s", "05", 0, None, 200.0), ("s", "06", 1, 2.0, 400.0),
                   ("t", "06", 0, None, 100.0)]


def test_touched_forecasts_equal_the_nightly_batch(spark, sf0001):
    def by_key(rows):
        return {(r.item_id, r.district, r.target_date): (r.predicted_price, r.yhat_lower, r.yhat_upper, r.trend) for r in rows}

    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    old = {r.id: r for r in Tables(spark, sf0001).forecasts.collect()}
    new = by_key(models.refresh_touched_forecasts(spark, sf0001, store=store).collect())
    assert by_key(models.refresh_touched_forecasts(spark, sf0001).collect()) == new
    keys = {k[:2] for k in new}
    assert keys and keys < {(r.item_id, r.district) for r in old.values()}
    batch = by_key(models.production_batch(store.read("price_entries"), store.read("markets")).collect())
    assert {k: v for k, v in batch.items() if k[:2] in keys} == new
    stored = {r.id: r for r in store.read("forecasts").collect()}
    fresh = {i: r for i, r in stored.items() if i not in old}
    assert by_key(fresh.values()) == new and min(fresh) > max(old)
    gone = {(r.item_id, r.district) for i, r in old.items() if i not in stored}
    assert all((r.item_id, r.district) in gone or stored[i] == r for i, r in old.items()) and keys <= gone
    assert store.read("price_entries").count() == Tables(spark, sf0001).price_entries.count() + Tables(spark, sf0001).submissions.select("submission_id").distinct().count()
