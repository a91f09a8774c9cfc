"""Tables of part files, several writers on one store, and values that must arrive as they were given."""

import json
import math
import os
import tempfile

from pricewise.operators import mutate
from pricewise.operators.directory import DirectoryParams
from pricewise.plans import dashboard, models, mutations
from pricewise.sources.store import TableStore
from pricewise.streaming import counters


def test_stream_reads_a_folder_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="pricewise-parts-")
    spark.read.parquet(os.path.join(sf0001, "price_entries.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "price_entries.parquet"))
    whole = {tuple(r) for r in counters.daily_activity_stream(spark, sf0001).collect()}
    assert whole and {tuple(r) for r in counters.daily_activity_stream(spark, folder).collect()} == whole


def test_writers_with_equal_segment_numbers_keep_their_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"))
    row = lambda n: spark.createDataFrame([(n,)], "n long")
    store.append("log", row(1), segment=1, writer="first")
    store.append("log", row(2), segment=1, writer="second")
    store.append("log", row(3))
    store.append("log", row(4), segment=1, writer="first")  # a replay stands for its first attempt
    assert sorted(r.n for r in store.read("log").collect()) == [2, 3, 4]
    assert sorted(r.n for r in store.read("log", before_segment=1, writer="first").collect()) == [2, 3]


def test_known_market_without_district_is_not_created_again(spark):
    markets = spark.createDataFrame([(1, "Old Market", None, "North"), (2, "Harbour", "East", None)],
                                    "id long, name string, district string, state string")
    keys = spark.createDataFrame([("Old Market", None, "North"), ("Harbour", "East", None), ("New", None, None)],
                                 "market string, district string, state string")
    mapping, new = mutate.resolve_markets(keys, markets)
    assert [(r.id, r.name) for r in new.collect()] == [(3, "New")]
    assert sorted((r.market, r.location_id) for r in mapping.collect()) == [("Harbour", 2), ("New", 3), ("Old Market", 1)]


def test_submitted_nan_prices_stay_nan(spark, sf001):
    prices = [r.price for r in mutations.submit_prices(spark, sf001).collect()]
    assert None not in prices and any(math.isnan(p) for p in prices)


def test_json_page_keeps_null_fields_and_total(spark, odd):
    first = json.loads(dashboard.directory_json(spark, odd).first()[0])
    late = json.loads(dashboard.directory_json(spark, odd, DirectoryParams(skip=10_000_000)).first()[0])
    assert late == {"total": first["total"], "items": []} and first["total"] > 0
    assert len({tuple(sorted(item)) for item in first["items"]}) == 1


def test_generated_forecasts_get_new_ids_and_positive_prices(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    models.forecast_lazy(spark, sf0001, store=store)
    stored = store.read("forecasts")
    assert stored.count() == stored.select("id").distinct().count()
    assert models.seasonal_forecast(spark, sf0001).where("predicted_price < 0.1").isEmpty()
