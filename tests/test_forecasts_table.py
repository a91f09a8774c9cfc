import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pricewise.operators import forecasts_table as FT
from pricewise.plans import evaluation
from pricewise.plans import forecasts as P
from pricewise.sources.store import TableStore


@pytest.mark.parametrize("job,sql", [(P.forecast_response, P.FORECAST_RESPONSE_SQL),
                                     (P.forecast_refresh_due, P.REFRESH_DUE_SQL)],
                         ids=["forecast_response", "forecast_refresh_due"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_table_jobs_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_replace_forecasts_swaps_whole_table(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    run_ts = dt.datetime(2026, 1, 2, 3, 0)
    out = P.replace_forecasts(spark, sf0001, run_ts, store)
    expected = evaluation.linear_forecast_calendar(spark, sf0001)
    assert out.count() == expected.count()
    assert out.filter(F.col("created_at") != F.lit(run_ts)).count() == 0
    assert out.filter(F.col("location_id").isNotNull()).count() == 0
    assert out.select("id").distinct().count() == out.count()
    got = {(r.item_id, r.district, r.target_date) for r in out.collect()}
    want = {(r.item_id, r.district, r.target_date) for r in expected.collect()}
    assert got == want


def test_empty_run_keeps_old_table(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    old = sorted(store.read("forecasts").collect())
    empty = spark.createDataFrame([], "item_id long, district string, target_date timestamp_ntz, "
                                      "predicted_price double, yhat_lower double, yhat_upper double, trend string")
    assert not P.publish_forecasts(store, FT.as_forecast_rows(empty, dt.datetime(2026, 1, 1)))
    assert sorted(store.read("forecasts").collect()) == old


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_chart_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(P.price_chart(spark, tables_dir), P.PRICE_CHART_SQL, tables_dir)


def test_price_chart_of_one_series(spark, sf0001):
    whole = [tuple(r) for r in P.price_chart(spark, sf0001).collect()]
    item, district = next(r[:2] for r in whole if r[4] is not None)
    assert sorted(map(str, P.price_chart(spark, sf0001, item, district).collect())) == sorted(
        str(r) for r in P.price_chart(spark, sf0001).where((F.col("item_id") == item) & (F.col("district") == district)).collect())
    assert P.price_chart(spark, sf0001, 0).count() == P.price_chart(spark, sf0001, None, "").count() == 0
