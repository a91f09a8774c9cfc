"""Worked vectors for the column rules, cleaning rules, linear forecasts and metrics.

All rows here are small made-up inputs built by the test.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricewise.functions import scalars as S
from pricewise.operators import dashboard as D
from pricewise.operators import directory as DIR
from pricewise.operators import forecast_linear as L
from pricewise.operators import history as H


def col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_canonical_item(spark):
    got = col(spark, [" rice ", "RICE", "Basmati Rice", "\tTea\n", " salt　", "Lentils (red)"], "string",
              S.canonical_item)
    assert got == ["Rice (General)", "Rice (General)", "Basmati Rice", "Tea (General)", "Salt (General)",
                   "Lentils (red)"]


def test_price_range_truncates_toward_zero(spark):
    got = col(spark, [105.5, 0.9, 20.0, -10.0, None, float("nan")], "double", S.price_range)
    assert got == ["100 - 110", "0 - 0", "19 - 21", "-9 - -10", None, None]


def test_parse_number(spark):
    got = col(spark, ["42.5", " 420 ", "1,250", "abc", "", "-250", "NaN", "1e3", None], "string", S.parse_number)
    assert got[:2] == [42.5, 420.0] and got[2:5] == [None, None, None] and got[5] == -250.0
    assert math.isnan(got[6]) and got[7] == 1000.0 and got[8] is None


def test_slug_and_trend(spark):
    assert col(spark, ["24 Parganas (N)", "Rabi/Sovel"], "string", S.slug) == ["24parganasn", "rabisovel"]
    assert col(spark, [0.01, 0.0101, -0.02, 0.0], "double", S.trend_label) == ["STABLE", "UP", "DOWN", "STABLE"]


def test_round_exact_matches_python_round(spark):
    values = [554.935, 2.675, 0.125, 0.375, 1.005, -2.675, 12345.6789, 1e-9, 99.995]
    got = col(spark, values, "double", lambda c: S.round_exact(c, 2))
    assert got == [round(v, 2) for v in values]
    got4 = col(spark, values, "double", lambda c: S.round_exact(c, 4))
    assert got4 == [round(v, 4) for v in values]


def test_share_rounding_half_even(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(2,)] * 5 + [(3,)] * 192, "item_id long")
    items = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    got = {r.name: r.value for r in D.item_share(df, items).collect()}
    # 3/200 = 1.5 -> 2, 5/200 = 2.5 -> 2, 192/200 = 96
    assert got == {"c": 96, "b": 2, "a": 2}


def test_padding_skips_one_date(spark):
    rows = [(i, dt.datetime(2024, 3, d, 10), "APPROVED") for i, d in enumerate([8, 9, 10])]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, status string")
    got = [r.day for r in D.daily_activity_padded(df).orderBy("pos").collect()]
    assert got == ["Mar 03", "Mar 04", "Mar 05", "Mar 06", "Mar 08", "Mar 09", "Mar 10"]
    cal = [r.day for r in D.daily_activity_calendar(df).orderBy("pos").collect()]
    assert cal == ["Mar 04", "Mar 05", "Mar 06", "Mar 07", "Mar 08", "Mar 09", "Mar 10"]


def test_directory_order_nulls_first_and_blank_search(spark):
    entries = spark.createDataFrame(
        [(1, 1, 1, 10.0, None, "APPROVED", dt.datetime(2024, 1, 1)),
         (2, 1, 1, 10.0, 5, "APPROVED", dt.datetime(2024, 1, 2)),
         (3, 1, 1, 10.0, 5, "APPROVED", dt.datetime(2024, 1, 3))],
        "id long, item_id long, location_id long, price double, votes int, status string, timestamp timestamp_ntz")
    items = spark.createDataFrame([(1, "axb", "kg")], "id long, name string, unit string")
    markets = spark.createDataFrame([(1, "Main", None, "S")], "id long, name string, district string, state string")
    out = DIR.directory(entries, items, markets, DIR.DirectoryParams(item="  "))
    assert [r.id for r in out.orderBy("pos").collect()] == [1, 3, 2]
    assert {r.locality for r in out.collect()} == {"None Main"}
    wild = DIR.directory(entries, items, markets, DIR.DirectoryParams(item="a_b"))
    assert wild.count() == 3


def test_mad_and_spike_rules(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 10)]
    a = [(1, "D", days[i], v) for i, v in enumerate([100, 102, 98, 101, 99, 103, 97, 500])]
    b = [(2, "D", days[i], float(v)) for i, v in enumerate([50, 50, 50, 50, 50, 600, 4, 5, 500])]
    df = spark.createDataFrame([(k, d, ds, float(v)) for k, d, ds, v in a + b],
                               "item_id long, district string, ds date, y double")
    kept = H.mad_filter(df).collect()
    ys1 = sorted(r.y for r in kept if r.item_id == 1)
    ys2 = sorted(r.y for r in kept if r.item_id == 2)
    assert 500.0 not in ys1 and len(ys1) == 7
    assert ys2 == [5.0, 50.0, 50.0, 50.0, 50.0, 50.0, 500.0]


def test_calendar_linear_forecast_vectors(spark):
    rows = [(1, "D", dt.date(2024, 1, d), y) for d, y in [(1, 10.0), (3, 12.0), (6, 15.0), (11, 20.0)]]
    rows += [(2, "D", dt.date(2024, 1, 1), 1.5), (2, "D", dt.date(2024, 1, 2), 1.0)]
    df = spark.createDataFrame(rows, "item_id long, district string, ds date, y double")
    out = {(r.item_id, r.target_date.day): r for r in L.linear_forecast_calendar(df).collect()}
    r1, r7 = out[(1, 12)], out[(1, 18)]
    assert (r1.predicted_price, r1.yhat_lower, r1.yhat_upper, r1.trend) == (21.0, 18.9, 23.1, "UP")
    assert (r7.predicted_price, r7.yhat_lower, r7.yhat_upper) == (27.0, 24.3, 29.7)
    d1, d2 = out[(2, 3)], out[(2, 4)]
    assert (d1.predicted_price, d1.yhat_lower, d1.yhat_upper, d1.trend) == (0.5, 0.45, 0.55, "DOWN")
    assert (d2.predicted_price, d2.yhat_lower, d2.yhat_upper) == (0.1, 0.1, 0.11)


def test_rowcount_linear_forecast_vector(spark):
    rows = [(i, 1, "D", dt.datetime(2024, 1, d), y) for i, (d, y) in
            enumerate([(1, 10.0), (3, 12.0), (6, 15.0), (11, 20.0)])]
    df = spark.createDataFrame(rows, "id long, item_id long, district string, timestamp timestamp_ntz, price double")
    out = sorted(L.linear_forecast_rowcount(df).collect(), key=lambda r: r.target_date)
    assert (out[0].predicted_price, out[0].yhat_lower, out[0].yhat_upper) == (22.5, 20.25, 24.75)
    assert (out[6].predicted_price, out[6].yhat_lower, out[6].yhat_upper) == (37.5, 33.75, 41.25)


def test_cluster_without_shared_folder_is_an_error():
    from unittest.mock import MagicMock

    from pricewise.session import checkpoint_root
    spark = MagicMock()
    spark.sparkContext.master = "spark://example.org:7077"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.getConf.return_value.get.return_value = None
    spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(spark)
