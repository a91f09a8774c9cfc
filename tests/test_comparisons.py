import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pricewise.operators import official
from pricewise.operators import price_index as PI
from pricewise.plans import history


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_official_prices_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(history.compare_official_prices(spark, tables_dir), history.OFFICIAL_COMPARISON_SQL, tables_dir)


def test_official_price_is_carried_over_ranges(spark):
    # made-up rows: one commodity and district holds all, and its only official prices come first and in the middle
    rows = spark.range(4000).select(
        "id", F.lit(1).alias("item_id"), F.lit("d").alias("district"),
        F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id div 2)").alias("timestamp"), (~F.col("id").isin(0, 2001)).alias("reported"))
    rows = rows.withColumn("official", F.when(~F.col("reported"), F.struct("timestamp", "id")))
    found = official.latest_official(rows).where("reported").select("id", F.col("official.id").alias("at")).collect()
    assert len(found) == 3998 and all(r["at"] == (0 if r["id"] < 2000 else 2001) for r in found)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_district_levels_solve_the_least_squares(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r.year, r.district): r for r in history.district_price_levels(spark, tables_dir).collect()}
    prices = duck(tables_dir).execute("""
        SELECT year(e.timestamp), m.district, e.item_id, median(e.price) FROM price_entries e JOIN markets m ON e.location_id = m.id
        WHERE e.status = 'APPROVED' AND e.timestamp IS NOT NULL AND isfinite(e.price) AND e.price > 0 AND m.district IS NOT NULL GROUP BY ALL""").fetchall()
    assert {p[:2] for p in prices} == set(got)
    for year in {p[0] for p in prices}:
        own = [p[1:] for p in prices if p[0] == year]
        districts, items = sorted({p[0] for p in own}), sorted({p[1] for p in own})
        link = np.zeros((len(own), len(districts) + len(items)))
        for row, (district, item, _) in enumerate(own):
            link[row, districts.index(district)] = link[row, len(districts) + items.index(item)] = 1
        best = np.linalg.lstsq(link, np.log([p[2] for p in own]), rcond=None)[0]
        for name in {got[year, d].comparison_group for d in districts}:
            members = [d for d in districts if got[year, d].comparison_group == name]
            levels = np.array([best[districts.index(d)] for d in members])
            assert name == min(members)
            assert np.allclose([got[year, d].price_level for d in members], 100 * np.exp(levels - levels.mean()), rtol=1e-8)
            shared = {p[1] for p in own if p[0] in members}
            assert not any(p[1] in shared for p in own if p[0] not in members)
            assert all(got[year, d]["items"] == sum(p[0] == d for p in own) for d in members)


def test_districts_are_compared_over_shared_items(spark):
    # made-up medians: b costs twice as much as a, c three times as much as b; z shares nothing with them
    rows = [(2024, 1, "a", 1.0), (2024, 1, "b", 2.0), (2024, 2, "b", 50.0), (2024, 2, "c", 150.0), (2024, 3, "z", 7.0), (2025, 1, "a", 9.0)]
    got = PI.district_levels(spark.createDataFrame(rows, "year int, item_id int, district string, p double")).collect()
    found = {(r.year, r.district): (r.comparison_group, r["items"], round(r.price_level, 6)) for r in got}
    mean = 12 ** (1 / 3)
    assert found == {(2024, "a"): ("a", 1, round(100 / mean, 6)), (2024, "b"): ("a", 2, round(200 / mean, 6)),
                     (2024, "c"): ("a", 1, round(600 / mean, 6)), (2024, "z"): ("z", 1, 100.0), (2025, "a"): ("a", 1, 100.0)}
