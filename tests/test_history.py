import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pricewise.plans import history as P

CASES = [
    (P.approved_history, P.APPROVED_HISTORY_SQL),
    (P.item_price_history, P.RICE_PRICE_HISTORY_SQL),
    (P.active_pairs, P.ACTIVE_PAIRS_SQL),
    (P.series_stats, P.SERIES_STATS_SQL),
    (P.item_price_stats, P.ITEM_PRICE_STATS_SQL),
    (P.prior_stats, P.PRIOR_STATS_SQL),
    (P.daily_median, P.DAILY_MEDIAN_SQL),
    (P.clean_history, P.CLEAN_DAILY_SERIES_SQL),
    (P.outliers_z, P.ZSCORE_KEPT_ROWS_SQL),
    (P.outliers_z_strict, P.ZSCORE_STRICT_KEPT_ROWS_SQL),
    (P.holdout_split, P.HOLDOUT_SPLIT_SQL),
    (P.first_last, P.FIRST_LAST_SQL),
    (P.persistence_baseline, P.PERSISTENCE_BASELINE_SQL),
    (P.floor_ceiling, P.FLOOR_CEILING_SQL),
    (P.route_models, P.ROUTE_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_approx_median_rank_within_tolerance(spark, odd):
    approx = P.approx_daily_median(spark, odd)
    from pricewise.operators import history as H
    from pricewise.sources.tables import Tables
    t = Tables(spark, odd)
    pts = H.daily_points(H.located_history(t.price_entries, t.markets))
    joined = pts.join(approx.select("item_id", "district", "ds", F.col("y").alias("m"), "n"),
                      ["item_id", "district", "ds"])
    ranks = joined.groupBy("item_id", "district", "ds", "m", "n").agg(
        F.count_if(F.col("price") <= F.col("m")).alias("r"), F.count_if(F.col("price") == F.col("m")).alias("hit"))
    bad = ranks.filter((F.abs(F.col("r") - F.col("n") / 2) > F.greatest(F.lit(1.0), F.col("n") * 0.01) + 1)
                       | (F.col("hit") == 0))
    assert bad.count() == 0
    assert approx.count() == P.daily_median(spark, odd).count()


def test_cleaning_of_chosen_series_only(spark, sf0001):
    from pricewise.operators import history as H
    from pricewise.sources.tables import Tables
    t = Tables(spark, sf0001)
    whole = H.clean_history(t.price_entries, t.markets)
    chosen = whole.select("item_id", "district").distinct().where("item_id % 3 = 1")
    part = H.clean_history(t.price_entries, t.markets, series=chosen).collect()
    assert part and sorted(part) == sorted(whole.where("item_id % 3 = 1").collect())
