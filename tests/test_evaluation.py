import pytest

from oracle import assert_same
from pricewise.plans import evaluation as P

CASES = [
    (P.linear_forecast_calendar, P.CALENDAR_LINEAR_FORECAST_SQL),
    (P.linear_forecast_rowcount, P.ROWCOUNT_LINEAR_FORECAST_SQL),
    (P.predict_at, P.PREDICT_AT_SQL),
    (P.backtest_1step_linear, P.BACKTEST_1STEP_LINEAR_SQL),
    (P.backtest_7step_linear, P.BACKTEST_7STEP_LINEAR_SQL),
    (P.evaluation_report, P.EVALUATION_REPORT_SQL),
    (P.mape_by_method, P.MAPE_BY_METHOD_SQL),
    (P.micro_report, P.MICRO_REPORT_SQL),
    (P.residual_histogram, P.RESIDUAL_HISTOGRAM_SQL),
    (P.best_pair, P.BEST_PAIR_SQL),
    (P.stored_forecast_accuracy, P.STORED_FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_evaluation_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)
