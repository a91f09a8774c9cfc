"""Physical plans keep filters at the scan, read only used columns and limit rows before shuffles."""

import contextlib
import io

from pricewise.plans import dashboard, evaluation, history


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_directory_pushes_status_filter_and_prunes_columns(spark, sf001):
    text = plan_text(dashboard.directory(spark, sf001))
    assert "EqualTo(status,APPROVED)" in text
    assert "distance_miles" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in text


def test_daily_median_is_partial_then_final_aggregate(spark, sf001):
    text = plan_text(history.daily_median(spark, sf001))
    assert "GreaterThan(price,0.0)" in text
    assert text.count("ObjectHashAggregate") >= 2 or text.count("HashAggregate") >= 2


def test_last_rows_are_limited_before_the_shuffle(spark, sf001):
    text = plan_text(evaluation.backtest_1step_linear(spark, sf001))
    assert "WindowGroupLimit" in text
