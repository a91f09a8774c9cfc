import pytest

from oracle import assert_same
from pricewise.plans import dashboard as P

CASES = [
    (P.directory, P.DIRECTORY_FIRST_PAGE_SQL),
    (P.review_queue, P.REVIEW_QUEUE_FIRST_PAGE_SQL),
    (P.admin_stats, P.ADMIN_COUNTS_SQL),
    (P.top_items, P.TOP_FIVE_ITEMS_SQL),
    (P.item_share, P.ITEM_SHARE_SQL),
    (P.daily_activity, P.DAILY_ACTIVITY_LATEST_SQL),
    (P.daily_activity_padded, P.DAILY_ACTIVITY_PADDED_SQL),
    (P.daily_activity_calendar, P.DAILY_ACTIVITY_CALENDAR_SQL),
    (P.directory_grouped, P.GROUPED_DIRECTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dashboard_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)
