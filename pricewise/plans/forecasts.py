"""Jobs over the stored forecasts: serving, refresh detection and the nightly replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import forecasts_table as FT
from pricewise.operators import forecast_linear as L
from pricewise.operators import history as H
from pricewise.operators import market_forecast as MF
from pricewise.session import cut_lineage
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables

RUN_TS_DEFAULT = dt.datetime(2026, 1, 1, 2, 0)


def forecast_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (item, district): stored forecast days in date order and buy advice."""
    return FT.forecast_response(Tables(spark, tables_dir).forecasts)


def forecast_refresh_due(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """Stored forecast keys with at least ``every`` new entries since their last run."""
    t = Tables(spark, tables_dir)
    return FT.refresh_due(t.forecasts, t.price_entries, t.markets, every)


def publish_forecasts(store: TableStore, new_rows: DataFrame) -> bool:
    """Swap the forecasts table to ``new_rows`` unless the run produced nothing; True when swapped."""
    new_rows = cut_lineage(new_rows)  # computed once, for the question and for the table
    if new_rows.isEmpty():
        return False
    store.replace("forecasts", new_rows)
    return True


def replace_forecasts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS_DEFAULT,
                      store: TableStore | None = None) -> DataFrame:
    """Nightly publish of the linear fallback forecasts.

    Without a store, returns the table the publish would leave: the new run
    when it produced rows, else the old table unchanged.  With a store, the new
    run is written as the next generation of ``forecasts`` (an atomic switch
    for readers) and the store's table is returned.
    """
    t = Tables(spark, tables_dir)
    entries, markets = (t.price_entries, t.markets) if store is None else (store.read("price_entries"), store.read("markets"))
    clean = H.clean_history(entries, markets, passes=2)
    new_rows = FT.as_forecast_rows(L.linear_forecast_calendar(clean), run_ts)
    if store is not None:
        publish_forecasts(store, new_rows)
        return store.read("forecasts")
    new_rows = cut_lineage(new_rows)
    return t.forecasts if new_rows.isEmpty() else new_rows


def price_chart(spark: SparkSession, tables_dir: str, item_id: int | None = None, district: str | None = None) -> DataFrame:
    """Daily prices so far and the newest stored forecast, per item, district and day; for one item or district, or for all.

    A request reads the history and forecasts of its item and district only.
    """
    t = Tables(spark, tables_dir)
    entries, markets, forecasts = t.price_entries, t.markets, t.forecasts
    if item_id is not None:
        entries, forecasts = entries.where(F.col("item_id") == item_id), forecasts.where(F.col("item_id") == item_id)
    if district is not None:
        markets, forecasts = markets.where(F.col("district") == district), forecasts.where(F.col("district") == district)
    return FT.price_chart(H.daily_median(H.located_history(entries, markets)), forecasts)


def forecast_markets(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Seven days for every commodity at every market that ever had a price of it, learned from all markets together."""
    t = Tables(spark, tables_dir)
    return MF.forecast_markets(MF.usable_prices(t.price_entries, t.markets), as_of)


PRICE_CHART_SQL = """
WITH f AS (SELECT *, target_date::DATE AS day FROM forecasts
           QUALIFY created_at = max(created_at) OVER (PARTITION BY item_id, district)),
g AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY item_id, district, day ORDER BY target_date DESC, id DESC) = 1),
p AS (SELECT e.item_id, m.district, e.timestamp::DATE AS day, median(e.price) AS price FROM price_entries e JOIN markets m ON e.location_id = m.id
      WHERE e.status = 'APPROVED' AND e.timestamp IS NOT NULL AND isfinite(e.price) AND e.price > 0 AND m.district IS NOT NULL GROUP BY ALL)
SELECT item_id, district, day, p.price, g.predicted_price, g.yhat_lower, g.yhat_upper FROM p FULL JOIN g USING (item_id, district, day)
"""

FORECAST_RESPONSE_SQL = """
SELECT item_id, district,
       CASE WHEN arg_max(predicted_price, (target_date, id)) > arg_min(predicted_price, (target_date, id))
            THEN 'Buy Now' ELSE 'Wait to buy' END AS advice,
       list({'date': target_date, 'predicted_price': predicted_price, 'yhat_lower': yhat_lower,
             'yhat_upper': yhat_upper} ORDER BY target_date, id) AS forecast
FROM forecasts GROUP BY item_id, district
"""

REFRESH_DUE_SQL = """
WITH k AS (SELECT item_id, district, max(created_at) AS last_created_at FROM forecasts GROUP BY 1, 2),
n AS (SELECT k.item_id, k.district, count(*) AS c
      FROM k JOIN price_entries e ON e.item_id = k.item_id JOIN markets m ON e.location_id = m.id
      WHERE m.district = k.district AND e.timestamp > k.last_created_at GROUP BY 1, 2)
SELECT k.item_id, k.district, k.last_created_at, coalesce(n.c, 0) AS new_entries, coalesce(n.c, 0) >= 50 AS due
FROM k LEFT JOIN n USING (item_id, district)
"""
