"""Readers for the stored and live tables, with explicit schemas.

Tables live as Parquet datasets named ``<table>.parquet`` inside one folder.
Each reader selects the declared columns, so a scan never reads more than the
schema below, and Catalyst prunes further to what a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I, _B = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "commodities": _schema(("id", _L), ("name", _S), ("unit", _S)),
    "markets": _schema(("id", _L), ("name", _S), ("district", _S), ("state", _S)),
    "accounts": _schema(("id", _L), ("email", _S), ("full_name", _S), ("role", _S)),
    "price_entries": _schema(("id", _L), ("item_id", _L), ("location_id", _L), ("user_id", _L), ("role", _S),
                             ("price", _D), ("distance_miles", _I), ("votes", _I), ("status", _S),
                             ("timestamp", _TS)),
    "forecasts": _schema(("id", _L), ("item_id", _L), ("location_id", _L), ("district", _S),
                         ("target_date", _TS), ("predicted_price", _D), ("yhat_lower", _D), ("yhat_upper", _D),
                         ("trend", _S), ("created_at", _TS)),
    "submissions": _schema(("submission_id", _L), ("email", _S), ("item_name", _S), ("location_name", _S),
                           ("district", _S), ("state", _S), ("price", _D), ("distance_miles", _D), ("ts", _TS)),
    "vote_events": _schema(("vote_id", _L), ("entry_id", _L), ("upvote", _B), ("ts", _TS)),
    "admin_actions": _schema(("action_id", _L), ("entry_id", _L), ("action", _S), ("status", _S), ("price", _D),
                             ("item_name", _S), ("location_name", _S), ("admin_email", _S), ("ts", _TS)),
    "signups": _schema(("signup_id", _L), ("email", _S), ("full_name", _S), ("role", _S), ("ts", _TS)),
    "gov_prices": _schema(("State", _S), ("District", _S), ("Market", _S), ("Commodity", _S), ("Arrival_Date", _S),
                          ("Modal_x0020_Price", _S)),
    "wfp_prices": _schema(("date", _S), ("admin1", _S), ("admin2", _S), ("market", _S), ("commodity", _S),
                          ("unit", _S), ("price", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table's Parquet dataset inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; columns are selected and typed by its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor: ``Tables(spark, dir).price_entries`` reads on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
