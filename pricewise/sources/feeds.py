"""Readers for the raw price feeds: the government market report and the market-monitor export.

Both arrive as CSV with a header; every column is read as text with an
explicit schema (no inference), and parsing happens in the ingestion jobs so
that bad values can be rejected row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GOV_COLUMNS = ["State", "District", "Market", "Commodity", "Arrival_Date", "Modal_x0020_Price"]
WFP_COLUMNS = ["date", "admin1", "admin2", "market", "commodity", "unit", "price"]

GOV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in GOV_COLUMNS])
WFP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in WFP_COLUMNS])


def read_gov_csv(spark: SparkSession, path: str) -> DataFrame:
    """Government market report CSV files (a file or a folder), all columns as text."""
    return spark.read.schema(GOV_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_wfp_csv(spark: SparkSession, path: str) -> DataFrame:
    """Market-monitor export CSV files; the tag row after the header stays in and is dropped by the jobs."""
    return spark.read.schema(WFP_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)


def stream_gov_csv(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Government report files as a stream: each new file in ``folder`` is read once."""
    reader = spark.readStream.schema(GOV_SCHEMA).option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)
