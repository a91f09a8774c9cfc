"""Gapless numbers and running totals over whole sorted tables, without a task that holds all rows or all rows of a key.

Rows are dealt into ranges of the order.  Each range is numbered or summed on its own; the sizes or totals of the ranges
before it, one row for each range, are added afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import cut_lineage

_RANGE_BITS = 33  # monotonically_increasing_id: number of the partition above, place in it below


def number_rows(rows: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... over the whole table in ``order``, which must tell all rows apart."""
    sliced = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_slot", F.monotonically_increasing_id()))
    sliced = sliced.withColumn("_slice", F.shiftright("_slot", _RANGE_BITS))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_slot").bitwiseAND((1 << _RANGE_BITS) - 1) + 1
    return sliced.join(F.broadcast(sizes), "_slice").withColumn(name, F.col("_before") + place).drop("_slot", "_slice", "_before")


def running_totals(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Add ``sum_<column>`` for each column: its sum over the key's rows up to and including this one.

    ``order`` must tell the rows of a key apart.  A key with many rows is spread over several ranges.
    """
    sliced = cut_lineage(rows.repartitionByRange(key, order).withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy(key, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(key, "_slice").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        key, "_slice", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    summed = sliced.select("*", *[F.sum(c).over(inside).alias(f"sum_{c}") for c in columns]).join(totals, [key, "_slice"])
    return summed.select(*rows.columns, *[(F.col(f"sum_{c}") + F.col(f"_{c}")).alias(f"sum_{c}") for c in columns])
