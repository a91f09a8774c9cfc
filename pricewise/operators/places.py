"""Which market a submission or an edit means, and which markets have to be created.

Both rules take names in the order in which they were used, but what they give depends on the distinct names and on when each
was first used only, so grouped joins find it without replaying the order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.operators.numbering import number_rows
from pricewise.session import cut_lineage

PLACE = ["market", "district", "state"]


def new_market_ids(places: DataFrame, markets: DataFrame) -> DataFrame:
    """``location_id`` above all stored ids for distinct new places."""
    top = markets.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    order = [F.col(c).asc_nulls_first() for c in PLACE]
    return number_rows(places.select(*PLACE), order, "number").select(*PLACE, (F.col("number") + top).alias("location_id"))


def as_markets(places: DataFrame) -> DataFrame:
    """Rows of the markets table."""
    return places.select(F.col("location_id").alias("id"), F.col("market").alias("name"), "district", "state")


def match_submitted(uses: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The market of each submitted place, where a null or empty district or state matches any.

    ``uses`` has ``market, district, state`` and ``used``, which orders the submissions.  The stored market with the smallest
    id is taken; failing that, the earliest matching one that these submissions created; failing that, one is created as
    submitted.  Returns every distinct place with ``location_id`` and that market's name, district and state in ``at``, and
    the created places.
    """
    given = uses.groupBy(*PLACE).agg(F.min("used").alias("used"))
    given = cut_lineage(given.select("*", *[F.when(F.col(c) != "", F.col(c)).alias(f"_{c}") for c in ("district", "state")]))
    stored = markets.select(F.col("id").alias("location_id"), F.col("name").alias("market"), F.col("district").alias("_district"),
                            F.col("state").alias("_state"))

    def patterns(places: DataFrame, others: DataFrame, best: str) -> DataFrame:
        """Join each place with the smallest ``best`` of the others that agree in all that the place states."""
        parts = []
        for stated in (["_district", "_state"], ["_district"], ["_state"], []):
            own = reduce(lambda df, c: df.where(F.col(c).isNotNull() if c in stated else F.col(c).isNull()), ["_district", "_state"], places)
            smallest = others.groupBy("market", *stated).agg(F.min(best).alias("best"))
            parts.append(own.join(smallest, ["market", *stated], "left").select(*places.columns, "best"))
        return reduce(DataFrame.unionByName, parts)

    named = stored.withColumn("row", F.struct("location_id", "market", F.col("_district").alias("district"), F.col("_state").alias("state")))
    first = cut_lineage(patterns(given, named, "row"))
    known = first.where("best is not null").select(*PLACE, F.col("best").alias("at"))
    # Of the places that agree with one that no stored market has, the one used first always creates its market.
    unknown = first.where("best is null").drop("best")
    makers = unknown.withColumn("row", F.struct("used", *PLACE))
    meant = patterns(unknown, makers, "row").select(*PLACE, F.col("best").alias("maker"))
    created = new_market_ids(meant.select("maker.*").select(*PLACE).distinct(), markets)
    maker = created.select(F.struct("location_id", *PLACE).alias("at"), *[F.col(c).alias(f"m_{c}") for c in PLACE])
    same = reduce(lambda a, b: a & b, [F.col(f"maker.{c}").eqNullSafe(F.col(f"m_{c}")) for c in PLACE])
    return known.unionByName(meant.join(maker, same).select(*PLACE, "at")), created


def match_exact(uses: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The market of each distinct place with ``location_id`` and the ``used`` of the first use if that created the market.

    Null equals null and nothing else; of several fitting markets the one with the smallest id is taken.  Returns the
    places and the created ones.
    """
    given = uses.groupBy(*PLACE).agg(F.min("used").alias("used"))
    stored = markets.groupBy(F.col("name").alias("m_market"), F.col("district").alias("m_district"), F.col("state").alias("m_state")).agg(
        F.min("id").alias("location_id"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in PLACE])
    found = given.join(stored, same, "left").select(*PLACE, "used", "location_id")
    created = new_market_ids(found.where("location_id is null"), markets)
    new = created.select(*[F.col(c).alias(f"m_{c}") for c in PLACE], "location_id")
    made = found.where("location_id is null").drop("location_id").join(new, same).select(*PLACE, "location_id", F.col("used").alias("created_by"))
    return found.where("location_id is not null").select(*PLACE, "location_id", F.when(F.lit(False), F.col("used")).alias("created_by")).unionByName(made), created
