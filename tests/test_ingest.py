import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pricewise.plans import ingest as P
from pricewise.sources.store import TableStore

AS_OF = dt.datetime(2026, 1, 1, 12, 0)


@pytest.mark.parametrize("job,sql", [(P.pair_sizes, P.PAIR_SIZES_SQL),
                                     (P.preprocess_wfp_csv, P.PREPROCESSED_WFP_SQL)],
                         ids=["pair_sizes", "preprocess_wfp_csv"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wfp_tables_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_gov_feed_rules(spark):
    # made-up feed rows for the test: a duplicate, an impossible date, a bad and a signed price
    feed = spark.createDataFrame([
        ("Assam", "Kamrup", "Fancy Bazar", "Rice", "05/03/2024", "42.5"),
        ("Assam", "Kamrup", "Fancy Bazar", "Rice", "05/03/2024", "42.5"),
        ("Assam", "Kamrup", "Fancy Bazar", "Rice", "31/02/2024", "43"),
        ("Assam", "Jorhat", "Main", "Onions", "06/03/2024", "abc"),
        ("Assam", "Jorhat", "Main", "Onions", "06/03/2024", "1,250"),
        ("Assam", "Jorhat", "Main", " onions ", "06/03/2024", " -250 "),
        ("Assam", None, "Main", "Tea", None, "NaN"),
    ], "State string, District string, Market string, Commodity string, Arrival_Date string, "
       "Modal_x0020_Price string")
    accounts = spark.createDataFrame([(1, "bot@example.org", "Feed", "bot")], "id long, email string, full_name string, role string")
    from pricewise.operators import ingest as I
    empty_entries = spark.createDataFrame([], "id long, item_id long, location_id long, user_id long, role string, "
                                              "price double, distance_miles int, votes int, status string, timestamp timestamp_ntz")
    comm = spark.createDataFrame([(1, "Rice", "kg")], "id long, name string, unit string")
    mk = spark.createDataFrame([(5, "Fancy Bazar", "Kamrup", "Assam")], "id long, name string, district string, state string")
    out, new_items, new_markets, rejects, _, _ = I.ingest_gov(feed, comm, mk, accounts, empty_entries, AS_OF)
    rows = sorted((r.item_name, r.price, r.timestamp) for r in out.collect())
    assert rows == [(" onions ", -250.0, dt.datetime(2024, 3, 6)), ("Rice", 42.5, dt.datetime(2024, 3, 5)),
                    ("Rice", 43.0, AS_OF)]
    assert sorted(r.reject_reason for r in rejects.collect()) == ["price not a number", "price not a number",
                                                                  "price not finite"]
    assert [r.name for r in new_items.collect()] == [" onions "]
    assert {r.unit for r in new_items.collect()} == {"kg"}
    assert [(r.name, r.district) for r in new_markets.collect()] == [("Main", "Jorhat")]


def test_stream_parses_each_feed_row_once(spark, sf0001, monkeypatch):
    from pricewise.operators import ingest as I
    from pricewise.streaming.feed import feed_loader
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    parse, parsed = I.parse_gov, spark.sparkContext.accumulator(0)

    def counted(market):
        parsed.add(1)
        return market

    monkeypatch.setattr(I, "parse_gov", lambda feed, as_of: parse(feed, as_of).withColumn("market", F.udf(counted)("market")))
    # made-up feed rows for the test
    feed = spark.createDataFrame([("Assam", "Kamrup", f"Made-up market {i}", "Rice", "05/03/2024", "42.5") for i in range(20)],
                                 "State string, District string, Market string, Commodity string, Arrival_Date string, "
                                 "Modal_x0020_Price string")
    feed_loader(store, "made-up stream")(feed, 0)
    assert store.read("feed_stream_report").count() == 20
    assert parsed.value == 20


def test_gov_feed_second_load_adds_nothing(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    first = P.ingest_gov_feed(spark, sf0001, AS_OF, store).count()
    assert first > 0
    again = P.ingest_gov_feed(spark, sf0001, AS_OF, store).count()
    assert again == 0
    entries = store.read("price_entries")
    assert entries.select("id").distinct().count() == entries.count()
    assert entries.filter(F.col("item_id").isNull() | F.col("location_id").isNull()).count() == 0


def test_wfp_feed_loads_with_stewards(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    out = P.ingest_wfp_feed(spark, sf0001, AS_OF, store)
    n = out.count()
    assert n > 0
    assert out.filter(F.col("item_name").rlike("^(?i)rice$")).count() == 0
    emails = {r.email for r in store.read("accounts").collect()}
    assert {r.steward_email for r in out.select("steward_email").distinct().collect()} <= emails
    assert P.ingest_wfp_feed(spark, sf0001, AS_OF, store).count() == 0


def test_densify_is_seeded_and_centered(spark, sf001):
    a = P.densify_history(spark, sf001, seed=7)
    b = P.densify_history(spark, sf001, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    groups = P.pair_sizes(spark, sf001)
    assert a.count() == 30 * a.select("item_name", "district").distinct().count()
    pre = P.preprocess_wfp_csv(spark, sf001).filter(F.col("district").isNotNull())
    med = pre.groupBy("item_name", "district").agg(F.median("y").alias("med"))
    rel = a.join(med.filter(F.col("med") > 0), ["item_name", "district"]).select(((F.col("y") - F.col("med")) / F.col("med")).alias("r"))
    stats = rel.agg(F.avg("r").alias("m"), F.stddev("r").alias("s")).first()
    assert abs(stats.m) < 0.002 and 0.017 < stats.s < 0.023
    assert groups.count() > 0


def _write(text):
    import os
    folder = tempfile.mkdtemp(prefix="pricewise-csv-")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def _empty_catalogue(spark):
    accounts = spark.createDataFrame([(1, "bot@example.org", "Feed", "bot")],
                                     "id long, email string, full_name string, role string")
    entries = spark.createDataFrame([], "id long, item_id long, location_id long, user_id long, role string, "
                                        "price double, distance_miles int, votes int, status string, "
                                        "timestamp timestamp_ntz")
    comm = spark.createDataFrame([], "id long, name string, unit string")
    mk = spark.createDataFrame([], "id long, name string, district string, state string")
    return comm, mk, accounts, entries


@pytest.mark.parametrize("with_tags", [True, False])
def test_wfp_csv_with_and_without_tag_row(spark, with_tags):
    from pricewise.operators import ingest as I
    from pricewise.sources.feeds import read_wfp_csv
    # made-up export rows for the test
    text = "date,admin1,admin2,market,commodity,unit,price\n"
    if with_tags:
        text += "#date,#adm1+name,#adm2+name,#loc+market+name,#item+name,#item+unit,#value\n"
    text += "2024-01-15,Assam,Kamrup,Fancy Bazar,rice,KG,40\n"
    text += "2024-02-15,Assam,24 Parganas (N),Barasat,Wheat flour,KG,31.5\n"
    feed = read_wfp_csv(spark, _write(text))
    comm, mk, accounts, entries = _empty_catalogue(spark)
    out, new_items, new_markets, new_stewards, rejects, _, _ = I.ingest_wfp(feed, comm, mk, accounts, entries, AS_OF)
    rows = sorted((r.item_name, r.price, r.steward_email, r.votes, r.role) for r in out.collect())
    assert rows == [("Rice (General)", 40.0, "admin_kamrup@example.org", 100, "admin"),
                    ("Wheat flour", 31.5, "admin_24parganasn@example.org", 100, "admin")]
    assert {r.unit for r in new_items.collect()} == {"kg"}
    assert sorted(r.email for r in new_stewards.collect()) == ["admin_24parganasn@example.org",
                                                               "admin_kamrup@example.org"]
    assert rejects.count() == 0


def test_gov_csv_sample(spark):
    from pricewise.operators import ingest as I
    from pricewise.sources.feeds import read_gov_csv
    # made-up report rows for the test: a duplicate, an impossible date and a bad price
    text = ("State,District,Market,Commodity,Arrival_Date,Modal_x0020_Price\n"
            "Assam,Kamrup,Fancy Bazar,Rice,05/03/2024,42.5\n"
            "Assam,Kamrup,Fancy Bazar,Rice,05/03/2024,42.5\n"
            "Assam,Kamrup,Fancy Bazar,Rice,31/02/2024,43\n"
            "Assam,Jorhat,Main,Onions,06/03/2024,abc\n")
    feed = read_gov_csv(spark, _write(text))
    comm, mk, accounts, entries = _empty_catalogue(spark)
    out, new_items, new_markets, rejects, _, _ = I.ingest_gov(feed, comm, mk, accounts, entries, AS_OF)
    assert out.count() == 2 and rejects.count() == 1
    assert [(r.name, r.unit) for r in new_items.collect()] == [("Rice", "kg")]
    assert [(r.name, r.district) for r in new_markets.collect()] == [("Fancy Bazar", "Kamrup")]


def test_undated_feed_rows_have_a_fixed_time(spark, sf0001):
    for job, date in ((P.ingest_gov_feed, "2026-01-01 00:00:00"), (P.ingest_wfp_feed, "2026-01-01 00:00:00")):
        assert str(job(spark, sf0001).agg({"timestamp": "max"}).first()[0]) == date
