import base64

import numpy as np

from pricewise.llm import nearest, secret_scan

# made-up names, paths and identifiers that are no secrets, although they hold digits, dates or capitals
ORDINARY = """/articles/2023/05/how-to-bake-bread-at-home
release_notes_2024_03_17_final_v2
/usr/local/lib/python3/site-packages/numpy
2024-05-17-meeting-notes-draft
IMG_20230514_173205_holiday
MAX_CONNECTION_RETRY_COUNT_5
/wiki/List_of_countries_by_population_2020
product-category-42-winter-jackets
org/apache/spark/sql/functions2
Chapter12TheReturnOfTheKing
INVOICE-2024-000123-CUSTOMER
/download/version-3-2-1/setup-windows-x64
covid-19-vaccination-statistics-by-country
windows-server-2019-datacenter-edition""".split("\n")


def test_random_strings_are_told_from_ordinary_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scanner = secret_scan.Scanner(secret_scan.likelihood_ratios(secret_scan.labelled_strings(docs)), secret_scan.MARGIN)
    assert [text for text in ORDINARY if scanner.looks_random(text)] == []
    drawn = np.random.default_rng(4).bytes(24 * 500)  # made-up secrets of 32 characters
    found = [scanner.looks_random(base64.b64encode(drawn[at:at + 24]).decode()) for at in range(0, len(drawn), 24)]
    assert np.mean(found) >= 0.97


def neighbours(spark, rows, k):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found = nearest.nearest(table.where("vec_id % 20 = 0"), table, k=k).orderBy("query_id", "rank").collect()
    return {q: [r.vec_id for r in found if r.query_id == q] for q in {r.query_id for r in found}}


def test_small_tables_give_all_candidates(spark):
    vectors = np.random.default_rng(1).normal(size=(12, 8))
    for k in (5, 11, 20):
        found = neighbours(spark, enumerate(vectors), k)
        assert list(found) == [0]
        assert found[0] == [i for i in np.argsort(-vectors @ vectors[0]) if i != 0][:k]


def test_queries_far_from_all_vectors_get_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHELF_ROWS", 100)  # several shelves, parts and groups of queries
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(900, 8)) * 0.1 + np.eye(8)[0]
    vectors[::180] = -np.eye(8)[0] + random.normal(size=(5, 8)) * 0.01
    found = neighbours(spark, enumerate(vectors), 20)
    assert len(found) == 45 and all(len(own) == 20 for own in found.values())
    best = {q: {i for i in np.argsort(-vectors @ vectors[q])[:21] if i != q} for q in found}
    assert np.mean([len(best[q] & set(own)) / 20 for q, own in found.items()]) >= 0.9
