"""The stages of the corpus pipeline on small made-up documents with nulls, repeated rows and clashing column names."""

import numpy as np
import pytest

import corpus_pipeline

RANDOM = np.random.default_rng(17)
WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("ln", "r", "st", "m", "nd")]


def prose(n):
    return " ".join(RANDOM.choice(WORDS, n))


PASSAGE = prose(60)
LONG = prose(900)
CLASHES = ["kept_text", "text_without_repeats", "n_removed", "class_id", "keep", "spans"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, None), (2, ""), (3, "too short"), (4, f"{prose(50)} {PASSAGE}"), (5, f"{PASSAGE} {prose(70)}"), (6, LONG), (7, LONG.replace(" ", "  ")),
            (8, prose(80)), (8, None), (None, prose(90)), (9, "password = Zq8vK2mX9pL4tR7w " + prose(60))]  # a made-up credential
    rows = [(i, text, len(text or ""), *["x"] * len(CLASHES)) for i, text in rows]
    return spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {', '.join(f'{c} string' for c in CLASHES)}")


def test_each_stage_keeps_the_columns_and_takes_effect(spark, docs, tmp_path):
    seen, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, None).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs.collect()
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    ids = {name: sorted((r.doc_id or 0) for r in rows) for name, rows in seen.items()}
    assert ids["quality_rules"] == [0, 4, 5, 6, 7, 8, 9] and ids["near_copies"] == [0, 4, 5, 6, 8, 9] == ids["repeated_passages"] == ids["secrets"]
    cut = {r.doc_id: r for r in seen["repeated_passages"]}
    assert PASSAGE in cut[4].text and PASSAGE not in cut[5].text and len(cut[5].text.split()) == 70 and cut[5].n_chars == len(cut[5].text)
    secret = next(r.text for r in seen["secrets"] if r.doc_id == 9)
    assert "Zq8vK2mX9pL4tR7w" not in secret
    assert sorted(r.doc_id or 0 for r in seen["packing"]) == ids["secrets"]


def test_stages_take_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), None).count() == 0
