"""Spelling variants against a comparison of all pairs of words."""

import numpy as np

from pricewise.llm import spelling

RANDOM = np.random.default_rng(13)


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(spark, counts):
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    letters = list("aabbcé😀")
    words = {"".join(RANDOM.choice(letters, RANDOM.integers(1, 7))) for _ in range(700)}
    counts = {w: int(5 ** RANDOM.integers(0, 7) * RANDOM.integers(1, 3)) for w in sorted(words)}
    want = plain_variants(counts)
    assert sum(v[0] is not None for v in want.values()) > 100
    assert variants(spark, counts) == want
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 8)  # full filters let everything through, and nothing changes
    assert variants(spark, counts) == want


def test_chains_and_ties(spark):
    counts = {"colour": 5, "coloor": 25, "coloxr": 25, "kolour": 1, "coloors": 130, "colors": 700, "alone": 3}
    found = variants(spark, counts)
    assert found == plain_variants(counts)
    assert found["kolour"][:2] == ("colour", "colors") and found["alone"][:2] == (None, "alone")
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_whole_texts(spark):
    texts = [(1, None), (2, ""), (3, "Éclair ÉCLAIR éclair1sixsix; short naïveté×x"), (3, "sixsix"), (3, "sixsix"), (None, "longer " * 3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, word string")
    counts = {r.word: r.n for r in spelling.word_counts(spelling.document_words(docs), least_count=1).collect()}
    assert counts == {"Éclair": 2, "éclair": 1, "sixsix": 3, "naïveté×x": 1, "longer": 3000}
    assert {r.word for r in spelling.word_counts(spelling.document_words(docs)).collect()} == {"longer"}
