"""Severity grades of toxic language by cumulative-link ordinal regression.

One weight per word or word beginning is shared by all grades: a text's score is the sum of the weights of those that it
has, and ordered thresholds cut the scores into grades.  A penalty keeps the weights of uninformative words at zero, so that long texts
don't gather noise.  The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: At most so many labelled texts are used for training, chosen by a hash of their ids.
TRAINING_ROWS = 8000
LEAST_TEXTS = 8
STEPS = 250
PENALTY = 1e-3


@dataclass
class SeverityModel:
    """Word weights that aren't zero, and the thresholds between ``grades`` (ascending)."""

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]


def text_words(text: Column) -> Column:
    """Distinct runs of letters in lower case, and their first four letters with a star; none for null."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("\\p{L}+"), F.lit(0)))
    return F.array_distinct(F.concat(words, F.transform(words, lambda w: F.concat(F.substr(w, F.lit(1), F.lit(4)), F.lit("*")))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_severity(labelled: DataFrame, training_rows: int = TRAINING_ROWS, steps: int = STEPS, penalty: float = PENALTY) -> SeverityModel:
    """Fit rows ``(doc_id, text, grade)`` with any ordered integer grades; rows without a grade are left out.

    Without rows, or with a single grade, the model gives that grade (or 0) to every text.
    """
    table = (labelled.where("grade is not null").select("doc_id", "grade", text_words(F.col("text")).alias("words"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("grade", "words").toArrow())  # bounded
    grades, y = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel({}, [], [int(g) for g in grades] or [0])
    lists = table["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    features, rows = coded.indices.to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    used = np.bincount(features, minlength=len(coded.dictionary)) >= LEAST_TEXTS
    keep = used[features]
    features, rows = (np.cumsum(used) - 1)[features[keep]], rows[keep]
    names = [coded.dictionary[i].as_py() for i in np.flatnonzero(used).tolist()]

    n, k = len(y), len(grades) - 1
    shares = np.cumsum(np.bincount(y, minlength=k + 1))[:-1] / n
    thresholds, weights = np.log(shares / (1 - shares)), np.zeros(len(names))
    seen_w, seen_t = np.full(len(names), 1e-8), np.full(k, 1e-8)
    for _ in range(steps):
        score = np.bincount(rows, weights=weights[features], minlength=n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
        slope_above, slope_below = above * (1 - above), below * (1 - below)
        chance = np.maximum(above - below, 1e-9)
        by_score = (slope_above - slope_below) / chance / n
        by_threshold = np.array([(slope_below[y == j + 1] / chance[y == j + 1]).sum() - (slope_above[y == j] / chance[y == j]).sum()
                                 for j in range(k)]) / n
        slope = np.bincount(features, weights=by_score[rows], minlength=len(names))
        seen_w, seen_t = seen_w + slope ** 2, seen_t + by_threshold ** 2
        rate = 0.5 / np.sqrt(seen_w)
        weights = weights - rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.3 / np.sqrt(seen_t) * by_threshold + 1e-6 * np.arange(k))
    return SeverityModel({names[i]: float(weights[i]) for i in np.flatnonzero(weights).tolist()},
                         thresholds.tolist(), [int(g) for g in grades])


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, the expected grade as ``severity``, and the most probable ``grade`` of every row.

    Null and empty texts are judged as texts without words; columns other than ``doc_id`` and ``text`` are ignored.
    """
    score = F.lit(0.0)
    if model.weights:
        names, values = F.lit(list(model.weights)), F.lit(list(model.weights.values()))
        score = F.aggregate(F.array_intersect(text_words(F.col("text")), names), F.lit(0.0),
                            lambda total, word: total + F.element_at(values, F.array_position(names, word).cast("int")))
    scored = docs.select("doc_id", score.alias("score"))
    # the chance of at least each grade, between certainty and impossibility
    reach = [F.lit(1.0), *[1 / (1 + F.exp(F.lit(t) - F.col("score"))) for t in model.thresholds], F.lit(0.0)]
    chances = [reach[i] - reach[i + 1] for i in range(len(model.grades))]
    severity = sum((chance * grade for chance, grade in zip(chances, model.grades)), F.lit(0.0))
    best = F.array_max(F.array(*[F.struct(chance.alias("chance"), F.lit(-grade).alias("grade"))
                                 for chance, grade in zip(chances, model.grades)]))
    return scored.select("doc_id", severity.alias("severity"), (-best["grade"]).alias("grade"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its expected severity and whether it is toxic; trained on the labelled documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    labelled = docs.join(F.broadcast(labels.select("doc_id", F.col("toxic").alias("grade"))), "doc_id")  # bounded by the limit
    return grade_severity(docs, fit_severity(labelled)).withColumn("toxic", F.col("grade") > 0)
