"""Rejection of junk documents by counted properties of their text.

The rules are tried one after the other and the first that rejects a document ends its judgement.  Which comes first does
not change the verdict, only the work: each rule is timed on a sample, and rules that reject most per second go first.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import cut_lineage

SPACE = "[\\x20\\x09-\\x0D]"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 500


def words(text: Column) -> Column:
    """Runs of characters other than space and ``\\t\\n\\v\\f\\r``; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that stands in the text more than once, the first one included."""
    codes = F.transform(tokens, lambda w: F.xxhash64(w))
    n = F.size(tokens)

    def count(codes: Column) -> Column:
        runs = F.transform(F.slice(codes, 1, F.greatest(n - window + 1, F.lit(0))),
                           lambda code, i: F.xxhash64(code, *[F.get(codes, i + k) for k in range(1, window)]))
        return F.element_at(F.transform(F.array(runs), lambda r: F.when(
            F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r))), 1)

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def places(pairs: Column) -> Column:
            twice = F.filter(pairs, lambda p, i: (F.get(pairs, i - 1)["run"] == p["run"]) | (F.get(pairs, i + 1)["run"] == p["run"]))
            return F.array_sort(F.transform(twice, lambda p: p["at"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda a, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - a, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return F.element_at(F.transform(F.transform(F.array(ordered), places), length), 1)

    return F.element_at(F.transform(F.array(codes), count), 1).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NOT_SPACE))
    return F.element_at(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 1).cast("long")


#: Counted properties by name, as functions of the text.
MEASURES = {
    "n_words": lambda text: F.size(words(text)).cast("long"),
    "word_chars": lambda text: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")).cast("long"),
    "n_symbols": lambda text: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
    "n_dup_lines": repeated_lines,
    "n_repeat_words": lambda text: repeated_words(words(text)),
    "n_lines": lambda text: F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long"),
    "n_capitals": lambda text: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\\p{Lu}")).cast("long"),
}

#: Rule by name: the properties it needs and when it rejects.
RULES = {
    "too_short": (("n_words",), lambda m: m["n_words"] < 10),
    "repeated_runs": (("n_words", "n_repeat_words"), lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    "symbols": (("n_words", "n_symbols"), lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    "repeated_lines": (("n_dup_lines", "n_lines"), lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "shouting": (("word_chars", "n_capitals"), lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    "word_length": (("n_words", "word_chars"), lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
}
BASE_RULES = ("too_short", "repeated_runs")


def rejects(rule: str, text: Column | None = None) -> Column:
    """Whether a rule rejects a row: from its ``text``, or from columns named like the measures."""
    needs, test = RULES[rule]
    return test({name: F.col(name) if text is None else MEASURES[name](text) for name in needs})


def cheapest_order(docs: DataFrame, rules: tuple[str, ...] = tuple(RULES), sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejected rows per second on ``sample_rows`` rows, the best first; only the speed depends on it."""
    sample = cut_lineage(docs.select("text").limit(sample_rows))
    gain = {}
    for rule in rules:
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rejects(rule, F.col("text")))).first()[0]
        gain[rule] = (rejected + 0.5) / (time.monotonic() - began)
    return sorted(rules, key=lambda rule: -gain[rule])


def keep_good(docs: DataFrame, rules: tuple[str, ...] = tuple(RULES)) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns; null and empty texts go with ``too_short``."""
    order = cheapest_order(docs, rules)
    return docs.where(~reduce(lambda rest, rule: F.when(rejects(rule, F.col("text")), True).otherwise(rest),
                              reversed(order), F.lit(False)))


def judge_quality(docs: DataFrame, rules: tuple[str, ...] = tuple(RULES)) -> DataFrame:
    """The measures of every row's ``text``, ``base_failed`` (too short or repeating itself) and ``kept``.

    One row per input row; null texts count as empty, other columns than ``doc_id`` and ``text`` are ignored.
    """
    order = sorted(cheapest_order(docs, rules), key=lambda rule: rule not in BASE_RULES)
    names = dict.fromkeys(name for rule in rules for name in RULES[rule][0])
    tokens = docs.select("doc_id", "text", words(F.col("text")).alias("tokens"))
    measured = tokens.select("doc_id", *[
        F.size("tokens").cast("long").alias(name) if name == "n_words"
        else repeated_words(F.col("tokens")).alias(name) if name == "n_repeat_words"
        else MEASURES[name](F.col("text")).alias(name) for name in names])
    rejected = reduce(lambda rest, rule: F.when(rejects(rule), True).otherwise(rest), reversed(order), F.lit(False))
    return measured.withColumn("base_failed", rejects("too_short") | rejects("repeated_runs")).withColumn("kept", ~rejected)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures, whether it fails the base rules, and whether it is kept."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
