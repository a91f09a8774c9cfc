"""Search for credentials in texts: fixed formats, and strings that look drawn at random.

A random-looking string is told from an ordinary identifier by two character Markov models, one of each kind.  A string
is reported when the random model explains it better by a margin per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import ship_package

#: Formats in the order in which spans at one place are listed: pattern, group whose length counts, least length.
FORMATS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
KINDS = (*FORMATS, "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RANDOM = 20
#: Least mean log-likelihood ratio per character step.
MARGIN = 0.8
PRIOR_STEPS = 20
SAMPLE_ROWS = 1000
MASK = "[secret]"


def labelled_strings(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Training strings ``(value, secret)``: digests in two alphabets, and ordinary strings made of the words of some texts.

    The ordinary ones are identifiers in several spellings, with and without numbers, and paths and names that hold dates.
    ``sample_rows`` bounds the documents and the digests that are used.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    drawn = docs.sparkSession.range(sample_rows).select(F.explode(F.array(
        digest, F.rtrim(F.base64(F.unhex(digest)), F.lit("=")))).alias("value"), F.lit(True).alias("secret"))
    letters = F.transform(F.split("text", "\\s+"), lambda word: F.regexp_replace(word, "[^A-Za-z]", ""))
    words = docs.limit(sample_rows).select(F.filter(letters, lambda word: F.length(word) > 2).alias("words"))
    pairs = words.select("words", F.posexplode("words").alias("at", "a")).select("at", "a", F.coalesce(F.get("words", F.col("at") + 1), "a").alias("b"))
    number, year = F.pmod(F.hash("a", "at"), F.lit(1000)), 1990 + F.pmod(F.hash("b", "at"), F.lit(50))
    day = F.format_string("%d-%02d-%02d", year, 1 + number % 12, 1 + number % 28)
    forms = [F.concat_ws("_", "a", "b"), F.concat("a", F.initcap("b")), F.col("a"), F.concat_ws("-", "a", "b", number),
             F.concat(F.lit("/"), F.concat_ws("/", "a", "b", year, number)), F.concat_ws("_", "a", day), F.concat(F.initcap("a"), number, F.initcap("b")),
             F.concat_ws("/", F.translate(day, "-", "/"), F.concat_ws("-", "b", "a")), F.concat_ws("_", F.upper("a"), F.upper("b"), number % 10)]
    named = pairs.select(F.get(F.array(*forms), F.col("at") % len(forms)).alias("value"), F.lit(False).alias("secret"))
    return drawn.unionByName(named)


def likelihood_ratios(labelled: DataFrame) -> np.ndarray:
    """For each pair of neighbouring characters, the log ratio of its probability in secrets to that in other strings."""
    pairs = (labelled.where("length(value) > 1")
             .select("secret", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i"), "value")
             .select("secret", F.substr("value", F.col("i"), F.lit(2)).alias("pair")).groupBy("secret", "pair").count())
    place = {c: i for i, c in enumerate(ALPHABET)}
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for row in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect():  # at most two tables of the alphabet's pairs
        counts[int(row["secret"]), place[row["pair"][0]], place[row["pair"][1]]] += row["count"]
    # after a character seldom seen, the next one is judged by how common it is in general
    common = counts.sum(axis=1, keepdims=True) + 0.5
    common /= common.sum(axis=2, keepdims=True)
    steps = np.log((counts + PRIOR_STEPS * common) / (counts.sum(axis=2, keepdims=True) + PRIOR_STEPS))
    return steps[1] - steps[0]


class Scanner:
    """Finds spans ``(start, kind, stop)`` of one text, with ``kind`` as a place in ``KINDS``."""

    def __init__(self, ratios: np.ndarray, margin: float):
        self.ratios, self.margin = ratios.tolist(), margin
        self.place = {c: i for i, c in enumerate(ALPHABET)}
        flags = {"assign": re.ASCII | re.IGNORECASE}
        self.formats = {kind: re.compile(pattern, flags.get(kind, re.ASCII)) for kind, (pattern, _, _) in FORMATS.items()}
        self.strings = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")

    def looks_random(self, value: str) -> bool:
        if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
            return False
        codes = [self.place[c] for c in value]
        return sum(self.ratios[a][b] for a, b in zip(codes, codes[1:])) > self.margin * (len(codes) - 1)

    def scan(self, text: str | None) -> list[tuple[int, int, int]]:
        if not text:
            return []
        kinds = ["assign"] if "=" in text or ":" in text else []
        long = any(len(word) >= 16 for word in text.split())  # no other format holds white space
        if long:
            kinds += ["access"] * ("AKIA" in text) + ["hex"]
        found = []
        for kind in kinds:
            _, group, least = FORMATS[kind]
            found += [(m.start(), KINDS.index(kind), m.end()) for m in self.formats[kind].finditer(text) if len(m[group]) >= least]
        if long:
            found += [(m.start(), KINDS.index("random"), m.end()) for m in self.strings.finditer(text)
                      if self.looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in found)]
        return sorted(found)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, margin: float = MARGIN) -> DataFrame:
    """All secrets of every ``text``: ``doc_id`` and ``spans``, an array of ``(kind, start, stop)`` in code points.

    ``labelled`` trains the models from rows ``(value, secret)``; by default they are made from the texts.  One row per
    input row; null and empty texts have no spans; columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    scanner = Scanner(likelihood_ratios(labelled_strings(docs) if labelled is None else labelled), margin)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": a, "stop": b} for a, kind, b in scanner.scan(text.as_py())]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: int, stop: int>>")


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None, margin: float = MARGIN, mask: str = MASK) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``; overlapping spans become one."""
    ship_package(docs.sparkSession)
    scanner = Scanner(likelihood_ratios(labelled_strings(docs) if labelled is None else labelled), margin)

    def masked(text: str | None) -> str | None:
        out, done = [], 0
        for start, _, stop in scanner.scan(text):
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, stop)
        return "".join(out) + text[done:] if out else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([masked(text.as_py()) for text in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(replace, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of secrets by format, a digest of those spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", *[count(kind) for kind in FORMATS], F.sha2(F.encode(listed(fixed), "UTF-8"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
