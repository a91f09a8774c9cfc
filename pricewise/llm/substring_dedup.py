"""Removal of passages that already stand in an earlier document.

Every run of ``window`` words is an edge of a De Bruijn graph: equal runs are one edge with several coordinates (document,
word).  Edges that lie in one document only cannot be removed and never enter the graph; they are recognised by anchors,
the smallest short word sequence of each run, of which a fifth as many exist.  Two edges follow each other without a
branch when every coordinate of the first, moved by one word, is a coordinate of the second.  Such chains compact into
paths, and only a path's first edge is joined back to its coordinates, which gives whole repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.wordhash import Words, sequence_hashes, window_minima, word_slices
from pricewise.session import ship_package

WINDOW = 13
ANCHOR = 5
#: Word places of a text are below this; the bits above tell apart texts that share a document id.
PLACES = 1 << 32


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Cut every run of ``window`` words that also begins in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by one space) and ``removed`` (array of
    start and end words).  Runs are judged on the input texts, not on what is left.  A null or empty text has no words.
    Rows without an id are never cut and never a source.  Equal rows get equal results.
    """
    ship_package(docs.sparkSession)
    named = docs.where("doc_id is not null").select("doc_id", "text")
    texts = named.repartition("doc_id")

    digests = named.where("text is not null").select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (digests.join(first.where("first < last"), "digest").where("doc_id > first")
              .select("doc_id", F.lit(None).cast("long").alias("anchor"), F.lit(True).alias("copy")))

    # both uses of anchors, of edges and of texts read the same exchange
    anchors = (named.mapInArrow(_anchors(window, anchor), "anchor long, doc_id long")
               .where("anchor is not null and doc_id is not null").repartition("anchor"))
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    repeated = anchors.join(shared, "anchor").select("doc_id", "anchor", F.lit(False).alias("copy"))
    marks = repeated.unionByName(copies).groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"), F.max("copy").alias("copy"))

    edges = (texts.join(marks, "doc_id").where("not copy").select("doc_id", "text", "anchors")
             .mapInArrow(_edges(window, anchor), "edge long, doc_id long, place long")
             .where("edge is not null and doc_id is not null").repartition("edge"))
    spans = repeated_spans(edges, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    whole = copies.select("doc_id").distinct()
    judged = texts.join(spans, "doc_id", "left").join(whole.withColumn("copy", F.lit(True)), "doc_id", "left")
    nameless = docs.where("doc_id is null").select(
        "doc_id", "text", F.lit(None).cast(judged.schema["spans"].dataType).alias("spans"), F.lit(None).cast("boolean").alias("copy"))
    return judged.unionByName(nameless).mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string, "
                      "removed array<struct<start: long, stop: long>>")


def repeated_spans(edges: DataFrame, window: int) -> DataFrame:
    """Spans ``(doc_id, start, stop)`` whose every edge also lies in a document with a smaller id.

    ``edges`` has a row ``(edge, doc_id, place)`` for each coordinate.  An edge's fingerprints ``here`` and ``next``
    stand for the set of its coordinates and for that set moved by one word.  Repeated rows count once, as two equal
    coordinates would cancel each other out of a fingerprint.
    """
    edges = edges.select("edge", "doc_id", "place").distinct()
    shared = (edges.groupBy("edge")
              .agg(F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last"),
                   F.bit_xor(F.xxhash64("doc_id", "place")).alias("here"),
                   F.bit_xor(F.xxhash64("doc_id", F.col("place") + 1)).alias("next"))
              .where("source.doc_id < last")
              .select("edge", F.col("source.doc_id").alias("source"), F.col("source.place").alias("at"), "here", "next"))
    along = Window.partitionBy("source").orderBy("at")
    paths = (shared.withColumn("begins", F.coalesce(F.lag("next").over(along) != F.col("here"), F.lit(True)))
             .withColumn("path", F.sum(F.col("begins").cast("long")).over(along))
             .groupBy("source", "path").agg(F.min_by("edge", "at").alias("edge"), F.count("*").alias("length")))
    return (edges.join(paths.select("edge", "source", "length"), "edge").where("doc_id > source")
            .select("doc_id", F.col("place").alias("start"), (F.col("place") + F.col("length") + window - 1).alias("stop")))


def _runs(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs within one text: their first word, their text's place in the slice, and the place and hash of their anchor."""
    owners = words.owners()
    last = len(owners) - window + 1
    if last <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    runs = np.flatnonzero(owners[:last] == owners[window - 1:])
    hashes = sequence_hashes(words.hashes, anchor)
    places = window_minima(hashes, window - anchor + 1)[runs]
    return runs, owners[runs], places, hashes[places]


def _anchors(window: int, anchor: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in word_slices(batch.column("text")):
                _, owners, places, hashes = _runs(words, window, anchor)
                new = np.ones(len(places), dtype=bool)
                new[1:] = places[1:] != places[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[new].view(np.int64)), pa.array(ids[words.rows.start + owners[new]])],
                    ["anchor", "doc_id"])
    return anchors


def _text_tag(words: Words, i: int) -> int:
    """Bits above every word place that differ between texts of one document id."""
    own = words.hashes[words.firsts[i]:words.firsts[i + 1]]
    return (int(np.bitwise_xor.reduce(own * (np.arange(len(own), dtype=np.uint64) * np.uint64(2) + np.uint64(1)))) & 0xFFFF) * PLACES


def _edges(window: int, anchor: int):
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            lists = batch.column("anchors")
            for words in word_slices(batch.column("text")):
                runs, owners, _, hashes = _runs(words, window, anchor)
                bounds = np.searchsorted(owners, np.arange(len(words.rows) + 1))
                keep = np.zeros(len(runs), dtype=bool)
                tags = np.zeros(len(words.rows), dtype=np.int64)
                for i, row in enumerate(words.rows):
                    part = slice(bounds[i], bounds[i + 1])
                    keep[part] = np.isin(hashes[part].view(np.int64), lists[row].values.to_numpy(zero_copy_only=False))
                    tags[i] = _text_tag(words, i)
                runs, owners = runs[keep], owners[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sequence_hashes(words.hashes, window)[runs].view(np.int64)),
                     pa.array(ids[words.rows.start + owners]), pa.array(runs - words.firsts[owners] + tags[owners])],
                    ["edge", "doc_id", "place"])
    return edges


def _cut(window: int):
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, copies = batch.column("spans"), batch.column("copy")
            for words in word_slices(batch.column("text")):
                out = {"n_words": [], "n_removed": [], "kept_text": [], "removed": []}
                for i, row in enumerate(words.rows):
                    low, high = words.firsts[i], words.firsts[i + 1]
                    n = int(high - low)
                    cover = np.zeros(n + 1, dtype=np.int64)
                    if copies[row].is_valid and n >= window:
                        cover[[0, n]] = 1, -1
                    elif spans[row].is_valid:
                        tag = _text_tag(words, i)
                        start, stop = (x.to_numpy() - tag for x in spans[row].values.flatten())
                        own = (start >= 0) & (stop <= n)
                        np.add.at(cover, start[own], 1)
                        np.add.at(cover, stop[own], -1)
                    gone = np.cumsum(cover) > 0
                    edges = np.flatnonzero(np.diff(gone, prepend=False))
                    out["n_words"].append(n)
                    out["n_removed"].append(int(gone.sum()))
                    out["removed"].append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept = np.flatnonzero(~gone[:n]) + low
                    data = words.data
                    out["kept_text"].append(b" ".join(
                        [data[a:b].tobytes() for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.rows.start, len(words.rows)), pa.array(out["n_words"], pa.int64()),
                     pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.binary()).cast(pa.string()),
                     pa.array(out["removed"], span_type)], ["doc_id", "n_words", "n_removed", "kept_text", "removed"])
    return cut


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its word count, the words cut as repeated passages, and a digest of what is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
