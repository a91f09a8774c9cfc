"""Packing of tokenised documents into training sequences of bounded length.

Only documents longer than a sequence are cut.  Pieces are dealt at random into groups of a fixed size, and each group is
packed on its own by vector best-fit: largest pieces first, each into the open sequence whose weighted free capacities
(tokens, documents, attention cost) are left smallest, or into a new one.  A group wastes at most its last sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.token_ids import document_ids, text_slices
from pricewise.session import scratch_path, ship_package

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 8192
#: Weights of free tokens, free document places and free attention cost, each as a share of its capacity.
WEIGHTS = (1.0, 0.05, 0.05)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_OF_DOCUMENT, most: int = SEQUENCE_TOKENS,
                 keep_ids: bool = True) -> DataFrame:
    """The token ids of every ``text`` and ``end_id``, cut after each ``most`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, ``ids``: little-endian unsigned 32-bit
    numbers, of which ``ids_crc32`` is the checksum.  Null and empty texts consist of ``end_id`` alone; equal rows give equal
    pieces.
    """
    ship_package(docs.sparkSession)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if keep_ids else "")
    return docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_file, end_id, most, keep_ids), columns)


def _cut(tokenizer_file: str, end_id: int, most: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                ids, bounds = document_ids(texts, tokenizer_file, end_id)
                pieces = -(-np.diff(bounds) // most)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]
                begins = bounds[owner] + piece * most
                lengths = np.minimum(begins + most, bounds[owner + 1]) - begins
                data = memoryview(ids.astype("<u4").tobytes())
                own = [data[a:b] for a, b in zip((4 * begins).tolist(), (4 * (begins + lengths)).tolist())]
                columns = {"doc_id": batch.column("doc_id").slice(at, len(texts)).cast(pa.int64()).take(pa.array(owner)),
                           "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * most), "length": pa.array(lengths),
                           "ids_crc32": pa.array(list(map(zlib.crc32, own)), pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array(list(map(bytes, own)), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
    return cut


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; pieces must fit into an empty sequence."""
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacity
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, used, count = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64), 0
    first = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = free[first:count] - needs[i]
        score = np.where((left >= -1e-9).all(axis=1), (left * left) @ weights, np.inf)
        best = int(score.argmin()) + first if len(score) else count
        if best == count or score[best - first] == np.inf:
            best, count = count, count + 1
            free[best] = 1.0
        free[best] -= needs[i]
        sequence[i], offset[i] = best, used[best]
        used[best] += lengths[i]
        while first < count and free[first, 0] < 0.5 / capacity[0]:
            first += 1
    return sequence, offset


def pack(pieces: DataFrame, most_tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None,
         most_attention: int | None = None, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there, without gaps, within all capacities.

    ``pieces`` has a ``length``; its other columns stay, but for any ``sequence_id`` and ``offset``.  ``most_attention`` bounds
    the sum of squared lengths.  Without bounds of their own, documents and attention cost can't exceed what the tokens
    allow.  The pieces are written to the shared folder once, so that packing handles nothing but their lengths.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    capacity = np.array([most_tokens, most_documents or most_tokens, most_attention or most_tokens ** 2], dtype=float)
    path = scratch_path(spark, "pieces")
    pieces.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("own")).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = max(1, round(stored.count() / group_pieces))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(np.int64), capacity, np.array(WEIGHTS))
        return pd.DataFrame({"number": rows["number"], "sequence_id": rows["packing"] * 2 ** 32 + sequence, "offset": offset})

    placed = (stored.select("number", "own.length", F.pmod(F.xxhash64("number"), F.lit(groups)).alias("packing"))
              .groupBy("packing").applyInPandas(place, "number long, sequence_id long, offset long"))
    kept = [F.col(f"own.`{name}`") for name in pieces.columns if name not in ("sequence_id", "offset")]
    return stored.join(placed, "number").select(*kept, "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with a checksum of its tokens and its place in a training sequence."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(token_pieces(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False))
