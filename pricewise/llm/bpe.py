"""Byte-level BPE: texts to token ids and back.

The bytes of a word start as single pieces, and a fold merges the neighbouring pair of the lowest rank until no pair has
a rank.  Ranks are looked up in a literal table of small maps.  The fold encodes the frequent words of a corpus, which
make up most of its texts; tasks merge the others as they meet them, by the same ranks.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import ship_package

#: How texts are cut into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BUCKETS = 1 << 14
SAMPLE_ROWS = 2000
FREQUENT_WORDS = 20_000
CACHED_WORDS = 600_000
#: Longer words are merged with a heap instead of a fold, whose work grows with the square of the length.
FOLDED_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _hex(column: Column) -> Column:
    return F.lower(F.hex(column))


def rank_table(ranks: dict[bytes, int]) -> Column:
    """A literal array of maps from hexadecimal token bytes to ranks, placed by checksum."""
    table: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        key = token.hex()
        table[zlib.crc32(key.encode()) % BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(table)), "array<map<string, int>>")


def merged_ids(word: Column, table: Column) -> Column:
    """The token ids of one binary word of up to ``FOLDED_BYTES`` bytes, by a fold over its possible merges."""
    def rank(tables: Column, piece: Column) -> Column:
        return F.try_element_at(F.get(tables, (F.crc32(piece.cast("binary")) % BUCKETS).cast("int")), piece)

    def fold(tables: Column) -> Column:
        digits = _hex(word)
        single = F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda i: F.substr(digits, 2 * i + 1, F.lit(2)))

        def merge(pieces: Column, _: Column) -> Column:
            pairs = F.transform(F.slice(pieces, 2, F.size(pieces)), lambda right, i: F.struct(
                rank(tables, F.concat(F.get(pieces, i), right)).alias("rank"), i.alias("i")))
            best = F.array_min(F.filter(pairs, lambda pair: pair["rank"].isNotNull()))
            return F.element_at(F.transform(F.array(best), lambda b: F.when(b.isNull(), pieces).otherwise(F.concat(
                F.slice(pieces, 1, b["i"]), F.array(F.concat(F.get(pieces, b["i"]), F.get(pieces, b["i"] + 1))),
                F.slice(pieces, b["i"] + 3, F.size(pieces))))), 1)

        pieces = F.aggregate(F.sequence(F.lit(1), F.length(word)), single, merge)
        return F.transform(pieces, lambda piece: rank(tables, piece))

    return F.element_at(F.transform(F.array(table), fold), 1)


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a word of any length, with the open pairs in a heap."""
    stop = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        if a >= 0 and stop[a] < len(word):
            end = stop[stop[a]]
            if (rank := ranks.get(word[a:end])) is not None:
                heapq.heappush(heap, (rank, a, end))

    for a in range(len(word)):
        offer(a)
    while heap:
        _, a, end = heapq.heappop(heap)
        middle = stop[a]
        if middle <= a or middle >= len(word) or stop[middle] != end:
            continue
        stop[a], stop[middle] = end, -1
        if end < len(word):
            before[end] = a
        offer(before[a])
        offer(a)
    out, a = [], 0
    while a < len(word):
        out.append(ranks[word[a:stop[a]]])
        a = stop[a]
    return out


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``ids`` for every row ``word`` (a string that is not empty); other columns stay."""
    @F.pandas_udf("array<int>")
    def long_ids(column: pd.Series) -> pd.Series:
        return column.map(lambda word: merge_long(word.encode(), ranks))

    data = F.encode("word", "UTF-8")
    short = words.where(F.length(data) <= FOLDED_BYTES)
    long = words.where(F.length(data) > FOLDED_BYTES)
    return short.withColumn("ids", merged_ids(data, rank_table(ranks))).unionByName(long.withColumn("ids", long_ids("word")))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = F.split(F.lit(",".join(token.hex() for token in tokens)), ",")
    return F.element_at(F.transform(F.array(table), lambda t: F.unhex(F.array_join(F.transform(ids, lambda i: F.get(t, i)), ""))), 1)


def frequent_words(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, most: int = FREQUENT_WORDS) -> DataFrame:
    """The most frequent words of some texts: column ``word``, at most ``most`` rows from ``sample_rows`` texts."""
    return (docs.limit(sample_rows).select(F.explode(F.regexp_extract_all("text", F.lit(f"(?U){SPLIT}"), F.lit(0))).alias("word"))
            .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).select("word"))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every ``text``: ``doc_id`` and ``ids``.

    One row per input row; null and empty texts have no ids; other columns are ignored.  Codes of frequent words are
    prepared by the fold and sent to every task; a task merges each other word once.
    """
    ship_package(docs.sparkSession)
    coded = encode_words(frequent_words(docs), ranks).select("word", "ids").toArrow()  # bounded by FREQUENT_WORDS
    frequent = dict(zip(coded["word"].to_pylist(), coded["ids"].to_pylist()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT).findall
        known = dict(frequent)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                if len(known) > CACHED_WORDS:
                    known = dict(frequent)
                flat, bounds = [], [0]
                for text in part.column("text").to_pylist():
                    for word in split(text or ""):
                        ids = known.get(word)
                        if ids is None:
                            ids = known[word] = merge_long(word.encode(), ranks)
                        flat += ids
                    bounds.append(len(flat))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(np.array(flat, dtype=np.int32)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its number of tokens, a digest of their ids, and a digest of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
