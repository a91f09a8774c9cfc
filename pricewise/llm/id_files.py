"""Compressed files of token ids: whole corpora in the order of their documents, written and read in parallel.

A dataset consists of shards, one for each range of document ids.  A row of it is one block of ``id_coder`` with its place
in the shard and the documents that it holds ids of, so blocks can be read alone and in any order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm import id_coder
from pricewise.llm.token_ids import document_ids, text_slices
from pricewise.session import scratch_path, ship_package

END_OF_DOCUMENT = 2
#: Text bytes that are encoded at a time; a word is looked up once in them.
TEXT_BYTES = 20_000_000
BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_starts", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("block", pa.binary())])
BLOCK_COLUMNS = ("shard int, first long, n_ids long, doc_ids array<long>, doc_starts array<long>, doc_sizes array<long>, "
                 "block binary")
PART_SCHEMA = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                         ("at", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64())])
PART_COLUMNS = "shard int, start long, doc_id long, n_tokens long, at long, ids binary, ids_crc32 long"


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of every ``text`` and ``end_id`` after each, in ascending order of ``doc_id``.

    Rows without an id come first; rows with equal ids stay together, in an order that follows from their texts.  Null and
    empty texts consist of ``end_id`` alone.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    order = ["doc_id", "text_hash"]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).repartitionByRange(*order)
     .sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(_blocks(tokenizer_file, end_id), BLOCK_COLUMNS).write.parquet(path))


def _blocks(tokenizer_file: str, end_id: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, full = TaskContext.get().partitionId(), id_coder.BLOCK_IDS * id_coder.BLOCKS_AT_ONCE
        ids, docs, starts, sizes = [], [], [], []
        first = waiting = 0  # ids written, and ids that wait

        def coded(last: bool) -> pa.RecordBatch:
            """Blocks of the waiting ids; unless they are the last ones, a rest too short for a block waits on."""
            nonlocal first, waiting
            everything = np.concatenate(ids)
            cut = waiting if last else waiting - waiting % id_coder.BLOCK_IDS
            begins = np.arange(0, cut, id_coder.BLOCK_IDS)
            data = id_coder.encode([everything[at:at + id_coder.BLOCK_IDS][:cut - at] for at in begins])
            own = [np.concatenate(x) for x in (docs, starts, sizes)]
            lengths = np.minimum(cut - begins, id_coder.BLOCK_IDS)
            stops = own[1].astype(np.int64) + own[2]
            froms = np.searchsorted(stops, first + begins, side="right")
            tos = np.searchsorted(own[1], first + begins + lengths, side="left")
            lists = [[x[a:b] for a, b in zip(froms, tos)] for x in own]
            out = pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(data), pa.int32()), pa.array(first + begins), pa.array(lengths)]
                + [pa.array([part.tolist() if part.dtype == object else part for part in x], pa.list_(pa.int64())) for x in lists]
                + [pa.array(data, pa.binary())], schema=BLOCK_SCHEMA)
            first, waiting = first + cut, waiting - cut
            left = np.searchsorted(stops, first, side="right")
            ids[:] = [everything[cut:]]
            for kept, x in zip((docs, starts, sizes), own):
                kept[:] = [x[left:]]
            return out

        for batch in batches:
            for at, texts in text_slices(batch.column("text"), TEXT_BYTES):
                new, bounds = document_ids(texts, tokenizer_file, end_id)
                ids.append(new)
                docs.append(np.array(batch.column("doc_id").slice(at, len(texts)).to_pylist(), dtype=object))
                starts.append(first + waiting + bounds[:-1])
                sizes.append(np.diff(bounds))
                waiting += len(new)
                if waiting >= full:
                    yield coded(last=False)
        if waiting:
            yield coded(last=True)
    return blocks


def _document_parts(keep_ids: bool):
    """The ids of each document, or their checksum, from decoded blocks.

    Where a document goes on in blocks that are not at hand, its part of the ids is returned in any case.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), id_coder.BLOCKS_AT_ONCE):
                yield from _parts_of(batch.slice(at, id_coder.BLOCKS_AT_ONCE), keep_ids)
    return parts


def _parts_of(blocks: pa.RecordBatch, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    shard, first, size = (blocks.column(name).to_numpy() for name in ("shard", "first", "n_ids"))
    ids = id_coder.decode(blocks.column("block").to_pylist())
    follows = (shard[1:] == shard[:-1]) & (first[1:] == first[:-1] + size[:-1])
    cuts = [0, *(np.flatnonzero(~follows) + 1).tolist(), len(blocks)]
    for a, b in zip(cuts, cuts[1:]):  # blocks without a gap between them
        data = memoryview(np.concatenate(ids[a:b]).astype("<u4").tobytes())
        begin, end = int(first[a]), int(first[b - 1] + size[b - 1])
        run = blocks.slice(a, b - a)
        starts = run.column("doc_starts").flatten().to_numpy()
        own = np.flatnonzero(np.diff(starts, prepend=-1))  # a document stands in every block that has ids of it
        starts, sizes = starts[own], run.column("doc_sizes").flatten().to_numpy()[own]
        rows = [data[4 * max(s - begin, 0):4 * min(s + n - begin, end - begin)] for s, n in zip(starts.tolist(), sizes.tolist())]
        whole = (starts >= begin) & (starts + sizes <= end)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(own), shard[a], np.int32)), pa.array(starts), run.column("doc_ids").flatten().take(pa.array(own)),
            pa.array(sizes), pa.array(np.maximum(starts, begin)),
            pa.array([None if done and not keep_ids else bytes(row) for row, done in zip(rows, whole)], pa.binary()),
            pa.array([zlib.crc32(row) if done else None for row, done in zip(rows, whole)], pa.int64())], schema=PART_SCHEMA)


def read_ids(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents of a dataset of ``write_ids``: ``doc_id, start, n_tokens, ids_crc32`` and their ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` holds little-endian unsigned 32-bit numbers; without
    ``keep_ids`` it is left out.  A damaged block ends the job with an error.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    ends = blocks.groupBy("shard").agg(F.max(F.col("first") + F.col("n_ids")).alias("ids_in_shard"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = ends.select("shard", F.coalesce(F.sum("ids_in_shard").over(before), F.lit(0)).alias("ids_before"))
    joined = F.aggregate(F.array_sort(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("at", "ids")))),
                         F.lit(b""), lambda done, part: F.concat(done, part.ids))
    docs = (blocks.mapInArrow(_document_parts(keep_ids), PART_COLUMNS).groupBy("shard", "start", "doc_id", "n_tokens")
            .agg(F.max("ids_crc32").alias("ids_crc32"), joined.alias("ids")).join(shards, "shard"))
    out = docs.select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens",
                      F.coalesce("ids_crc32", F.crc32("ids")).alias("ids_crc32"), "ids")
    return out if keep_ids else out.drop("ids")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files that this job writes."""
    path = scratch_path(spark, "token-ids")
    write_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
              os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_ids(spark, path, keep_ids=False)
