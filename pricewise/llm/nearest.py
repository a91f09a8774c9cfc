"""Approximate search for the largest inner products by multiprobe hashing.

Vectors are scaled and given one more component, so that the largest inner product becomes the shortest distance.  Each
table projects them on a few normally distributed (2-stable) directions and cuts each direction into cells.  A query
visits cells in the order of their chance to hold a vector as near as its neighbours, until the chances add up to the
wanted recall.  Cells lie together in shelves, which are split when they are large, and each shelf compares its vectors
with the queries that visit it.  Queries that found too few vectors in their cells are compared with all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.session import cut_lineage, ship_package

TABLES = 2
#: Inner bounds of the cells of a direction; projections of unit vectors have a deviation of 1.
BOUNDS = np.array([-0.9, -0.3, 0.3, 0.9])
CELLS = len(BOUNDS) + 1
#: Vectors in a cell, on average; the number of directions grows with the table.
CELL_ROWS = 64
SAMPLE_ROWS = 4096
SHELF_ROWS = 16_384
QUERY_ROWS = 4096
RECALL = 0.97


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null, zero, or hold null or non-finite numbers."""
    v = F.col("embedding").cast("array<double>")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", v.alias("embedding"))
            .where("vec_id is not null and size(embedding) > 0").where(F.coalesce(finite, F.lit(False)))
            .where(F.exists("embedding", lambda x: x != 0)))


class Hashing:
    """The tables: directions, the chance of each cell for a query, and how near each query's neighbours are, from a sample."""

    def __init__(self, sample: np.ndarray, rows: int, longest: float, k: int, recall: float):
        self.longest, self.wanted = longest, 1 - (1 - recall) ** (1 / TABLES)
        self.directions = max(1, round(math.log(max(rows, 2) / CELL_ROWS) / math.log(CELLS)))
        self.planes = np.random.default_rng(11).normal(size=(TABLES, sample.shape[1] + 1, self.directions))
        self.sample, self.rank = self.lifted(sample), max(1, math.ceil(k * len(sample) / rows))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))])

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        steps = np.searchsorted(BOUNDS, self.lifted(vectors) @ self.planes[table])
        return steps @ (CELLS ** np.arange(self.directions))

    def visits(self, queries: np.ndarray, table: int) -> list[np.ndarray]:
        """For each query, the cells to visit."""
        units = np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])
        rank = min(self.rank, len(self.sample) - 1)
        cosine = np.clip(-np.partition(-units @ self.sample.T, rank, axis=1)[:, rank], -1, 1 - 1e-6)[:, None, None]
        # where a direction takes a unit vector with this cosine to the query
        z = (BOUNDS - cosine * (units @ self.planes[table])[:, :, None]) / np.sqrt(1 - cosine ** 2)
        below = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(z / math.sqrt(2)))
        chance = np.diff(below, prepend=0.0, append=1.0, axis=2)
        return [self._likeliest(own) for own in chance]

    def _likeliest(self, chance: np.ndarray) -> np.ndarray:
        """Cells with the wanted chance in all, likeliest first; each direction leaves out beginnings of little chance."""
        cells, whole, spare = np.zeros(1, np.int64), np.ones(1), (1 - self.wanted) / (2 * self.directions)
        for i, steps in enumerate(chance):
            cells = (cells[:, None] + np.arange(CELLS) * CELLS ** i).ravel()
            whole = (whole[:, None] * steps).ravel()
            order = np.argsort(-whole, kind="stable")
            sums = np.cumsum(whole[order])
            least = self.wanted if i == self.directions - 1 else sums[-1] - spare
            order = order[:int(np.searchsorted(sums, least)) + 1]
            cells, whole = cells[order], whole[order]
        return cells


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = RECALL, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner products: ``query_id, rank, vec_id, score``.

    A table with fewer candidates gives all of them.  Both inputs have ``vec_id`` and ``embedding``.  A query isn't its own neighbour.  Ties go to the smaller ``vec_id``;
    repeated rows count once.  Vectors that ``usable_vectors`` leaves out, and those of another length than most, take no
    part.  ``sample_rows`` bounds the vectors from which each query's radius is estimated; all vectors are indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable, asked = usable_vectors(vectors), usable_vectors(queries)
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    most = usable.groupBy(F.size("embedding").alias("length")).agg(
        F.count_distinct("vec_id").alias("rows"), F.sqrt(F.max(squared)).alias("longest")).orderBy(F.desc("rows"), "length").first()
    if most is None:
        return empty
    usable, asked = (x.where(F.size("embedding") == most["length"]) for x in (usable, asked))
    chosen = usable.select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
    sampled = usable.join(F.broadcast(chosen), "vec_id", "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = _matrix(sampled.orderBy("vec_id").select("embedding").toArrow()["embedding"])
    hashing = Hashing(sample, most["rows"], most["longest"], k, recall)
    cells = CELLS ** hashing.directions
    shelves = max(1, min(cells, most["rows"] // SHELF_ROWS))

    def place(batches):
        for batch in batches:
            matrix = _matrix(pa.chunked_array([batch.column("embedding")])) if len(batch) else np.zeros((0, most["length"]))
            for table in range(TABLES):
                cell = hashing.cells(matrix, table)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("embedding"), pa.array(np.full(len(cell), table, np.int32)),
                     pa.array(cell), pa.array((cell * shelves // cells).astype(np.int32))],
                    ["vec_id", "embedding", "tab", "cell", "shelf"])

    def visit(batches):
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                matrix = _matrix(pa.chunked_array([batch.column("embedding")]))
                for table in range(TABLES):
                    rows, shelf, lists = [], [], []
                    for i, chosen in enumerate(hashing.visits(matrix, table)):
                        chosen = np.sort(chosen)
                        own = chosen * shelves // cells
                        for part in np.split(chosen, np.flatnonzero(np.diff(own)) + 1):
                            rows.append(i)
                            shelf.append(int(part[0]) * shelves // cells)
                            lists.append(part)
                    taken = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [taken.column("vec_id"), taken.column("embedding"), pa.array([table] * len(rows), pa.int32()),
                         pa.array(lists, pa.list_(pa.int64())), pa.array(shelf, pa.int32())],
                        ["vec_id", "embedding", "tab", "cells", "shelf"])

    placed = usable.mapInArrow(place, "vec_id long, embedding array<double>, tab int, cell long, shelf int")
    parts = placed.groupBy("tab", "shelf").agg(F.ceil(F.count("*") / SHELF_ROWS).cast("int").alias("parts"))

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(stored):
            stored = stored.sort_by("vec_id")
            matrix, ids, cell = _matrix(stored["embedding"]), stored["vec_id"].to_numpy(), stored["cell"].to_numpy()
            wanted, names, lists = _matrix(asked["embedding"]), asked["vec_id"].to_numpy(), asked["cells"].to_pylist()
            first = -(-asked["shelf"][0].as_py() * cells // shelves)
            for at in range(0, len(wanted), 128):
                scores = wanted[at:at + 128] @ matrix.T
                for i, row in enumerate(scores, at):
                    open_cells = np.full(cells // shelves + 1, lists[i] is None)
                    if lists[i]:
                        open_cells[np.array(lists[i]) - first] = True
                    found = np.flatnonzero(open_cells[cell - first] & (ids != names[i]))
                    if len(found) > k:
                        # repeated ids stand together and take one place, that of their best row
                        tops = np.maximum.reduceat(row[found], np.flatnonzero(np.diff(ids[found], prepend=ids[found[0]] - 1)))
                        least = np.partition(tops, max(0, len(tops) - k))[max(0, len(tops) - k)]
                        found = found[row[found] >= least - 1e-9 * abs(least)]
                    exact = (matrix[found] * wanted[i]).sum(axis=1)  # the same sum for equal vectors, wherever they stand
                    best = np.lexsort((ids[found], -exact))
                    best = best[np.sort(np.unique(ids[found][best], return_index=True)[1])[:k]]
                    out["query_id"].append(np.full(len(best), names[i]))
                    out["vec_id"].append(ids[found][best])
                    out["score"].append(exact[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kind), *out[name]]).astype(kind) for name, kind in kinds.items()})

    def search(visits: DataFrame) -> DataFrame:
        """The best ``k`` of the shelves that the queries visit; shelves with many visitors take them in several groups."""
        groups = visits.groupBy("tab", "shelf").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("groups"))
        sizes = parts.join(groups, ["tab", "shelf"])
        hashed = F.xxhash64("vec_id")
        stored = (placed.join(sizes, ["tab", "shelf"]).withColumn("part", F.pmod(hashed, F.col("parts")).cast("int"))
                  .withColumn("asked", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))))
        asking = (visits.join(sizes, ["tab", "shelf"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .withColumn("asked", F.pmod(hashed, F.col("groups")).cast("int")))
        keys = ["tab", "shelf", "part", "asked"]
        asking = asking.select(*[F.col(name).alias(name) for name in ("vec_id", "embedding", "cells", *keys)])
        stored = stored.select(*[F.col(name).alias(name) for name in ("vec_id", "embedding", "cell", *keys)])
        found = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    everywhere = [F.lit(0).alias("tab"), F.lit(None).cast("array<long>").alias("cells"),
                  F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf")]
    if most["rows"] <= k:
        return search(asked.select("vec_id", "embedding", *everywhere))
    likely = cut_lineage(search(asked.mapInArrow(visit, "vec_id long, embedding array<double>, tab int, cells array<long>, shelf int")))
    full = likely.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = cut_lineage(asked.join(full, "vec_id", "left_anti"))
    if short.isEmpty():
        return likely
    return likely.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
        search(short.select("vec_id", "embedding", *everywhere)))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of those whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors)
