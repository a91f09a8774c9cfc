"""Whitening of embeddings: uncorrelated components of variance 1, most important ones first.

Spark gathers the covariance; its eigenvectors come from a float32 solution that matrix products in double precision refine
(Ogita and Aishima), which costs less than a solution in double precision for wide vectors and ends as exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import scratch_path, ship_package

#: Vectors are rounded down to multiples of 1 / STEPS, so that equal ones can be told exactly.
STEPS = 256
COMPONENTS = 4
LARGEST_LONG = float(2 ** 63)


@dataclass
class Fit:
    """Number, sums and whitening of the distinct vectors; ``axes`` has one scaled eigenvector per column."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def refined_eigenvectors(matrix: np.ndarray, most_steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, in double precision.

    Each step corrects the vectors by two matrix products.  Values too close for the correction to tell their vectors apart
    form clusters; a small eigenproblem within the space of each cluster turns its vectors into place.
    """
    size = np.abs(matrix).max() or 1.0
    a = matrix / size
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(most_steps):
        lack = np.eye(len(a)) - vectors.T @ vectors
        turned = vectors.T @ a @ vectors
        values = np.diag(turned) / (1 - np.diag(lack))
        off = turned - np.diag(values)
        near = 2 * (np.linalg.norm(off, 2) + np.linalg.norm(a, 2) * np.linalg.norm(lack, 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        vectors = vectors + vectors @ change
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
            if len(cluster) > 1:
                basis = np.linalg.qr(vectors[:, cluster])[0]
                middle = values[cluster].mean()
                vectors[:, cluster] = basis @ np.linalg.eigh(basis.T @ (a @ basis - middle * basis))[1]
        if np.abs(change).max() < 1e-15:
            break
    vectors = vectors @ (1.5 * np.eye(len(a)) - 0.5 * vectors.T @ vectors)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``steps``: each entry in whole steps of 1 / ``STEPS``, rounded down.

    Rows are dropped whose vector is null or empty, holds null, NaN or infinite entries, or entries whose steps no 64-bit
    number can hold, and rows whose vector has another length than most (of two equally frequent lengths the larger counts).
    """
    scaled = F.transform(column, lambda c: c.cast("double") * STEPS)
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST_LONG, F.lit(False)))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(fits)
    usual = rows.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length")).alias("length"))
    length = usual.first()["length"] or 0
    return rows.where(F.size(column) == length).withColumn("steps", F.transform(scaled, lambda c: F.floor(c).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` returns for some of them: one number per place, whatever their number."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                own = part(_matrix(batch.column("steps").slice(at, 4096)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = table.select("steps").mapInArrow(sums, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows), np.int64 if kind == "long" else np.float64)
    out[[row["place"] for row in rows]] = [row["value"] for row in rows]
    return out


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Whitening of a table of distinct ``steps``, each counted once; None for an empty table.

    Components without variance get axes of NaN.
    """
    ship_package(distinct.sparkSession)
    counted = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, "double").reshape(len(sums), -1) / n
    values, vectors = refined_eigenvectors((covariance + covariance.T) / 2)
    total = np.trace(covariance)
    values, vectors = values[:components], vectors[:, :components]
    real = values > 1e-12 * total
    axes = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), np.nan)
    found = Fit(n, sums, axes, values / total if total else np.zeros(len(values)))
    if real.any():
        kept = axes[:, real]

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ kept
            return np.vstack([white.T @ white, white.sum(axis=0)])

        sums_of = _summed(distinct, whitened_products, "double").reshape(-1, kept.shape[1])
        rest = sums_of[-1] / n
        found.identity_error = float(np.abs(sums_of[:-1] / n - np.outer(rest, rest) - np.eye(len(rest))).max())
    return found


OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, found: Fit) -> DataFrame:
    """One row per vector of ``vec_id, steps`` and component, numbered from 1.

    ``deviation`` is the squared distance from the mean times ``n`` squared, an exact whole number, or null where no 64-bit
    number holds it.  ``whitened`` is null for components without variance.  Repeated rows give repeated results.
    """
    ship_package(rows.sparkSession)
    components, names = found.axes.shape[1], [column.split()[0] for column in OUTPUT.split(", ")]

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = _matrix(part.column("steps"))
                white = (x - found.mean) @ found.axes
                apart = found.n * x - found.sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 0.999 * LARGEST_LONG
                deviation = pa.array((apart * apart).sum(axis=1).repeat(components), mask=~fits.repeat(components))
                n = len(x) * components
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(np.arange(len(x)).repeat(components))),
                    pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(x))), pa.array(np.full(n, found.n)),
                    deviation, pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(found.explained, len(x))),
                    pa.array([found.identity_error] * n, pa.float64())], names)

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "steps").mapInArrow(
        whitened, OUTPUT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every usable embedding; fitted to all distinct ones."""
    rows = steps(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    path = scratch_path(spark, "distinct-vectors")
    rows.select("steps").distinct().write.parquet(path)
    found = fit(spark.read.parquet(path))
    if found is None:
        return spark.createDataFrame([], OUTPUT)
    return whiten(rows, found)
