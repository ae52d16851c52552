"""Whitening of embeddings along the principal components of their distinct vectors.

Spark sums up the covariance; its eigenvectors are found by spectral divide and
conquer.  The polar factor of the covariance less a shift has the eigenvalues
1 and -1, for components above and below the shift, so it gives a projector
that splits the space in two.  Each half is split again until single components
remain.  The polar factor comes from the dynamically weighted Halley iteration
in its QR form (QDWH), which needs no more than about six steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.sources.workspace import materialize

#: Whole numbers stand for entries times this.
SCALE = 256
COMPONENTS = 4
#: Below this share of the largest, an eigenvalue is rounding.
_NO_VARIANCE = 1e-13
_ROWS = 4096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues 1 and -1."""
    n = len(a)
    x = a / np.linalg.norm(a)
    #: No singular value of ``x`` that counts is smaller.
    low = np.finfo(float).eps
    converged = False
    while not converged:
        # The step after the bound comes this close is exact to the last digits, as convergence is cubic.
        converged = low > 1 - 1e-6
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))
        x = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(low * (u + v * square) / (1 + w * square), 1.0)
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the components above a shift, and how many there are."""
    n = len(a)
    diagonal = np.sort(np.diag(a))
    best = None
    for shift in (np.median(diagonal), diagonal.mean(), diagonal[[0, -1]].mean(), *(diagonal[1:] + diagonal[:-1]) / 2):
        moved = a - shift * np.eye(n)
        if not moved.any():
            continue
        projector = (polar_factor(moved) + np.eye(n)) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < n:
            continue
        # The projector's range, cleaned by projecting once more; a complete QR adds the other half.
        basis = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((n, above)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        left = np.linalg.norm(basis[:, above:].T @ a @ basis[:, :above])
        if best is None or left < best[0]:
            best = left, basis, above
        if left <= 1e-14 * n * np.linalg.norm(a):
            break
    if best is None:
        # No shift parts them: the eigenvalues agree to the last digits, and any basis will do.
        return np.eye(n), 1
    return best[1:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns."""
    n = len(a)
    off = a - np.diag(np.diag(a))
    if n == 1 or np.linalg.norm(off) <= 1e-16 * np.linalg.norm(a):
        order = np.argsort(-np.diag(a), kind="stable")[:count]
        return np.diag(a)[order], np.eye(n)[:, order]
    basis, above = _split(a)
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        if sum(map(len, values)) < count:
            inside = part.T @ a @ part
            e, v = leading_components((inside + inside.T) / 2, count - sum(map(len, values)))
            values.append(e)
            vectors.append(part @ v)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows a few thousand at a time, with their ``x`` as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``term`` gives for a block of rows: one array a task, added up by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, width):
            total = term(x) if total is None else total + term(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    sums = vectors.mapInArrow(add, f"total array<{kind}>").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("pos").collect()])


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the exact sum of ``(n x - S)^2``; NULL if it needs more than 64 bits."""
    if len(x) and x.shape[1] * (float(n) * np.abs(x).max() + np.abs(sums).max()) ** 2 < 2**62:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(d) if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` from ``vec_id, embedding``.

    One row for each vector and leading component.  Entries are rounded down
    to 1/256 and counted in that unit.  Mean and covariance are those of the
    ``n`` distinct vectors, so copies carry no weight.  ``deviation`` is the
    squared distance from the mean times ``n^2``, ``explained`` the component's
    share of the variance, and ``identity_error`` how far the covariance of the
    whitened distinct vectors is from the identity.

    A vector that is NULL, empty or has NULL or non-finite entries is left
    out, as is one whose length is not the commonest.  Repeated rows each get
    theirs.  Components without variance are left out; if none has any, or
    there are no vectors, the result is empty.  The driver holds one matrix of
    the vectors' length squared.
    """
    spark = vectors.sparkSession
    numbers = F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")))
    sound = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    vectors = vectors.where(F.col("embedding").isNotNull() & sound & (F.size("embedding") > 0)).select("vec_id", numbers.alias("x"))
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    commonest = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if commonest is None:
        return spark.createDataFrame([], schema)
    width = commonest["width"]
    vectors = vectors.where(F.size("x") == width)
    distinct = materialize(spark, vectors.select("x").distinct(), "whitening/distinct")

    totals = _summed(distinct, width, lambda x: np.append(x.sum(0), len(x)), "long")
    sums, n = totals[:-1], int(totals[-1])
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, width, products, "double").reshape(width, width) / n
    values, basis = leading_components((covariance + covariance.T) / 2, components)
    varied = values > _NO_VARIANCE * max(values[0], 0)
    values, basis = values[varied], basis[:, varied]
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    weights = basis / np.sqrt(values)

    def white_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ weights
        return np.vstack([white.T @ white, white.sum(0)])

    white = _summed(distinct, width, white_products, "double").reshape(k + 1, k) / n
    error = float(np.abs(white[:k] - np.outer(white[k], white[k]) - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, width):
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(rows)),
                pa.array(((x - mean) @ weights).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(transform, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
