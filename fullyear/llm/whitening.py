"""Whitening of embeddings: leading components of their covariance, scaled to unit variance.

The components come from subspace iteration. A block of vectors is multiplied
by the covariance matrix in passes over the data, without forming the matrix.
Between two Rayleigh-Ritz steps a Chebyshev polynomial of the matrix damps all
eigenvalues below the block's smallest one. The iteration ends when the
residuals certify the components.

Entries are rounded down to steps of 1/64, as whole numbers, so that equal
vectors compare exactly; entries beyond 2**34 count as 2**34. Each distinct
vector enters the fit once, however often it occurs.

Rows whose vector is null, or has a null or non-finite entry, are left out,
and so are vectors whose length isn't the commonest one (of equally common
lengths, the longest stays). Repeated rows each give their own result. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fullyear.sources.store import TableStore

STEPS = 64
LARGEST = 2.0**40
BLOCK_ROWS = 8192
#: Width of the iterated block by the number of components, and the polynomial's degree.
BLOCK_WIDTH = 3
DEGREE = 8
#: The most that one filter may favour the largest eigenvalue over the block's smallest.
LARGEST_GAIN = 1e10
LANCZOS_STEPS = 6
MAX_ROUNDS = 200
#: Residuals by eigenvalue: what ends the iteration, and what is certified at least. Rounding
#: errors grow with the largest eigenvalue, so no eigenvalue counts as less than a share of it.
RESIDUAL = 2e-13
CERTIFIED = 1e-11
LEAST_SHARE = 0.05

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of ``size`` entries, and their entries in whole steps."""
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == size)
    entries = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
    entries = entries.astype(np.float64).reshape(-1, size)
    fine = np.isfinite(entries).all(axis=1)
    steps = np.clip(np.floor(STEPS * entries[fine]), -LARGEST, LARGEST)
    return places[fine], steps.astype(np.int64)


def _lowest_eigenvalue(times: Product, size: int, rng: np.random.Generator) -> float:
    """A value that no eigenvalue is likely to lie below, from a few Lanczos steps."""
    basis = [rng.normal(size=size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(LANCZOS_STEPS, size)):
        new = times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ new)
        known = np.array(basis)
        for _ in range(2):
            new = new - known.T @ (known @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(new / beside[-1])
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    values, vectors = np.linalg.eigh(small)
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def _damped(times: Product, block: np.ndarray, image: np.ndarray, values: np.ndarray, low: float) -> np.ndarray:
    """The block after a Chebyshev polynomial that is small from ``low`` to its smallest value."""
    centre, half = (low + values[-1]) / 2, (values[-1] - low) / 2
    top = (values[0] - centre) / half
    gain = top + np.sqrt(top * top - 1)
    degree = int(np.clip(np.log(LARGEST_GAIN) / np.log(gain), 2, DEGREE))
    first = scale = 1 / top
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        new = (times(now) - centre * now) * (2 * following / half) - before * (scale * following)
        before, now, scale = now, new, following
    return now


def leading_components(times: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, their vectors and those times the matrix.

    ``times`` multiplies the matrix by a block of vectors.
    """
    rng = np.random.default_rng(0)
    width = min(size, BLOCK_WIDTH * count)
    low = _lowest_eigenvalue(times, size, rng) if width < size else 0.0
    block = np.linalg.qr(rng.normal(size=(size, width)))[0]
    best = np.inf
    for _ in range(MAX_ROUNDS):
        image = times(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image[:, :count] - block[:, :count] * values[:count], axis=0)
        allowed = np.maximum(values[:count], LEAST_SHARE * values[0])
        residual = (residuals / allowed).max() if values[0] > 0 else 0.0
        if width == size or residual <= RESIDUAL or best / 2 < residual <= CERTIFIED:
            return values[:count], block[:, :count], image[:, :count]
        best = min(best, residual)
        low = min(low, 0.99 * values[-1])
        block = np.linalg.qr(_damped(times, block, image, values, low))[0]
    raise ArithmeticError(f"the components are not certified after {MAX_ROUNDS} rounds")


def _distinct_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Each distinct vector once, packed into blocks of rows: ``n`` and ``rows``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = whole_numbers(batch.column(0), size)[1]
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in steps], pa.binary())], ["x"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.column(0).slice(at, BLOCK_ROWS).to_pylist()
                yield pa.RecordBatch.from_pydict({"n": [len(rows)], "rows": [b"".join(rows)]})

    return vectors.mapInArrow(encode, "x binary").distinct().mapInArrow(pack, "n long, rows binary")


def _sums_by_dimension(blocks: DataFrame, size: int, width: int, kind: str, part: Callable) -> np.ndarray:
    """Sum of ``part``, a matrix of one row per dimension, over all blocks of rows."""
    names = [f"c{i}" for i in range(width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T)], ["d", *names])

    schema = ", ".join(["d long", *(f"{name} {kind}" for name in names)])
    found = blocks.select("rows").mapInArrow(sums, schema).groupBy("d").agg(*[F.sum(c).alias(c) for c in names])
    return found.toPandas().sort_values("d")[names].to_numpy()


def whiten(
    spark: SparkSession,
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 16,
) -> DataFrame:
    """Each vector's coordinates on the leading components, scaled to unit variance.

    One row per vector and component, numbered from 1 by falling variance:
    the id, ``component``, ``n`` (distinct vectors in the fit), ``deviation``
    (squared distance from their mean, times n squared; exact, null beyond
    64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the whitened covariance is from
    the identity). Where a component has no variance, ``whitened`` is null.
    """
    vectors = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    schema = (
        vectors.select(F.col("id").alias(id_column)).schema.add("component", "integer").add("n", "long")
        .add("deviation", "long").add("whitened", "double").add("explained", "double").add("identity_error", "double")
    )
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    if not size:
        return spark.createDataFrame([], schema)
    store = TableStore.new_run(spark, "whitening")
    blocks = store.write(_distinct_vectors(vectors.select("vector"), size), "distinct-vectors")
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return spark.createDataFrame([], schema)
    totals = _sums_by_dimension(blocks, size, 1, "long", lambda x: x.sum(axis=0)[:, None])[:, 0]
    mean = totals / n

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _sums_by_dimension(blocks, size, block.shape[1], "double", part) / n

    squares = _sums_by_dimension(blocks, size, 1, "double", lambda x: ((x - mean) ** 2).sum(axis=0)[:, None])
    all_variance = squares.sum() / n
    variances, axes, images = leading_components(times, size, min(components, size))
    real = variances > 1e-12 * all_variance
    scales = np.where(real, np.sqrt(np.where(real, variances, 1.0)), np.nan)
    covariance = (axes.T @ images / np.outer(scales, scales))[np.ix_(real, real)]
    error = float(np.abs(covariance - np.eye(len(covariance))).max()) if real.any() else 0.0
    explained = np.where(real, variances, 0.0) / all_variance if all_variance else np.zeros(len(real))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(scales)
        for batch in batches:
            places, x = whole_numbers(batch.column(1), size)
            apart = n * x - totals
            exact = (((x - mean) * n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = (x - mean) @ axes / scales
            rows = len(places)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(places, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    pa.array(np.repeat((apart * apart).sum(axis=1), count), mask=np.repeat(~exact, count)),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ],
                schema.names,
            )

    return vectors.mapInArrow(project, schema)
