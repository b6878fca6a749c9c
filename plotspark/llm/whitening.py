"""Whitening of embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  A block of
directions is multiplied by the covariance matrix again and again, combined by
the recurrence of the Chebyshev polynomials: these stay small on the interval
that holds the unwanted eigenvalues and grow fast above it.  After each filter
the block is made orthonormal (QR), and the small matrix of its products
(Rayleigh-Ritz) gives eigenvalues and directions.  Their residuals certify the
result; until they do, the next filter runs.

Spark does every multiplication as one pass over the vectors.  The covariance
matrix itself is never built: tasks return sums as large as the block, so the
driver holds a few numbers per dimension however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table, stored
from plotspark.session import ensure_importable

SCALE = 256
COMPONENTS = 4
# Further directions in the block; the more there are, the faster the filter converges.
GUARDS = 28
# Most that one filter may enlarge a direction, as a power of e: beyond that, rounding would hide the others.
GROWTH = 20.0
# Largest angle between a component and the true one, by the bound residual / gap.
ANGLE = 1e-12
# Residuals below this share of the largest eigenvalue are rounding errors.
ROUNDING = 1e-14
# The largest whole number that a double and a long both hold.
LARGEST = float(2**63 - 1024)
WIDTHS = (np.int8, np.int16, np.int32, np.int64)


@dataclass
class Whitening:
    """What ``fit`` learns: ``n`` vectors with ``sums`` per dimension, components as columns, and their eigenvalues."""

    n: int
    sums: list[int]
    trace: float
    components: np.ndarray
    eigenvalues: np.ndarray

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def whole(lists: pa.ListArray, scale: int) -> list[np.ndarray]:
    """Every vector as ``floor(scale * x)`` per entry, without the zeros at its end."""
    numbers = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    numbers = np.clip(numbers, -LARGEST, LARGEST).astype(np.int64)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return [np.trim_zeros(row, "b") for row in np.split(numbers, ends[:-1])] if len(ends) else []


def packed(row: np.ndarray) -> bytes:
    """The vector in the narrowest integers that hold it, behind a byte that names their width."""
    width = next(i for i, kind in enumerate(WIDTHS)
                 if not len(row) or (row.min() >= np.iinfo(kind).min and row.max() <= np.iinfo(kind).max))
    return bytes([width]) + row.astype(WIDTHS[width]).tobytes()


def table_of(rows: list[np.ndarray], dimensions: int) -> np.ndarray:
    """The vectors as rows of one table, short ones filled up with zeros."""
    table = np.zeros((len(rows), dimensions), np.int64)
    for place, row in zip(table, rows):
        place[:len(row)] = row
    return table


def unpacked(vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
    """A table of packed vectors, as wide as the longest if no width is given."""
    rows = vectors.to_pylist()
    if len({(len(row), row[0]) for row in rows}) == 1:
        table = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)[:, 1:]
        table = np.ascontiguousarray(table).view(WIDTHS[rows[0][0]]).astype(np.int64)
        if dimensions in (None, table.shape[1]):
            return table
    found = [np.frombuffer(row, WIDTHS[row[0]], offset=1) for row in rows]
    return table_of(found, max(map(len, found), default=0) if dimensions is None else dimensions)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and has finite entries only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), "embedding")


def distinct_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vector``, each different vector of whole numbers once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([packed(row) for row in whole(batch.column(0), scale)], pa.binary())], names=["vector"])

    return vectors.select("embedding").mapInArrow(run, "vector binary").distinct()


def _moments(vectors: DataFrame) -> tuple[int, list[int], float]:
    """Number of vectors, exact sums per dimension, and the sum of all variances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = unpacked(batch.column(0))
            if np.abs(table.astype(np.float64)).max(initial=0) ** 2 * len(table) >= 2**62:
                table = table.astype(object)
            sums, squares = table.sum(0).tolist(), (table * table).sum(0).tolist()
            places = [-1, *range(len(sums))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int32()), pa.array(map(str, [len(table), *sums]), pa.string()),
                 pa.array(map(str, [0, *squares]), pa.string())], names=["place", "total", "squares"])

    whole_number = "sum(cast({} as decimal(38, 0)))"
    rows = (vectors.mapInArrow(run, "place int, total string, squares string").groupBy("place")
            .agg(F.expr(whole_number.format("total")).alias("total"), F.expr(whole_number.format("squares")).alias("squares"))
            .orderBy("place").collect())
    if not rows:
        return 0, [], 0.0
    n, sums = int(rows[0].total), [int(r.total) for r in rows[1:]]
    spread = sum(n * int(r.squares) - s * s for r, s in zip(rows[1:], sums))
    return n, sums, float(Fraction(spread, n * n))


def _product(vectors: DataFrame, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The sum over all vectors, less their mean, of ``x (x · q)`` for every column ``q`` of ``block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for batch in batches:
            centred = unpacked(batch.column(0), len(mean)) - mean
            total += centred.T @ (centred @ block)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())],
                                             names=["place", "row"])

    entries = vectors.mapInArrow(run, "place int, row array<double>").select("place", F.posexplode("row"))
    found = np.zeros_like(block)
    for place, column, value in entries.groupBy("place", "pos").agg(F.sum("col")).collect():
        found[place, column] = value
    return found


def leading_eigenpairs(apply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int,
                       guards: int = GUARDS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    ``apply`` multiplies the matrix with a block of columns.  Where a filter
    hardly helps, because more eigenvalues lie close together than the block
    has columns, the block doubles; once it spans all dimensions the result is
    exact.
    """
    rng = np.random.default_rng(0)
    width = min(dimensions, wanted + guards)
    block = np.linalg.qr(rng.standard_normal((dimensions, width)))[0]
    last = np.inf
    while True:
        image = apply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        gaps = np.abs(np.diff(values, append=0.0))[:wanted]
        gaps = np.minimum(gaps, np.r_[np.inf, gaps[:-1]])
        certified = (residuals <= ANGLE * gaps) | (residuals <= ROUNDING * values[0])
        if certified.all() or width == dimensions:
            return values[:wanted], block[:, :wanted]
        if residuals.max() > last / 10:
            if residuals.max() <= 100 * ROUNDING * values[0]:
                return values[:wanted], block[:, :wanted]
            more = rng.standard_normal((dimensions, min(dimensions, 2 * width) - width))
            width += more.shape[1]
            block, last = np.linalg.qr(np.hstack([block, more]))[0], np.inf
            continue
        last = residuals.max()
        # Chebyshev polynomials of the matrix, mapped so that [0, edge] becomes [-1, 1].
        half = max(values[-1], ROUNDING * values[0]) / 2
        degree = int(np.clip(GROWTH / np.arccosh(max(values[0] / half - 1, 1.01)), 2, 12))
        before, now = block, image / half - block
        for _ in range(degree - 1):
            before, now = now, 2 * (apply(now) / half - now) - before
            size = np.linalg.norm(now, axis=0)
            before, now = before / size, now / size
        block = np.linalg.qr(now)[0]


def fit(fit_list: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Mean, leading components and eigenvalues of ``vector`` (from ``distinct_vectors``).

    Components without any variance are left out, so there may be fewer.
    """
    n, sums, trace = _moments(fit_list)
    found = Whitening(n, sums, trace, np.zeros((len(sums), 0)), np.zeros(0))
    if trace:
        mean = found.mean()
        values, directions = leading_eigenpairs(lambda block: _product(fit_list, mean, block) / n, len(sums),
                                                min(components, len(sums)))
        varied = values > 1e-12 * values[0]
        found.components, found.eigenvalues = directions[:, varied], values[varied]
    return found


def identity_error(fit_list: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry."""
    scaled = model.components / np.sqrt(model.eigenvalues)
    covariance = scaled.T @ _product(fit_list, model.mean(), scaled) / model.n
    return float(np.abs(covariance - np.eye(len(model.eigenvalues))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Project every vector on the leading components, each scaled to variance one.

    Vectors are rounded down to multiples of ``1 / scale`` first, so that counts
    and sums are exact.  The components are learned from each different vector
    once: copies don't pull them.  Returns per row and component ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (different vectors),
    ``deviation`` (squared distance from the mean times ``n``), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``.

    Rows without a vector, or with a NULL or non-finite entry, are left out.
    Short vectors count as filled up with zeros.  Repeated rows and rows
    without an id get results like any other.  Components without variance
    give no rows; so tables with fewer than two different vectors give none.
    ``deviation`` is NULL where it doesn't fit a long.  Other columns are
    ignored.
    """
    ensure_importable(vectors.sparkSession)
    vectors = usable(vectors)
    fit_list = stored(distinct_vectors(vectors, scale), "distinct-vectors")
    model = fit(fit_list, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    count = len(model.eigenvalues)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(fit_list, model)
    scaled, mean = model.components / np.sqrt(model.eigenvalues), model.mean()
    explained = model.eigenvalues / model.trace

    def deviations(table: np.ndarray) -> list[int | None]:
        sums = np.array(model.sums, object)
        if model.n * np.abs(table.astype(np.float64)).max(initial=0) + max(map(abs, model.sums)) < 2**31 / len(mean) ** 0.5:
            sums = sums.astype(np.int64)
        else:
            table = table.astype(object)
        found = ((model.n * table - sums) ** 2).sum(1).tolist()
        return [value if value < 2**63 else None for value in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = table_of(whole(batch.column(1), scale), len(mean))
            size = len(table)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(size), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                 pa.array(np.full(size * count, model.n)),
                 pa.array([d for d in deviations(table) for _ in range(count)], pa.int64()),
                 pa.array(((table - mean) @ scaled).ravel()), pa.array(np.tile(explained, size)),
                 pa.array(np.full(size * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of every vector of the ``embeddings`` table."""
    return whiten(read_corpus_table(spark, tables, "embeddings"))
