"""Ordination: place sites along the main gradients of their species composition.

A site's cover becomes the square root of each taxon's share (the Hellinger
transformation), so that sites are compared by what grows there and not by how
much, and rare taxa don't dominate.  The axes are the principal components of
that table.

The table is sparse and has a row for every site, so it stays with Spark: each
step is one pass that multiplies its covariance with a few columns.  The driver
keeps numbers per taxon only, and there are no more taxa than the taxonomy has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotspark.operators.joins import dimension_join

# Columns multiplied in one pass beyond the axes asked for, and the most columns kept between passes.
EXTRA, KEPT = 8, 120
TOLERANCE = 1e-12


@dataclass
class Ordination:
    """Axes as columns of weights per taxon, the mean composition, and each axis' share of all variance."""

    taxa: list[str]
    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray


def leading_components(apply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit vectors, of a symmetric matrix known by its products.

    Every pass adds the directions in which the present vectors are still off;
    the best combination of all directions so far is the next estimate.
    """
    width = min(size, wanted + EXTRA)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    images = apply(basis)
    while True:
        values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        order = np.argsort(-values)
        values, vectors, images = values[order], basis @ turn[:, order], images @ turn[:, order]
        off = images[:, :width] - vectors[:, :width] * values[:width]
        basis = vectors
        if np.linalg.norm(off[:, :wanted], axis=0).max() <= TOLERANCE * abs(values[0]) or basis.shape[1] == size:
            return values[:wanted], basis[:, :wanted]
        if basis.shape[1] > KEPT:
            basis, images = basis[:, :2 * width], images[:, :2 * width]
        new = np.linalg.qr(off)[0][:, :size - basis.shape[1]]
        for _ in range(2):
            new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        basis, images = np.hstack([basis, new]), np.hstack([images, apply(new)])


def compositions(cover: DataFrame, taxa: DataFrame) -> DataFrame:
    """``site_code``, ``taxa`` (numbers) and ``weights`` (square roots of shares) of every site with cover above 0.

    ``taxa`` numbers each ``name_accepted``.
    """
    placed = dimension_join(cover.where("cover_percent > 0"), taxa, "name_accepted", "inner")
    return (placed.groupBy("site_code").agg(F.sort_array(F.collect_list(F.struct("taxon", "cover_percent"))).alias("rows"),
                                            F.sum("cover_percent").alias("total"))
            .select("site_code", F.col("rows.taxon").alias("taxa"),
                    F.transform("rows.cover_percent", lambda c: F.sqrt(c / F.col("total"))).alias("weights")))


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Taxon, weight and row number of all entries of a batch of compositions."""
    taxa, weights = batch.column("taxa"), batch.column("weights")
    lengths = np.diff(taxa.offsets.to_numpy())
    return taxa.flatten().to_numpy(), weights.flatten().to_numpy(), np.repeat(np.arange(len(lengths)), lengths)


def _site_scores(batch: pa.RecordBatch, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    taxa, weights, rows = _flat(batch)
    terms = weights[:, None] * axes[taxa]
    found = [np.bincount(rows, terms[:, i], batch.num_rows) for i in range(axes.shape[1])]
    return np.stack(found, axis=1) - mean @ axes


def _covariance_product(sites: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The covariance matrix of the compositions times ``block``, in one pass over the sites."""
    names = [f"c{i}" for i in range(block.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros_like(block), np.zeros(block.shape[1])
        for batch in batches:
            if batch.num_rows:
                scores = _site_scores(batch, mean, block)
                taxa, weights, rows = _flat(batch)
                for i in range(block.shape[1]):
                    total[:, i] += np.bincount(taxa, weights * scores[rows, i], len(mean))
                sums += scores.sum(0)
        total -= np.outer(mean, sums)
        found = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c) for c in total[found].T)], names=["taxon", *names])

    schema = ", ".join(["taxon long", *(f"{name} double" for name in names)])
    product = np.zeros_like(block)
    summed = sites.select("taxa", "weights").mapInArrow(run, schema).groupBy("taxon").agg(*[F.sum(c) for c in names])
    for taxon, *row in summed.collect():
        product[taxon] = row
    return product / n


def ordinate(sites: DataFrame, taxa: list[str], count: int) -> Ordination:
    """The ``count`` leading axes of ``compositions``; axes beyond the variation there is are zero.

    Each axis points so that its largest weight is positive.
    """
    size = len(taxa)
    found = Ordination(taxa, np.zeros(size), np.zeros((size, count)), np.zeros(count))
    n = sites.count()
    pairs = sites.select(F.explode(F.arrays_zip("taxa", "weights")).alias("pair"))
    for taxon, total in pairs.groupBy("pair.taxa").agg(F.sum("pair.weights")).collect():
        found.mean[taxon] = total / n
    # Every composition has length one, so this is all the variance.
    spread = 1 - float(found.mean @ found.mean)
    if n > 1 and spread > TOLERANCE:
        values, axes = leading_components(lambda block: _covariance_product(sites, n, found.mean, block), size,
                                          min(count, size))
        real = np.flatnonzero(values > TOLERANCE)
        axes = axes[:, real] * np.sign(axes[np.abs(axes[:, real]).argmax(0), real])
        found.axes[:, :len(real)], found.shares[:len(real)] = axes, values[real] / spread
    return found


def site_scores(sites: DataFrame, model: Ordination) -> DataFrame:
    """``site_code``, ``n_taxa`` and the site's place on every axis, ``axis_1`` first."""
    count = model.axes.shape[1]
    names = [f"axis_{i + 1}" for i in range(count)]
    mean, axes = model.mean, model.axes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = _site_scores(batch, mean, axes)
                lengths = np.diff(batch.column("taxa").offsets.to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("site_code"), pa.array(lengths.astype(np.int64)), *(pa.array(c) for c in scores.T)],
                    names=["site_code", "n_taxa", *names])

    return sites.mapInArrow(run, ", ".join(["site_code string, n_taxa long", *(f"{name} double" for name in names)]))


def axis_fit(values: DataFrame, variable: str) -> DataFrame:
    """How far a site's ``value`` follows ``axis_1`` and ``axis_2``, for every ``variable`` of a long table.

    Correlations with each axis, and the share of the variance that a least
    squares plane over both explains.  All come from variances and covariances
    that Spark aggregates.  With fewer than 4 sites, or a value that doesn't
    vary, all are NULL; an axis that doesn't vary has no correlation.
    """
    columns = ["value", "axis_1", "axis_2"]
    pairs = [("value", "axis_1"), ("value", "axis_2"), ("axis_1", "axis_2")]
    sums = values.groupBy(variable).agg(
        F.count("value").alias("n_sites"), *[F.var_pop(c).alias(f"var_{c}") for c in columns],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs],
        # Means of equal numbers may differ in their last digits.
        *[(F.max(c) - F.min(c) > 1e-12 * F.max(F.abs(c))).alias(f"varies_{c}") for c in columns])
    for a, b in pairs:
        sums = sums.withColumn(f"r_{a}_{b}", F.expr(
            f"CASE WHEN varies_{a} AND varies_{b} THEN greatest(-1D, least(1D, cov_{a}_{b} / sqrt(var_{a} * var_{b}))) END"))
    one, two, both = "r_value_axis_1", "r_value_axis_2", "coalesce(r_axis_1_axis_2, 0D)"
    squares = f"greatest(coalesce({one} * {one}, 0D), coalesce({two} * {two}, 0D))"
    plane = (f"CASE WHEN {one} IS NULL OR {two} IS NULL OR 1 - {both} * {both} < 1e-12 THEN {squares} ELSE "
             f"greatest({squares}, least(1D, ({one} * {one} + {two} * {two} - 2 * {one} * {two} * {both}) / (1 - {both} * {both}))) END")
    usable = "n_sites >= 4 AND varies_value"
    return sums.select(variable, "n_sites", F.expr(f"CASE WHEN {usable} THEN {one} END AS axis_1_r"),
                       F.expr(f"CASE WHEN {usable} THEN {two} END AS axis_2_r"),
                       F.expr(f"CASE WHEN {usable} THEN {plane} END AS r_squared"))
