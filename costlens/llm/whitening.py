"""Whitening embeddings along their principal components.

The components are the right singular vectors of the centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation: from a unit vector v, the products Xv and
Xᵀu alternate, each made orthogonal to all earlier ones, and the lengths form a
small bidiagonal matrix with the singular values of X. A left vector u has an
entry for each row, so it is never stored: every u is X times a short vector, and
tasks work it out anew from their rows. The driver holds vectors of one entry for
each dimension only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import written

TINY = 1e-12


class Whitening(NamedTuple):
    """Principal components of a list of vectors and what is needed to apply them."""

    count: int
    sums: list[int]
    """Sums of the vectors by dimension."""
    components: np.ndarray
    """Unit vectors in rows, by falling variance."""
    variances: np.ndarray
    total_variance: float
    identity_error: float
    """Largest entry of the whitened vectors' covariance minus the identity."""


def usable(vector: Column) -> Column:
    """Whether a vector is present and has only finite entries."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """The vector's entries in whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _total(rows: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_block``, an array of fixed shape, over all blocks of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_block(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    parts = rows.mapInArrow(add, "part array<double>").select(F.posexplode("part").alias("place", "x"))
    sums = parts.groupBy("place").agg(F.sum("x")).collect()
    return np.array([x for _, x in sorted(sums)])


def bidiagonalise(rows: DataFrame, count: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (in rows) and singular values of the centred ``rows``, largest first.

    Goes on until the vectors span every direction in which the rows differ, so
    equal singular values are all found; that takes a pass over the rows for each
    dimension. A pass works out u = Xv, already freed of earlier u, and Xᵀu.
    """
    mean, size = np.array(sums, float) / count, len(sums)
    random = np.random.default_rng(0)
    right = np.zeros((0, size))
    short = np.zeros((0, size))  # each u is X times one of these
    back = np.zeros((0, size))  # Xᵀu of each u, which also gives u's overlap with any Xv
    entries = np.zeros((size, size))

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    beta = scale = 0.0
    for step in range(size):
        if beta <= TINY * scale:
            v = apart(random.standard_normal(size))  # a new start, unrelated to what is done
            beta = np.linalg.norm(v)
        v = v / beta
        overlap = back @ v
        along = v - short.T @ overlap

        def products(x: np.ndarray, along: np.ndarray = along) -> np.ndarray:
            centred = x - mean
            u = centred @ along
            return np.append(u @ centred, u @ u)

        *product, squares = _total(rows, products)
        alpha = np.sqrt(squares)
        scale = max(scale, alpha)
        right = np.vstack([right, v])
        entries[:step, step], entries[step, step] = overlap, alpha
        flat = alpha <= TINY * scale  # the rows do not differ along v, apart from earlier u
        short = np.vstack([short, np.zeros(size) if flat else along / alpha])
        back = np.vstack([back, np.zeros(size) if flat else np.array(product) / alpha])
        v = apart(back[-1])
        beta = np.linalg.norm(v)
    _, values, turned = np.linalg.svd(entries)
    return turned @ right, values


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit on ``vectors``: one column of whole-number vectors of one length, each row counted once.

    Components without variance are left out, so none are found if all rows are
    equal or there are no rows.
    """
    name = vectors.columns[0]
    sums = vectors.select(F.posexplode(name).alias("place", "x")).groupBy("place").agg(F.sum("x"), F.count("*")).collect()
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    totals, count = [total for _, total, _ in sorted(sums)], sums[0][2]
    if any(n != count for *_, n in sums):
        raise ValueError("vectors must have one length")
    axes, values = bidiagonalise(vectors, count, totals)
    held = min(components, int((values > TINY * max(values[0], 1)).sum()))
    variances, mean = values**2 / count, np.array(totals, float) / count
    scaled = axes[:held] / np.sqrt(variances[:held, None])
    covariance = _total(vectors, lambda x: ((x - mean) @ scaled.T).T @ ((x - mean) @ scaled.T)) / count if held else np.zeros(0)
    error = float(np.abs(covariance - np.eye(held).ravel()).max(initial=0))
    return Whitening(count, totals, axes[:held], variances[:held], float(variances.sum()), error)


def whiten(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, the vector along each component at unit variance, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the square of the
    count, a whole number kept exact as a decimal. Other columns called so are replaced.
    """
    scaled = fitted.components / np.sqrt(fitted.variances[:, None])
    mean, sums = np.array(fitted.sums, float) / max(1, fitted.count), fitted.sums

    @F.pandas_udf("array<double>")
    def along(vectors):
        return type(vectors)(list((np.stack(vectors) - mean) @ scaled.T))

    x, whole = F.col(vector), lambda n: F.lit(n).cast("decimal(38,0)")
    squares = F.aggregate(x, F.lit(0).cast("long"), lambda total, c: total + c * c).cast("decimal(19,0)")
    products = F.zip_with(x, F.lit(sums).cast("array<long>"), lambda c, total: c * total)
    products = F.aggregate(products, F.lit(0).cast("long"), lambda total, c: total + c).cast("decimal(19,0)")
    n = F.lit(fitted.count).cast("decimal(19,0)")
    own = n * (n * squares - 2 * products).cast("decimal(38,0)")
    deviation = own.cast("decimal(38,0)") + whole(sum(s * s for s in sums))
    return rows.withColumns({"whitened": along(x), "deviation": deviation.cast("decimal(38,0)")})


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """The distinct rows of ``vectors``, written once for the many passes of a fit."""
    return written(vectors.distinct(), "vectors")
