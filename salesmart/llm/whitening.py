"""Whitening of embeddings: uncorrelated components of equal spread, by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X with as many rows as there are vectors.  Starting from a random
direction v, products with X and with its transpose are taken in turn, and each new direction is made orthogonal to all earlier
ones.  They turn X into a small matrix with two diagonals, whose singular values and vectors give
the deviations and the components.  X stays with the tasks: one scan takes both products of
a step, and returns one vector of sums from each task.

The left directions have an entry for each row of X.  They are never stored: each is X times a short vector ``w``, which
is enough to keep them orthogonal as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

EXACT = 1e-14  # relative size at which a remainder counts as rounding
Product = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Whitening:
    """What a whitening needs to know of the vectors that it was fitted on."""

    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension, whole numbers
    components: np.ndarray  # a unit vector in each row, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the variance of all dimensions
    identity_error: float  # greatest difference of the whitened vectors' covariance from the identity


def _orthogonal(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second pass removes what rounding left
        v = v - (others @ v) @ others
    return v


def leading_components(product: Product, width: int, energy: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest singular values of a matrix X and their right singular vectors.

    ``product(w)`` returns the squared length of Xw, and the transpose of X times Xw.  ``energy`` is the sum of X's
    squared entries.  The steps end when the values wanted have settled and what is left of the energy can't hold a greater
    one, or after ``width`` steps.  Values that are zero but for rounding are left out.
    """
    random = np.random.default_rng(1)
    right, left, images = (np.zeros((0, width)) for _ in range(3))  # v, w, and the transpose of X times Xw
    small = np.zeros((0, 0))
    v, beta, scale = random.standard_normal(width), 0.0, np.sqrt(energy)
    v /= np.linalg.norm(v)
    while len(right) < width and energy > 0:
        w = v - (images @ v) @ left
        squared, image = product(w)
        overlap = left @ image
        w, image, squared = w - overlap @ left, image - overlap @ images, squared - overlap @ overlap
        alpha = np.sqrt(max(squared, 0.0))
        unit = 1 / alpha if alpha > EXACT * scale else 0.0
        right = np.vstack([right, v])
        left, images = np.vstack([left, w * unit]), np.vstack([images, image * unit])
        small = np.pad(small, (0, 1))
        small[-1, -1] = alpha if unit else 0.0
        if len(right) > 1:
            small[-2, -1] = beta
        v = _orthogonal(images[-1], right)
        beta = float(np.linalg.norm(v))
        if beta <= EXACT * scale:  # all that this start can reach is found; go on from another
            v, beta = _orthogonal(random.standard_normal(width), right), 0.0
        v /= np.linalg.norm(v) or 1.0
        p, values, _ = np.linalg.svd(small)
        settled = len(values) >= k and (beta * np.abs(p[-1, :k]) <= EXACT * values[0]).all()
        if settled and energy - (values @ values) < values[k - 1] ** 2:
            break
    _, values, q = np.linalg.svd(small)
    kept = values[:k] > 100 * EXACT * scale
    return values[:k][kept], (q[:k] @ right)[kept] if len(right) else right


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scan(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; each task sends one array."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column(0):
                found = part(np.frombuffer(cells.as_buffer(), np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    parts = blocks.mapInArrow(scan, "total binary").collect()
    kind = part(np.zeros((0, width), np.int64))
    return sum((np.frombuffer(r[0], kind.dtype).reshape(kind.shape) for r in parts), kind)


def _usable(vectors: DataFrame, width: int) -> DataFrame:
    return vectors.where((F.size("x") == width) & F.forall("x", lambda c: c.isNotNull()))


def fit_whitening(vectors: DataFrame, k: int) -> Whitening:
    """Fit ``k`` components to the distinct vectors in ``x``, an array of whole numbers.

    Copies count once, so a vector that is stored very often doesn't bend the components.  Null vectors, those with null
    entries and those shorter than the longest take no part.  There are fewer components than ``k`` where fewer
    have a variance, and none for a single vector or an empty table.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    if width < 1:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.ascontiguousarray(_matrix(batch.column(0), width), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([cells.tobytes()])], names=["cells"])

    distinct = _usable(vectors, width).select("x").distinct()
    blocks = stored(distinct.mapInArrow(block, "cells binary"), "vectors")
    counted = _scan(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / max(n, 1)
    energy = float(_scan(blocks, width, lambda x: np.array([np.square(x - mean).sum()]))[0])

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            along = centred @ w
            return np.append(along @ centred, along @ along)

        found = _scan(blocks, width, both)
        return float(found[-1]), found[:-1]

    values, components = leading_components(product, width, energy, k)
    if not len(values):
        return Whitening(n, sums, np.zeros((0, width)), values, values, 0.0)
    components = components * np.sign(components[np.arange(len(values)), np.abs(components).argmax(axis=1)])[:, None]
    variances = values**2 / n
    turned = (components / np.sqrt(variances)[:, None]).T

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ turned
        return np.vstack([white.sum(axis=0), white.T @ white])

    found = _scan(blocks, width, moments) / n
    error = np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(values))).max()
    return Whitening(n, sums, components, variances, values**2 / energy, float(error))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (a number for each component) and ``deviation`` of every usable row of ``vectors``.

    ``deviation`` is the squared distance from the mean times the square of the model's ``n``, which is a whole number;
    null where it doesn't fit 64 bits.  Repeated rows are returned as often as they occur.
    """
    width = len(model.sums)
    turned = (model.components / np.sqrt(model.variances)[:, None]).T
    mean = model.sums / max(model.n, 1)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            white = (x - mean) @ turned
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            far = np.square((x - mean) * model.n).sum(axis=1) >= 2.0**63
            deviation = np.square(x * model.n - model.sums).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, white.ravel()), pa.array(deviation, mask=far)],
                names=["vec_id", "whitened", "deviation"],
            )

    key = vectors.schema["vec_id"].dataType.simpleString()
    rows = _usable(vectors, width).select("vec_id", "x") if width else vectors.select("vec_id", "x").limit(0)
    return rows.mapInArrow(turn, f"vec_id {key}, whitened array<double>, deviation long")
