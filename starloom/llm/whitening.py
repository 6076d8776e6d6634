"""Whitening of vectors: uncorrelated components of unit variance, the strongest first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import common_width

#: Eigenvalues closer than this share of the greatest one have their eigenvectors orthogonalised together.
CLUSTER = 1e-3
#: Components with less than this share of all variance are rounding errors.
LEAST_SHARE = 1e-13


def tridiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the reflections (one row each) that bring a symmetric matrix to that form."""
    a = np.array(matrix, np.float64)
    n = len(a)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = a[k, k + 1] = -np.copysign(norm, a[k + 1, k])
        reflections[k, k + 1 :] = v
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eigenvalues below each value: the negative terms of its Sturm sequence."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    below, pivot = np.zeros(len(values), np.int64), np.ones(len(values))
    for d, e in zip(diagonal, np.append(0, off)):
        pivot = d - values - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)  # a vanishing term counts as negative
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The greatest eigenvalues in falling order, by bisection down to the last bits."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    places = np.arange(n - 1, max(n - most, 0) - 1, -1)  # in rising order of the eigenvalues
    low = np.full(len(places), (diagonal - reach).min())
    high = np.full(len(places), (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = count_below(diagonal, off, middle) > places
        high, low = np.where(under, middle, high), np.where(under, low, middle)


def shifted_solution(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; vanishing pivots become `least`."""
    n = len(diagonal)
    main, upper, second = diagonal - shift, np.append(off, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        below = off[i]
        if abs(below) > abs(main[i]):
            main[i], upper[i], second[i], main[i + 1], upper[i + 1], factor = (
                below, main[i + 1], upper[i + 1], upper[i], 0.0, main[i] / below,
            )
            x[i], x[i + 1] = x[i + 1], x[i]
        else:
            main[i] = main[i] if abs(main[i]) > least else least
            factor = below / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= second[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > least else least
    return x / np.linalg.norm(x)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and a unit eigenvector for each as columns.

    Each eigenvector comes from inverse iteration on the tridiagonal form. Close eigenvalues would
    give nearly the same vector, so within a cluster each is kept orthogonal to those before it.
    """
    diagonal, off, reflections = tridiagonalised(matrix)
    values = leading_eigenvalues(diagonal, off, most)
    scale = np.abs(values).max(initial=0) or 1.0
    random = np.random.default_rng(5)
    vectors = np.empty((len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            first = k
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = shifted_solution(diagonal, off, value, x, np.finfo(np.float64).eps * scale)
            for _ in range(2):  # once more, for what rounding left
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for reflection in reflections[::-1]:
        vectors -= 2 * np.outer(reflection, reflection @ vectors)
    return values, vectors


def covariance(vectors: DataFrame, column: str, n: int, width: int) -> np.ndarray:
    """The covariance of centred vectors: each task adds up its products, and the sums are added by entry."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total += rows.T @ rows
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": total[i, j]})

    sums = vectors.select(column).mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((width, width))
    for i, j, v in sums.collect():  # one row for each pair of components
        out[i, j] = out[j, i] = v / n
    return out


def centred(vector: Column, sums: list[int], n: int) -> Column:
    """n * x - S for whole numbers x with the sum S: the exact distance from the mean, times n."""
    totals = F.array(*[F.lit(s).cast("long") for s in sums])
    return F.zip_with(vector, totals, lambda x, s: x * F.lit(n).cast("long") - s)


def whiten(vectors: DataFrame, vector_col: str, most: int = 32) -> DataFrame:
    """Add `n`, `deviation`, `whitened`, `explained` and `identity_error` to vectors of whole numbers.

    `vector_col` holds arrays of longs, such as scaled components: their sums are exact, so the means do
    not depend on how rows are spread. Rows with a null vector, a null component or another width
    than most rows are left out; repeated rows count as often as they occur. `n` is the number of rows,
    `deviation` the exact sum of (n * x - S)^2 over the components with their sums S, as a decimal.

    `whitened` holds the row's distance from the mean along the strongest principal components, at most
    `most`, each divided by its standard deviation; `explained` holds each component's share of all
    variance. Components without variance are left out, so both are empty if all rows are equal.
    `identity_error` is the largest difference between the covariance of `whitened`, computed from all
    rows, and the identity. Columns with these names are replaced.
    """
    whole = vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull()))
    width = common_width(whole, vector_col)
    rows = whole.where(F.size(vector_col) == width)
    sums = rows.select(F.posexplode(vector_col).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n"))
    found = sorted(sums.collect())  # one row for each component
    n, totals = (found[0]["n"], [r["s"] for r in found]) if found else (0, [])

    distance = centred(F.col(vector_col), totals, n)
    exact = F.aggregate(distance, F.lit(0).cast("decimal(38,0)"), lambda s, d: (s + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    rows = rows.withColumns({"n": F.lit(n).cast("long"), "deviation": exact})
    from_mean = F.transform(distance, lambda d: d / F.lit(float(n)))
    plain = rows.select(from_mean.alias("x"))
    matrix = covariance(plain, "x", n, width) if n and width else np.zeros((0, 0))
    values, components = leading_components(matrix, most) if len(matrix) else (np.zeros(0), np.zeros((0, 0)))
    strong = values > LEAST_SHARE * np.trace(matrix)
    values, components = values[strong], components[:, strong]
    shared = vectors.sparkSession.sparkContext.broadcast(components / np.sqrt(values))  # `most` vectors

    @F.pandas_udf("array<double>")
    def projected(x: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(x) @ shared.value) if len(x) else [], dtype=object)

    rows = rows.withColumn("whitened", projected(from_mean))
    size = len(values)
    error = float(np.abs(covariance(rows, "whitened", n, size) - np.eye(size)).max()) if size else 0.0
    explained = F.array(*[F.lit(float(v)) for v in values / (np.trace(matrix) or 1)]).cast("array<double>")
    return rows.withColumns({"explained": explained, "identity_error": F.lit(error)})
