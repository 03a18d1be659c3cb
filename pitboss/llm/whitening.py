"""Whitening of embeddings along their leading principal components.

The covariance is summed by Spark; its size depends on the number of dimensions
alone, so its eigenvectors are found on the driver, by slicing the spectrum: the
signs of the pivots of LDLᵀ = V - s tell how many eigenvalues exceed s.
Halving intervals by these counts isolates an eigenvalue, Rayleigh quotient
iteration then converges cubically, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.graph import stored

SCALE = 256
COMPONENTS = 4
# Pivots of one row are taken down to this share of the largest entry (Bunch and Parlett).
PIVOT_SHARE = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of LDLᵀ = matrix - shift."""
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest) and (size := np.abs(rest)).any():
        at = int(np.diagonal(size).argmax())
        pair = np.unravel_index(size.argmax(), size.shape)
        block = [at] if size[at, at] >= PIVOT_SHARE * size[pair] else sorted(map(int, pair))
        left = len(rest) - len(block)
        for row, last in zip(reversed(block), range(len(rest) - 1, left - 1, -1)):
            rest[[row, last]] = rest[[last, row]]
            rest[:, [row, last]] = rest[:, [last, row]]
        pivot, cross = rest[left:, left:], rest[:left, left:]
        # A block of two rows is only taken where its determinant is negative: one eigenvalue on either side.
        found += 1 if len(block) == 2 else int(pivot[0, 0] > 0)
        rest = rest[:left, :left]
        rest -= cross @ np.linalg.solve(pivot, cross.T)
    return found


def _refined(matrix: np.ndarray, value: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from `value`, orthogonal to the columns of `found`."""
    vector = np.random.default_rng(found.shape[1]).standard_normal(len(matrix))
    spread = np.linalg.norm(matrix)
    for step in range(30):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the value is exact
            vector = np.linalg.solve(shifted + 1e-15 * spread * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        # The first steps keep the shift, which turns the vector towards the nearest eigenvalue.
        if step >= 2:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 4e-16 * len(matrix) ** 0.5 * spread:
                break
    return value, vector


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that can't be told from zero are left out. Equal eigenvalues
    give orthogonal vectors of their common space.
    """
    spread, size = float(np.linalg.norm(matrix)), len(matrix)
    noise = 1e-14 * size * spread
    values, vectors = [], np.zeros((size, 0))
    count = min(count, eigenvalues_above(matrix, noise)) if spread > 0 else 0
    while len(values) < count:
        number = len(values) + 1
        low, high, below = 0.0, (values[-1] if values else spread) + 2 * noise, None
        while high - low > noise:
            # Once only this eigenvalue can lie between them, the iteration is tried from the middle.
            if below == number and eigenvalues_above(matrix, high) == number - 1:
                value, vector = _refined(matrix, (low + high) / 2, vectors)
                if low <= value <= high and (eigenvalues_above(matrix, value + noise) < number
                                             <= eigenvalues_above(matrix, value - noise)):
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            low, high, below = (middle, high, above) if above >= number else (low, middle, below)
        else:
            value, vector = _refined(matrix, (low + high) / 2, vectors)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    order = np.argsort(values, kind="stable")[::-1]
    return np.array(values)[order], vectors[:, order]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scatter(fit: DataFrame, centre: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """The sum of y yᵀ over all vectors x, where y = x - centre, or its product with `basis`."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = _matrix(batch.column("x")) - centre
            y = y if basis is None else y @ basis
            total = total + y.T @ y
        if np.ndim(total):
            row, column = np.indices(total.shape, np.int64)
            yield pa.record_batch([row.ravel(), column.ravel(), total.ravel()], names=["row", "column", "value"])

    size = len(centre) if basis is None else basis.shape[1]
    cells = (fit.select("x").mapInArrow(sums, "row long, column long, value double")
             .groupBy("row", "column").agg(F.sum("value")).collect())
    out = np.zeros((size, size))
    for row, column, value in cells:
        out[row, column] = value
    return out


def _whole(vector: Column) -> Column:
    """A vector in whole steps of 1 / SCALE, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whiten(vectors: DataFrame, count: int = COMPONENTS, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Each vector's whitened coordinates: mean 0, variance 1 and no correlation over the distinct vectors.

    Entries are first rounded down to whole steps of 1/256 (x). The fit takes
    each distinct x once, so copies don't shift it. Returns for each row and
    component, from the one with the largest variance on: the id, component
    (from 1), n (distinct vectors), deviation (the sum over all dimensions of
    (n * x - S)^2, S their sum; null where it exceeds a long), whitened,
    explained (the component's share of the variance) and identity_error (how
    far the covariance of all whitened vectors is from the identity at most).

    Rows whose vector is null, empty or holds null, NaN or infinite entries are
    left out, as are vectors of another length than most (of equally common
    lengths, the greater counts). Components without variance are left out: an
    empty table, a single vector or equal ones give no rows. Repeated rows are
    each returned; a null id stays null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(F.col(vector_column))).select(F.col(id_column).alias("id"), _whole(F.col(vector_column)).alias("x"))
    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    fit = fit.where(F.size("x") == size)
    totals = {r["dimension"]: r["total"] for r in fit.select(F.posexplode("x").alias("dimension", "value"))
              .groupBy("dimension").agg(F.sum("value").alias("total")).collect()}
    sums = [totals[i] for i in range(size)]
    # Sums about a whole number near the mean are exact as long as they stay below 2^53; what the mean differs by is taken off after.
    near = np.array([round(s / n) for s in sums], float)
    rest = np.array([s - n * round(s / n) for s in sums], float) / max(n, 1)
    covariance = _scatter(fit, near) / max(n, 1) - np.outer(rest, rest)
    values, components = leading_components(covariance, count)
    basis, mean = components / np.sqrt(values), near + rest
    error = float(np.abs(_scatter(fit, mean, basis) / max(n, 1) - np.eye(len(values))).max(initial=0.0))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            spread = np.abs(x).max(initial=0) * n + max(map(abs, sums), default=0)
            # Python's whole numbers take over where 64 bits might not be enough.
            exact = x if size * float(spread) ** 2 < 2 ** 62 else x.astype(object)
            deviation = ((exact * n - np.array(sums, exact.dtype)) ** 2).sum(axis=1)
            deviation = [d if d < 2 ** 63 else None for d in deviation.tolist()]
            whitened = (x - mean) @ basis
            times = len(values)
            yield pa.record_batch([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), times))),
                pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(x))),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), times))),
                pa.array(whitened.ravel()), pa.array(np.tile(explained, len(x)))],
                names=["id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    if not len(values):
        out = spark.createDataFrame([], f"id {kind}, component int, deviation long, whitened double, explained double")
    else:
        out = rows.where(F.size("x") == size).mapInArrow(
            project, f"id {kind}, component int, deviation long, whitened double, explained double")
    return out.select(F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened coordinates of the whole `embeddings` table."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
