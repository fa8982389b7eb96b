"""Whitening of vectors on their strongest principal components.

The covariance matrix is never built. A Jacobi-Davidson iteration only asks for
its product with a block of directions, which one pass over the stored vectors
answers: every task centres its vectors and multiplies them, and Spark adds up
the results. Between the passes the driver holds some dozen directions, so its
memory depends on the length of a vector, not on their number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder

PRECISION = 5e-14  # of the largest eigenvalue: what sums of doubles can hold
INNER_STEPS = 3
MAX_ROUNDS = 200


def _minres(apply: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, found side by side."""
    beta = np.linalg.norm(right, axis=0)

    def unit(block, length):
        return block / np.where(length > 0, length, 1)

    solution, earlier, older, old = (np.zeros_like(right) for _ in range(4))
    now, link, rest = unit(right, beta), np.zeros_like(beta), beta.copy()
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        new = apply(now)
        along = (new * now).sum(0)
        new = new - along * now - link * earlier
        length = np.linalg.norm(new, axis=0)
        third, second, first = sin_old * link, cos * cos_old * link + sin * along, cos * along - sin * cos_old * link
        size = np.hypot(first, length)
        size = np.where(size > 0, size, 1)
        direction = (now - second * old - third * older) / size
        cos_old, sin_old, cos, sin = cos, sin, first / size, length / size
        solution, rest = solution + rest * cos * direction, -rest * sin
        earlier, now, link, older, old = now, unit(new, length), length, old, direction
    return solution


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int,
                       block: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    ``product`` multiplies it with a block of columns. ``block`` pairs are
    improved at once; pairs whose residual is down to rounding are locked.
    """
    wanted, block = min(wanted, dimension), min(max(block, wanted), dimension)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(dimension, block)))[0]
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        block = min(block, basis.shape[1])
        wrong = np.linalg.norm(image[:, :block] - basis[:, :block] * values[:block], axis=0)
        open_pairs = np.flatnonzero(wrong > PRECISION * max(values[0], 0))[:dimension - basis.shape[1]]
        if not (open_pairs < wanted).any():
            return values[:wanted], basis[:, :wanted]
        near, shift = basis[:, :block], values[open_pairs]

        def outside(columns, near=near):
            return columns - near @ (near.T @ columns)

        def correct(columns, shift=shift, outside=outside):
            columns = outside(columns)
            return outside(product(columns) - columns * shift)

        new = _minres(correct, outside(basis[:, open_pairs] * shift - image[:, open_pairs]), INNER_STEPS)
        if basis.shape[1] + new.shape[1] > 8 * block:
            basis, image = basis[:, :2 * block], image[:, :2 * block]
        for _ in range(3):
            new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise RuntimeError(f"no convergence in {MAX_ROUNDS} rounds")


def _whole_steps(column: pa.Array, length: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of a column, and their entries as whole numbers of 1 / steps, rounded down."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    bad = np.r_[0, np.cumsum(~np.isfinite(flat))]
    rows = np.flatnonzero((lengths == length) & (bad[ends] == bad[ends - lengths]))
    entries = flat[(ends[rows] - length)[:, None] + np.arange(length)]
    return rows, np.floor(steps * entries).astype(np.int64)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _add_up(vectors: DataFrame, length: int, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of an array that ``of_batch`` computes from some of them."""

    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_matrix(batch.column(0), length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(sums.collect())])


@dataclass
class Whitening:
    """A fitted transformation: entries become whole steps, are centred, projected and scaled to unit variance."""

    steps: int
    count: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, whole: np.ndarray) -> np.ndarray:
        return (whole - self.sums / self.count) @ self.directions / np.sqrt(self.values)

    def deviations(self, whole: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, times the squared number of vectors."""
        mean, rest = np.divmod(self.sums, self.count)
        off = whole - mean
        squares, mixed, fixed = (off * off).sum(1).tolist(), (off * rest).sum(1).tolist(), sum(r * r for r in rest.tolist())
        return [self.count ** 2 * s - 2 * self.count * m + fixed for s, m in zip(squares, mixed)]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = 256) -> Whitening | None:
    """Fit on each distinct vector once, so copies don't pull the components; None without any vector.

    Vectors that are null, hold a null or non-finite entry, or have another
    length than most take no part. Components without variance are left out.
    """
    found = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    usual = found.orderBy(F.desc("count"), "length").first()
    if usual is None:
        return None
    length = usual["length"]

    def whole(batches):
        for batch in batches:
            entries = _whole_steps(batch.column(0), length, steps)[1]
            offsets = pa.array(np.arange(len(entries) + 1, dtype=np.int32) * length)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(entries.ravel()))], ["x"])

    path = run_folder(vectors.sparkSession, "whitening")
    vectors.select(column).mapInArrow(whole, "x array<long>").distinct().write.parquet(path)
    fit = vectors.sparkSession.read.parquet(path)
    count = fit.count()
    if not count:
        return None
    sums = _add_up(fit, length, lambda x: x.sum(0), "long")
    mean = sums / count

    def covariance_times(directions):
        def of_batch(x):
            centred = x - mean
            return centred.T @ (centred @ directions)
        return _add_up(fit, length, of_batch, "double").reshape(directions.shape) / count

    total = _add_up(fit, length, lambda x: ((x - mean) ** 2).sum(0), "double").sum() / count
    values, directions = largest_eigenpairs(covariance_times, length, components)
    varied = values > PRECISION * total * length
    model = Whitening(steps, count, sums, values[varied], directions[:, varied], values[varied] / max(total, 1e-300), 0.0)
    if varied.any():
        centre = _add_up(fit, length, lambda x: model.project(x).sum(0), "double") / count

        def spread(x):
            out = model.project(x) - centre
            return out.T @ out
        covariance = _add_up(fit, length, spread, "double").reshape(2 * [varied.sum()]) / count
        model.identity_error = float(np.abs(covariance - np.eye(varied.sum())).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) of every usable vector, repeated rows included.

    ``deviation`` is the sum over all entries of (n * x - S) squared, where n
    vectors with sums S were fitted: exact, or null where it doesn't fit a long.
    """
    length = len(model.sums)

    def apply(batches):
        for batch in batches:
            rows, whole = _whole_steps(batch.column(1), length, model.steps)
            out = model.project(whole)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)),
                 pa.array([d if d < 1 << 63 else None for d in model.deviations(whole)], pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))], ["id", "deviation", "whitened"])

    return vectors.select(F.col(id_column).cast("long"), column).mapInArrow(
        apply, "id long, deviation long, whitened array<double>").withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the four strongest components of all of them, one row per component."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
