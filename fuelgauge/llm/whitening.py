"""Whitening of embedding vectors: projected on the main components of their covariance, each scaled to variance 1.

The covariance is summed in parts by Spark and is as small as the vectors' dimension
squared.  Its eigenvectors come from a spectral divide and conquer on the driver and are
sent to all tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.llm.spectral import EPS, eigenvectors
from fuelgauge.llm.vectors import is_finite_vector
from fuelgauge.session import ship_package, spread_rows, work_path

BLOCK = 4096
#: Components of so many steps or more are no longer counted in whole numbers.
MOST_STEPS = 2.0 ** 42


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _summed(vectors: DataFrame, dimension: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` (always one shape) over blocks of the rows of ``vectors(x)``; ``kind`` is its Spark type."""
    shape = part(np.zeros((0, dimension), np.int64)).shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = _matrix(batch.column(0), dimension)
            for at in range(0, len(rows), BLOCK):
                total = total + part(rows[at:at + BLOCK])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "part"])

    out = np.zeros(shape, np.int64 if kind == "bigint" else np.float64)
    for at, value in vectors.mapInArrow(add, f"at bigint, part {kind}").groupBy("at").agg(F.sum("part")).collect():
        out.flat[at] = value
    return out


class Whitening:
    """Mean, components and scales of a set of vectors, fitted on each distinct one once.

    ``n`` vectors have the whole-number sums ``sums``.  ``components`` are columns, largest
    ``variances`` first; ``explained`` is each one's share of the whole variance.
    ``identity_error`` is the largest absolute difference between the covariance of the
    whitened vectors and the identity, measured on the vectors themselves.
    """

    def __init__(self, n: int, sums: np.ndarray, covariance: np.ndarray, most_components: int):
        self.n, self.sums, self.mean = n, sums, sums / max(n, 1)
        variances, components = eigenvectors(covariance)
        # A direction without variance cannot be scaled to 1.
        used = np.flatnonzero(variances > len(variances) * 16 * EPS * max(variances.max(initial=0), 0))[:most_components]
        self.variances, self.components = variances[used], components[:, used]
        self.explained = self.variances / max(np.trace(covariance), np.finfo(float).tiny)
        self.identity_error = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance of ``n * x`` from the sums, exact."""
        apart = int(np.abs(x).max(initial=0)) * self.n + int(np.abs(self.sums).max(initial=0))
        centred = x * self.n - self.sums if apart < 2 ** 63 else x.astype(object) * self.n - self.sums.astype(object)
        if int(np.abs(centred).max(initial=0)) ** 2 * max(x.shape[1], 1) >= 2 ** 63:
            centred = centred.astype(object)
        return (centred * centred).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, x_col: str = "x", components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of ``x_col``, arrays of whole numbers of one length; None if there is no vector.

    The distinct vectors are written below the session's shared folder and read three times:
    for the sums, for the covariance of the centred vectors, and for the check of the result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = work_path(spark, "whitening", uuid.uuid4().hex)
    vectors.select(F.col(x_col).alias("x")).distinct().write.parquet(path)
    fit = spark.read.schema("x array<bigint>").parquet(path)
    first = fit.first()
    if first is None:
        return None
    d = len(first[0])
    counted = _summed(fit, d, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n
    covariance = _summed(fit, d, lambda x: (x - mean).T @ (x - mean), "double") / n
    fitted = Whitening(n, sums, covariance, components)
    k = len(fitted.variances)

    def white_products(x: np.ndarray) -> np.ndarray:
        white = np.concatenate([fitted.whiten(x), np.ones((len(x), 1))], axis=1)
        return white.T @ white

    products = _summed(fit, d, white_products, "double") / n
    identity = products[:k, :k] - np.outer(products[k, :k], products[k, :k])
    fitted.identity_error = float(np.abs(identity - np.eye(k)).max(initial=0))
    return fitted


def whole_steps(vec: str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Each component, as a double, in whole ``steps`` per unit, rounded down and moved by ``offset``.

    Null if a component has 2 ** 42 steps or more.
    """
    whole = F.transform(vec, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("bigint"))
    return F.when(F.forall(vec, lambda c: F.abs(c.cast("double") * steps) < MOST_STEPS), whole)


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = 16) -> DataFrame:
    """One row for each vector and component: the vector's whitened coordinate there, and figures of the fit.

    Returned are ``id_col``, ``component`` (from 1, largest variance first), ``n`` (distinct
    vectors fitted), ``deviation`` (the squared distance between ``n`` times the vector and
    the vectors' sum, an exact decimal), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error``; see :class:`Whitening`.  Vectors are taken in
    the whole numbers of :func:`whole_steps`.

    Rows whose vector is null or empty or holds null, NaN or infinite components are left out,
    and so are vectors of another length than most or with components of 2 ** 36 or more.
    Repeated rows are fitted once and each get their rows; a null id stays.  Components without
    variance are left out, so equal vectors only, or no vector at all, give an empty result.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(is_finite_vector(vector_col)).select(F.col(id_col), whole_steps(vector_col).alias("__x"))
            .where("__x is not null"))
    lengths = rows.groupBy(F.size("__x").alias("d")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = rows.select(id_col).withColumns({
        name: F.lit(None).cast(kind) for name, kind in zip(names[1:], (
            "int", "bigint", "decimal(38,0)", "double", "double", "double"))}).schema
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("__x") == usual["d"])
    fitted = fit_whitening(rows, "__x", components)
    k = len(fitted.variances)
    shared = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows if k else 0, BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column(1), len(fit.sums))
                size = len(x) * k
                deviations = pa.array([Decimal(v) for v in fit.deviations(x)], pa.decimal128(38, 0))
                owner = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(owner), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, fit.n)), deviations.take(owner), pa.array(fit.whiten(x).ravel()),
                    pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(size, fit.identity_error))], names)

    return spread_rows(rows).mapInArrow(project, schema)
