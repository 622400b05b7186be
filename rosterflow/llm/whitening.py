"""Whitening of embeddings: project them on their main directions, each scaled to variance one.

The directions are eigenvectors of the covariance, found without ever forming
it. Each pass over the vectors multiplies it with a few columns; a Chebyshev
polynomial of such products damps the unwanted directions, and a small dense
problem separates what is left, until the residuals prove the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import typed
from rosterflow.session import materialize

#: Entries are counted in steps of 1/256.
STEPS = 256
#: Residual of an eigenvector, as a share of the largest eigenvalue, at which it is accepted.
TOLERANCE = 1e-13
#: Highest degree of the polynomial, and by how much it may favour the first direction over the last wanted one.
DEGREE, SPREAD = 10, 1e6


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric matrix without negative eigenvalues, of
    ``size`` rows, with any columns. When a round brings little, twice as many
    columns are taken; with ``size`` of them the result is exact.
    """
    rng = np.random.default_rng(0)
    wanted = min(wanted, size)
    q = np.linalg.qr(rng.standard_normal((size, min(size, 8 * wanted))))[0]
    aq, before = product(q), math.inf
    while True:
        inner = q.T @ aq
        value, turn = np.linalg.eigh((inner + inner.T) / 2)
        value, turn = value[::-1], turn[:, ::-1]
        q, aq = q @ turn, aq @ turn
        top = max(value[0], 0.0)
        off = np.linalg.norm(aq[:, :wanted] - q[:, :wanted] * value[:wanted], axis=0).max()
        if off <= TOLERANCE * top or q.shape[1] == size:
            return value[:wanted], q[:, :wanted]
        if off > before / 1000:
            q = np.linalg.qr(np.hstack((q, rng.standard_normal((size, min(size, 2 * q.shape[1]) - q.shape[1])))))[0]
            aq, before = product(q), math.inf
            continue
        before = off
        # The polynomial stays within 1 on [0, 2 * half] and grows fast beyond.
        half = max(value[-1], 1e-9 * top) / 2
        first, last = (math.acosh(max(v / half - 1, 1.0)) for v in (value[0], value[wanted - 1]))
        degree = max(1, min(DEGREE, int(math.log(SPREAD) / max(first - last, 1e-9))))
        old, new = q, aq / half - q
        for _ in range(degree - 1):
            old, new = new, 2 * (product(new) / half - new) - old
        q = np.linalg.qr(new / np.linalg.norm(new, axis=0))[0]
        aq = product(q)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` whole numbers as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(rows: DataFrame, size: int, values: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of column ``x`` of an array that ``values`` finds for a block of them.

    Each task adds up its own blocks; a few tasks add up those sums, and the driver the rest.
    """
    def own(batches):
        total = sum(values(matrix(batch.column("x"), size)).reshape(-1) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield one_row(total)

    def others(batches):
        total = sum(matrix(part, len(part[0])).sum(axis=0) for batch in batches if len(part := batch.column("total")))
        if not np.isscalar(total):
            yield one_row(total)

    def one_row(total):
        return pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["total"])

    few = math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = f"total array<{kind}>"
    parts = rows.select("x").mapInArrow(own, schema).repartition(few).mapInArrow(others, schema).collect()
    return np.sum([r.total for r in parts], axis=0)


def exact_sums(rows: DataFrame, size: int) -> list[int]:
    """The sum of each entry of ``x``, exact at any size: each quarter of the 64 bits is summed on its own."""
    quarters = summed(rows, size, lambda x: np.stack([(x >> 48).sum(axis=0), *(((x >> k) & 0xFFFF).sum(axis=0) for k in (32, 16, 0))]), "long")
    return [sum(int(q) << k for q, k in zip(entry, (48, 32, 16, 0))) for entry in quarters.reshape(4, size).T]


def squared_distance(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact sum over the entries of (n * x - sum) squared, for each row."""
    reach = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
    exact = np.int64 if reach ** 2 * len(sums) < 2 ** 63 else object
    far = ((x.astype(exact) * n - np.array(sums, exact)) ** 2).sum(axis=1)
    return pa.array([Decimal(v) if v < 10 ** 38 else None for v in far.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row for each vector and component: ``key``, ``component`` from 1, ``whitened`` and figures of the fit.

    Entries count in whole steps of 1/256, rounded down. The covariance is that
    of the distinct vectors, each once, so that copies don't weigh. ``n`` is
    their number, ``deviation`` the exact squared distance of n times the vector
    from their sum (NULL from 10**38), ``explained`` the component's share of
    the variance, and ``identity_error`` the largest entry by which the
    whitened vectors' covariance differs from the identity.

    Left out are vectors that are NULL or empty, hold NULL, NaN or infinite
    entries, or are of another length than most (of several lengths equally
    common, the longest stays). Repeated rows and keys stay. Components without
    variance are left out, so that equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    entry = F.col(column)
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    whole = vectors.where(entry.isNotNull() & ~bad & (F.size(entry) > 0)).select(
        key, F.transform(entry, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    schema = f"{typed(vectors, key)}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fit = materialize(whole.select("x").distinct())
    most = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], schema)
    size, n = most["size"], most["count"]
    fit, whole = (df.where(F.size("x") == size) for df in (fit, whole))
    sums = exact_sums(fit, size)
    mean = np.array([s / n for s in sums])
    traces = []

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def values(x):
            centred = x - mean
            return np.append(centred.T @ (centred @ q), (centred ** 2).sum())

        total = summed(fit, size, values) / n
        traces.append(float(total[-1]))
        return total[:-1].reshape(q.shape)

    variance, directions = leading_eigenvectors(covariance_times, size, components)
    good = variance > 1e-12 * traces[0]
    if not good.any():
        return spark.createDataFrame([], schema)
    scaled, explained = directions[:, good] / np.sqrt(variance[good]), variance[good] / traces[0]
    k = len(explained)

    def products(x):
        w = (x - mean) @ scaled
        return w.T @ w

    error = float(np.abs(summed(fit, size, products).reshape(k, k) / n - np.eye(k)).max())

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"), size)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)), squared_distance(x, n, sums).take(row),
                pa.array(((x - mean) @ scaled).reshape(-1)), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
