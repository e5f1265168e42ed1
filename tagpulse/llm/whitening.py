"""Whiten embeddings: rotate and scale them so that their components are uncorrelated.

Entries are first put on a grid of whole numbers, which makes all sums exact and
the same in every run.  Covariances come from squares alone: Spark sums the
squared centred values of every dimension and of the sum of every two
dimensions.  As ``Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b)``, differences of
these give all cross-covariances, and an eigendecomposition the components.

The driver receives one number per pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Components with a smaller share of the variance can't be told from rounding.
LEAST_SHARE = 1e-12
LARGEST = 2.0 ** 50
WHOLE = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """What turns vectors into uncorrelated components of variance 1."""
    rows: int
    centre: np.ndarray  # whole numbers near the means
    rest: np.ndarray  # sums of the entries less the centre
    vectors: np.ndarray  # components in columns
    values: np.ndarray  # their variances
    explained: np.ndarray  # their shares of the whole variance


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers within the grid."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= F.lit(LARGEST), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _grid(column: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers, a row for each."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat).astype("i8").reshape(len(column), -1) + SHIFT


def _squares(values: np.ndarray) -> np.ndarray:
    """Exact sums of squares by column."""
    if not values.size or float(np.abs(values).max()) ** 2 * len(values) < 2 ** 62:
        return np.einsum("ij,ij->j", values, values).astype(object)
    return (values.astype(object) ** 2).sum(axis=0)


def _summed(vectors: DataFrame, part: Callable[[pa.Array], dict], keys: list[str], kind: str) -> list:
    """Sums over all rows of what ``part`` gives for a batch, by the keys."""
    arrow = pa.float64() if kind == "double" else WHOLE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, list] = {}
        for batch in batches:
            for key, values in part(batch.column(0)).items():
                total[key] = [a + b for a, b in zip(total[key], values)] if key in total else list(values)
        rows = [(*key, i, v if kind == "double" else Decimal(int(v)))
                for key, values in total.items() for i, v in enumerate(values)]
        columns = list(zip(*rows)) or [[]] * (len(keys) + 1)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int32()) for c in columns[:-1]), pa.array(columns[-1], arrow)], [*keys, "total"])

    schema = ", ".join(f"{k} int" for k in keys) + f", total {kind}"
    return vectors.mapInArrow(run, schema).groupBy(*keys).agg(F.sum("total").alias("total")).collect()


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of one column of usable vectors; none if they don't vary.

    Vectors of another length than the most common one (of equals, the
    longest) are left out.
    """
    def sums(column: pa.Array) -> dict:
        sizes, out = pc.list_value_length(column), {}
        for size in pc.unique(sizes).to_pylist():
            rows = _grid(column.filter(pc.equal(sizes, size)))
            out[size,] = [len(rows), *rows.astype(object).sum(axis=0)]
        return out

    totals: dict[int, dict[int, int]] = {}
    for size, i, total in _summed(vectors, sums, ["size", "i"], "decimal(38,0)"):
        totals.setdefault(size, {})[i] = int(total)
    if not totals:
        return None
    size = max(totals, key=lambda s: (totals[s][0], s))
    count = totals[size][0]
    total = np.array([totals[size][i + 1] for i in range(size)], object)
    centre = (total + count // 2) // count
    rest, centre = total - count * centre, centre.astype("i8")

    def squares(column: pa.Array) -> dict:
        rows = _grid(column) - centre
        return {(-1,): _squares(rows)} | {
            (i,): _squares(rows[:, i:i + 1] + rows[:, i + 1:]) for i in range(size - 1)}

    own = vectors.where(F.size(vectors.columns[0]) == size)
    found = {(i, j): int(t) for i, j, t in _summed(own, squares, ["i", "j"], "decimal(38,0)")}
    spread = [count * found[-1, i] - rest[i] ** 2 for i in range(size)]  # variances times count squared
    covariance = np.diag([v / count ** 2 for v in spread])
    for i in range(size):
        for j in range(i + 1, size):
            both = count * found[i, j - i - 1] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - spread[i] - spread[j]) / (2 * count ** 2)
    whole = sum(spread) / count ** 2
    if not whole:
        return None
    values, directions = np.linalg.eigh(covariance)
    best = [i for i in range(size - 1, -1, -1) if values[i] > LEAST_SHARE * whole][:components]
    return Whitening(count, centre, rest, directions[:, best], values[best], values[best] / whole)


def _applied(column: pa.Array, fit: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Components of each vector, and its values less the centre."""
    rows = _grid(column) - fit.centre
    return (rows - (fit.rest / fit.rows).astype("f8")) @ fit.vectors / np.sqrt(fit.values), rows


def whitened(vector: Column, fit: Whitening) -> Column:
    """``components`` of a vector of the fit's length, and its ``deviation``.

    The deviation sums the squares of ``rows * entry - total`` over the
    dimensions, exactly; where that exceeds a long, it is null.
    """
    kind = pa.struct([("deviation", pa.int64()), ("components", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found, rows = _applied(column, fit)
            far = _squares_of_rows(rows, fit)
            yield pa.StructArray.from_arrays(
                [pa.array([d if d < 2 ** 63 else None for d in far], pa.int64()),
                 pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="i4") * found.shape[1], found.ravel())],
                fields=list(kind))

    return F.arrow_udf(run, "struct<deviation:long,components:array<double>>")(vector)


def _squares_of_rows(rows: np.ndarray, fit: Whitening) -> list[int]:
    most = float(np.abs(rows).max(initial=0)) * fit.rows + float(max(abs(fit.rest)))
    if most ** 2 * len(fit.rest) < 2 ** 62:
        far = fit.rows * rows - fit.rest.astype("i8")
        return np.einsum("ij,ij->i", far, far).tolist()
    return ((fit.rows * rows.astype(object) - fit.rest) ** 2).sum(axis=1).tolist()


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    def products(column: pa.Array) -> dict:
        found, _ = _applied(column, fit)
        return {(-1,): found.sum(axis=0).tolist()} | dict(
            zip(((i,) for i in range(found.shape[1])), (found.T @ found).tolist()))

    own = vectors.where(F.size(vectors.columns[0]) == len(fit.centre))
    size = len(fit.values)
    sums = np.zeros((size + 1, size))
    for i, j, total in _summed(own, products, ["i", "j"], "double"):
        sums[i, j] = total / fit.rows  # the means come last
    covariance = sums[:-1] - np.outer(sums[-1], sums[-1])
    return float(np.abs(covariance - np.eye(size)).max())


def whitened_rows(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``rows`` with a usable vector, each with a ``whitening`` of it.

    That holds ``n`` (vectors fitted), ``deviation``, ``components`` (by falling
    variance), ``explained`` (their shares of the variance) and
    ``identity_error``.  Rows go if their vector is null, empty, of an uncommon
    length, or has an entry that is null, not finite or beyond 2**50.  Repeated
    rows count as often as they occur.  Where vectors don't vary, no row remains.
    """
    vector = F.col(column).cast("array<double>")
    fine = rows.where(usable(vector))
    vectors = fine.select(vector.alias("vector"))
    fit = fitted(vectors, components)
    if fit is None:
        return rows.where(F.lit(False)).withColumn("whitening", F.lit(None).cast(
            "struct<n:long,deviation:long,components:array<double>,explained:array<double>,identity_error:double>"))
    error = identity_error(vectors, fit)
    own = fine.where(F.size(column) == len(fit.centre)).withColumn("whitening", whitened(vector, fit))
    return own.withColumn("whitening", F.struct(
        F.lit(fit.rows).cast("long").alias("n"), "whitening.deviation", "whitening.components",
        F.array(*map(F.lit, fit.explained.tolist())).alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings(spark, root: str) -> DataFrame:
    """Each embedding's whitened components, one row for each."""
    found = whitened_rows(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitening.components", "whitening.explained")).alias("at", "part")
    return found.select("vec_id", "whitening", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "whitening.n", "whitening.deviation",
        F.col("part.components").alias("whitened"), F.col("part.explained").alias("explained"),
        "whitening.identity_error")
