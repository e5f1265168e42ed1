"""Whitened vectors against covariances computed directly."""

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm.whitening import whitened_rows

NAN, INF = float("nan"), float("inf")


def test_matches_direct_covariance(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype("f4").tolist()
    data += [data[0], data[0]]
    odd = [None, [], [None] * 6, data[1][:5] + [NAN], data[1][:5] + [INF], data[1][:5] + [-INF], [1.0] * 5]
    rows = spark.createDataFrame(list(enumerate(data + odd)), "vec_id long, embedding array<float>").repartition(
        7).withColumns({"n": F.lit("x"), "vector": F.lit(None).cast("int")})
    found = whitened_rows(rows, components=4)
    got = {r.vec_id: r.whitening for r in found.collect()}
    assert set(got) == set(range(len(data))) and "vector" in found.columns

    x = [[int(np.floor(64 * c)) + 1_000_000 for c in row] for row in data]
    sums = [sum(column) for column in zip(*x)]
    n = len(x)
    far = [[n * v - s for v, s in zip(row, sums)] for row in x]
    assert [got[i].deviation for i in range(n)] == [sum(v * v for v in row) for row in far]
    exact = [[float(Fraction(sum(r[i] * r[j] for r in far), n ** 3)) for j in range(6)] for i in range(6)]
    values, vectors = np.linalg.eigh(np.array(exact))
    want = np.array(far, "f8") / n @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i].components for i in range(n)])
    assert np.abs(have * np.sign((have * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert got[0].n == n and got[0].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    data = [[2.0 ** 40, 1.0], [-(2.0 ** 40), 1.0], [3.0, 1.0]]
    rows = spark.createDataFrame([(d,) for d in data], "embedding array<double>")
    got = whitened_rows(rows).collect()
    assert len(got) == 3 and all(len(r.whitening.components) == 1 for r in got)
    assert got[0].whitening.identity_error < 1e-9 and None in {r.whitening.deviation for r in got}


def test_nothing_to_fit(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],), (None,)], "embedding array<float>")
    assert whitened_rows(rows).count() == 0 and whitened_rows(rows.limit(0)).count() == 0
