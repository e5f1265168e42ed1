"""Target shares against a plain restatement, and the sampling's guarantees."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagpulse.llm.mixture import mix, mixed


def plain_targets(sizes, weights=(3, 1, 2), budget=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = dict.fromkeys(names, 0.0), set(names), budget * sum(sizes.values())
    while rest > 1e-9 and free:
        share = rest / sum(weight[s] for s in free)
        for s in free:
            target[s] += share * weight[s]
        rest = sum(max(0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < most * sizes[s]}
    return target


def test_targets_and_copies(spark):
    rows = [(i, "w " * (i % 40), s) for i in range(900)
            for s in [("b", "a", None, "a", "é", "a", "a", "Z")[i % 8]]]
    rows += [(None, None, "a"), (5, " \t", "empty"), (6, "x y z", "b"), (6, "x y z", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"size": F.lit("x"), "copies": F.lit(None).cast("int"), "rate": F.lit(0)})
    got = mix(docs.select("*", F.col("source").alias("of"))).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").replace(" ", "_").split())
    expected = plain_targets(sizes)
    assert {r.source_size: round(r.target, 6) for r in got} == {
        sizes[s]: pytest.approx(t, abs=1e-5) for s, t in expected.items()}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source_size] += r.copies * r.size
    for source, target in expected.items():
        assert abs(taken[sizes[source]] - target) <= 40
    assert sorted(map(str, mix(docs).collect())) == sorted(map(str, got))
    out = mixed(spark, docs, "")
    assert out.columns == docs.columns
    assert out.count() == sum(r.copies for r in got) == len(out.collect())
    assert mix(docs.limit(0)).count() == 0
