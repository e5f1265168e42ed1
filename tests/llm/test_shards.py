"""Shard capacities against exhaustive search, and the assignment's guarantees."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm.shards import assign_shards, boundaries, cuts, smallest_capacity


def loads(sizes, begins):
    edges = [0, *begins, len(sizes)]
    return [sum(sizes[a:b]) for a, b in zip(edges, edges[1:])]


def test_capacity_and_cuts_match_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice((1, 2, 5, 30)) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        best = min(max(loads(sizes, c)) for c in combinations(
            sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1))
        assert smallest_capacity(np.array(sizes), shards) == best
        begins = cuts(np.array(sizes), shards)
        assert begins == sorted(begins) and len(begins) == shards - 1
        assert max(loads(sizes, begins)) == best


def test_refined_histogram_finds_the_optimum_over_all_groups(spark):
    rng = random.Random(3)
    for heavy in ([], [40_000]):
        groups = sorted((rng.getrandbits(64) - 2 ** 63, s)
                        for s in [*(rng.randrange(1, 60) for _ in range(4000)), *heavy])
        begins = boundaries(spark.createDataFrame(groups, "hash long, bytes long"), 16)
        sizes = np.array([s for _, s in groups])
        at = np.searchsorted([h for h, _ in groups], begins)
        assert max(loads(sizes, at)) == smallest_capacity(sizes, 16)


def test_assignment_on_odd_rows(spark):
    rows = [(i, f"text {i % 50} " * (i % 7)) for i in range(300)] + [
        (None, None), (7, ""), (7, ""), (9, "long " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"shard": F.lit("x"), "hash": F.lit(1), "size": F.lit(None).cast("int")})
    got = assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    assert sum(r["size"] for r in got) == sum(len(t or "") + 1 for _, t in rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    texts = {}
    for r in got:
        assert texts.setdefault(r.crc, r.shard) == r.shard
    assert assign_shards(docs.limit(0)).count() == 0
