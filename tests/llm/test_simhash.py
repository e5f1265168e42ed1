"""Fingerprints and near-duplicate groups against plain restatements of their definition."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tagpulse.llm.components import smallest_reachable
from tagpulse.llm.simhash import near_duplicates, near_pairs, one_per_group, simhash


def plain_simhash(text, width):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles if s]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n ", "one", "One TWO", "a b c", "a b c d a b c d a",
                                  "Ärger mit Ä b", "x " * 5000])
def test_simhash_matches_its_definition(text):
    expected = plain_simhash(text, 3) if text != "Ärger mit Ä b" else None
    got = simhash(text, 3) % 2 ** 64
    if expected is None:  # only A-Z is lower-cased, and a no-break space is part of a word
        expected = xxhash.xxh64_intdigest("Ärger mit Ä b".encode(), 42)
    assert got == expected


def test_pairs_match_brute_force(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    fps = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2 ** 64 - 1)
                  for b in base for _ in range(8)} | {0, 1, 3, 7, 15})
    signed = [f - 2 ** 64 if f >> 63 else f for f in fps]
    got = near_pairs(spark.createDataFrame(list(enumerate(signed)), "id long, fp long"), 3)
    expected = {(i, j) for i, a in enumerate(fps) for j, b in enumerate(fps)
                if i < j and (a ^ b).bit_count() <= 3}
    assert sorted(tuple(sorted(r)) for r in got.collect()) == sorted(expected)  # each pair once


def test_lists_are_never_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("id", "xxhash64(id) AS fp").write.parquet(str(tmp_path / "nodes"))
    pairs = near_pairs(spark.read.parquet(str(tmp_path / "nodes")), 3)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_join_that_grows_with_the_corpus_is_broadcast(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "concat('text ', id) as text")
    for found in (near_duplicates(docs), one_per_group(spark, docs, "")):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = ([(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
             + [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 540)])
    root = {n: n for e in edges for n in e}
    for _ in range(len(root)):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = smallest_reachable(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, got.collect())) == {n: r for n, r in root.items() if n != r}


def test_groups_on_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text), (9, text.replace("w7 ", "w8 ")), (1, None), (2, " "), (4, ""),
            (8, "alone here with words"), (8, "alone here with words"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"fp": F.lit("x"), "root": F.lit(1), "id": F.lit(None).cast("int")})
    got = sorted(((r.doc_id, r.root) for r in near_duplicates(docs).collect()), key=str)
    near = 3 if (simhash(text, 3) ^ simhash(rows[2][1], 3)) % 2 ** 64 == 0 or bin(
        (simhash(text, 3) ^ simhash(rows[2][1], 3)) % 2 ** 64).count("1") <= 3 else 9
    assert got == sorted([(5, 3), (3, 3), (9, near), (1, 1), (2, 1), (4, 1), (8, 8), (8, 8),
                          (None, 3)], key=str)
    kept = one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == 3 + (near == 9)
    assert near_duplicates(docs.limit(0)).count() == 0
