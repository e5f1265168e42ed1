"""Sampled segmentations against enumeration of whole lattices, and exact round trips."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm.segmentation import (MODEL, WORDS, build_lattice, decode, load_vocabulary,
                                       sample_paths, segmented)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def enumerate_paths(text, vocabulary):
    """Every segmentation of a text of known characters with its probability."""
    weight = {t: w for t, w in zip(vocabulary.texts, vocabulary.weights) if len(t) > 1 or t.isascii()}
    ids = {t: i for i, t in enumerate(vocabulary.texts)}
    found = {}

    def go(rest, path, total):
        if not rest:
            found[tuple(path)] = math.exp(total)
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                go(rest[n:], [*path, ids[rest[:n]]], total + vocabulary.weights[ids[rest[:n]]])

    go(text.encode(), [], 0.0)
    scale = sum(found.values())
    return {p: w / scale for p, w in found.items()}


def test_samples_follow_the_distribution_without_replacement(vocabulary):
    text, runs, k = " of to", 4000, 3
    exact = enumerate_paths(text, vocabulary)
    words = WORDS.findall(text)
    lattice = build_lattice(set(words), vocabulary)
    starts = np.array([lattice.words[w] for w in words])
    first, pairs, weighed = Counter(), Counter(), Counter()
    for found in sample_paths(lattice, [starts] * runs, k, np.arange(runs, dtype="u8")):
        paths = [tuple(lattice.piece[p].tolist()) for p, _, _ in found]
        assert len(set(paths)) == k
        for path, (_, chance, inclusion) in zip(paths, found):
            assert math.exp(chance) == pytest.approx(exact[path], rel=1e-6)
            weighed[path] += math.exp(chance - inclusion) / runs
        first[paths[0]] += 1 / runs
        pairs[paths[0], paths[1]] += 1 / runs
    top = sorted(exact, key=exact.get)[-3:]
    for a in top:
        assert first[a] == pytest.approx(exact[a], abs=0.03)
        assert weighed[a] == pytest.approx(exact[a], abs=0.03)  # inclusion scores undo the selection
        for b in top:
            if a != b:
                assert pairs[a, b] == pytest.approx(exact[a] * exact[b] / (1 - exact[a]), abs=0.03)


def test_all_segmentations_of_a_small_text(vocabulary):
    exact = enumerate_paths(" it", vocabulary)
    lattice = build_lattice({" it"}, vocabulary)
    found, = sample_paths(lattice, [np.array([lattice.words[" it"]])], 50, np.array([1], "u8"))
    assert {tuple(lattice.piece[p].tolist()) for p, _, _ in found} == set(exact)
    assert all(i == pytest.approx(0, abs=1e-9) for _, _, i in found)


def test_round_trip_on_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "  a  b ", "\n\n", "▁x", "漢字 😀 é é", "\x00\t\r", "x" * 30_000,
             "word " * 20_000, *("".join(rng.choices("ab \né漢😀.", k=40)) for _ in range(100))]
    rows = [*enumerate(texts), (3, "  a  b "), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"ids": F.lit("x"), "sample": F.lit(1), "found": F.lit(None).cast("int")})
    found = segmented(spark, docs, "")
    got = found.collect()
    assert all(r.decodes for r in got)
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    texts_again = found.select("doc_id", decode(spark, F.col("ids"), model).alias("text")).distinct()
    assert {r.text for r in texts_again.collect()} == {text or "" for _, text in rows}
    assert Counter(r.sample for r in got)[0] == len(rows)
    assert sorted(map(str, segmented(spark, docs, "").collect())) == sorted(map(str, got))
    assert segmented(spark, docs.limit(0), "").count() == 0
