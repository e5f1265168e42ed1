"""Removal of repeated passages against comparing every window with all earlier ones."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import repeats
from tagpulse.llm.repeats import REACH, WINDOW, beginnings, without_repeats


def plain_kept(rows):
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        out[key] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    return out


def test_beginnings_depend_on_near_words_only():
    rng = np.random.default_rng(5)
    for letters in (2, 3, 10, 1000):
        codes = rng.integers(1, 2 ** 63, letters).astype("u8")
        for _ in range(300):
            window = codes[rng.integers(0, letters, WINDOW)]
            found = set()
            for _ in range(4):
                before, after = codes[rng.integers(0, letters, 9)], codes[rng.integers(0, letters, 9)]
                text = np.concatenate([before, window, after])
                at = beginnings(text, np.array([len(text)])) - 9
                found.add(tuple(at[(at >= REACH) & (at <= WINDOW - REACH)].tolist()))
            assert len(found) == 1 and found.pop()


@pytest.mark.parametrize("letters", [1, 2, 5, 4000])
def test_matches_brute_force(spark, letters):
    rng = random.Random(letters)
    word = lambda: f"w{rng.randrange(letters)}"
    passages = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 45, 60)]
    rows = [(i, rng.choice(" \n").join(rng.choice(passages) if rng.random() < 0.2 else word()
                                       for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(1000, rows[7][1]), (1001, None), (1002, ""), (-5, passages[4]), (1003, "x " * 50_000)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string").repartition(
        5).withColumns({"key": F.lit("x"), "starts": F.lit(1), "kept": F.lit(None).cast("int")})
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect()}
    assert got == plain_kept(rows)


def test_repeated_and_empty_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "a")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in without_repeats(docs).collect()) == [
        ("1", 0), ("1", 0), ("2", 30), ("None", 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_windows_of_one_hash_are_told_apart(monkeypatch):
    """With all first hashes equal, only the second ones decide."""
    plain = repeats.joined
    monkeypatch.setattr(repeats, "joined", lambda hashes, count, step=repeats.STEP: plain(
        hashes, count, step) * np.uint64(step != repeats.STEP or count != WINDOW))
    hashes = np.random.default_rng(1).integers(1, 2 ** 63, 50).astype("u8")
    hashes = np.concatenate([hashes, hashes[:30]])
    windows, checks = repeats.joined(hashes, WINDOW), repeats.joined(hashes, WINDOW, repeats.CHECK_STEP)
    assert set(windows.tolist()) == {0}
    order, again = repeats._later(windows, checks, np.zeros(len(windows), "i8"), np.arange(len(windows)))
    assert sorted(order[again].tolist()) == list(range(50, 61))
