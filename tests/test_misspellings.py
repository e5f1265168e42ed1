"""Misspelt hashtags against comparing all pairs of spellings."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from fixtures import ts
from tagpulse import schemas
from tagpulse.operators.misspellings import misspelt_hashtags
from tagpulse.sources import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(values):
    uses = Counter(unicodedata.normalize("NFC", v).lower() for v in values if v is not None)
    digits = lambda s: [c for c in s if c in "0123456789"]
    out = set()
    for s, n in uses.items():
        found = []
        for t, m in uses.items():
            if len(s) < 4 or s == t or m < 10 * n or abs(len(s) - len(t)) > 2 or digits(s) != digits(t):
                continue
            d = edits(s, t)
            if d == 1 or d == 2 and min(len(s), len(t)) >= 8:
                found.append((d, -m, t))
        if found:
            d, m, t = min(found)
            out.add((s, n, t, -m, d))
    return out


@pytest.mark.parametrize("size", [4, 8, 11, 40, 90])
def test_made_up_spellings(spark, size):
    rng = random.Random(size)
    values = []
    for _ in range(6):
        word = "".join(rng.choice("abé7日") for _ in range(size + rng.randrange(-1, 3)))
        values += [word] * rng.choice([9, 10, 30])
        for _ in range(12):
            s = list(word)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(s))
                s[at:at + rng.randrange(2)] = rng.choice(["", "x", "7", s[at].upper()])
            values.append(unicodedata.normalize(rng.choice(["NFC", "NFD"]), "".join(s)))
    values += [None, ""]
    rows = [(i, i, 0, v, ts("2024-01-01 00:00:00"), None) for i, v in enumerate(values)]
    rows += [(i + 10_000, *r[1:]) for i, r in enumerate(rows)]  # replays don't count as uses
    got = [tuple(r) for r in misspelt_hashtags(spark.createDataFrame(rows, schemas.HASH_TAG)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(values) and got


def test_stored_hashtags(spark, odd):
    occ = tables.read_hash_tag(spark, odd)
    values = [r.value for r in tables.unique_occurrences(occ, "value").collect()]
    assert {tuple(r) for r in misspelt_hashtags(occ).collect()} == plain(values)
