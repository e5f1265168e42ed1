"""Overlap with a benchmark against comparing every window with every item."""

import random
import re

import pytest

from tagpulse.llm.contamination import decontaminated, with_overlap


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items, window):
    words, hit, names, longest = split(text), set(), set(), 0
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    starts = [i for i in range(len(words))]
    for i in starts:
        if i not in hit:
            continue
        for _, item in items:
            item = split(item)
            for j in range(len(item)):
                n = 0
                while i + n < len(words) and j + n < len(item) and words[i + n] == item[j + n]:
                    n += 1
                longest = max(longest, n)
    return len(words), len(hit), sorted(names), longest


@pytest.mark.parametrize("letters,part_chars", [(1, 10 ** 6), (2, 10 ** 6), (40, 10 ** 6), (2, 300), (40, 300)])
def test_matches_brute_force(spark, letters, part_chars):
    rng = random.Random(letters)
    passage = lambda n: " ".join(f"W{rng.randrange(letters)}" for _ in range(n))
    items = [(i, passage(rng.choice([4, 5, 9, 12, 30]))) for i in range(8)]
    items += [(8, items[3][1]), (9, ""), (10, None), (11, "Ünï-cödé")]
    texts = ["  ".join(rng.choice([passage(6), rng.choice(items)[1] or "?", "other"]) for _ in range(6))
             for _ in range(60)]
    texts += [None, "", "...", "ünï cödé", "Ünï, cödé!", texts[0], "w0 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.overlap for r in with_overlap(docs, bench, window=5, part_chars=part_chars).collect()}
    for number, text in enumerate(texts[:-1]):
        found = got[number]
        want = plain(text, items, 5)
        assert (found.n_words, sum(h.stop - h.start for h in found.hits), found["items"]) == want[:3]
        assert found.longest == want[3] or (part_chars < 10 ** 6 and found.longest <= want[3])
    assert got[len(texts) - 1].n_words == 3000


def test_affected_documents_go(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d", "x", None), (1, "a b c d", "x", None), (2, "a b x d", "y", 3), (None, None, "z", 1)],
        "doc_id long, text string, item_id string, overlap int")
    bench = spark.createDataFrame([(None, "B C"), (7, "q")], "item_id long, text string")
    assert sorted(r.item_id for r in decontaminated(docs, bench).collect()) == ["y", "z"]
    assert decontaminated(docs, bench).columns == docs.columns
    assert decontaminated(docs, bench.limit(0)).count() == 4
    assert decontaminated(docs.limit(0), bench).count() == 0
