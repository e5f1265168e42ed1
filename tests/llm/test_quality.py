"""Word statistics against a plain count, and the language model against its definition."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import perplexity
from tagpulse.llm.perplexity import ORDER, discounts, surprise, train
from tagpulse.llm.quality import good_documents, with_quality, word_statistics
from tagpulse.llm.tables import ROW_KEY


def plain_statistics(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = Counter(zip(words, words[1:], words[2:]))
    held = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1
            for j in range(3)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(held))


def test_word_statistics():
    rng = random.Random(8)
    parts = ["a", "b", "é", " ", " ", "\n", "\t", "#", "|", "\xa0", "\x1c", "the ", "cat ", "\r"]
    for text in [None, "", " \n", "a a a a", *("".join(rng.choices(parts, k=60)) for _ in range(500))]:
        assert word_statistics(text) == plain_statistics(text)


def plain_chance(history, texts):
    """Probability of each next byte after ``history`` by the model's recursive definition."""
    counts = [Counter() for _ in range(ORDER + 1)]
    for text in texts:
        padded = bytes(ORDER - 1) + text
        counts[ORDER].update(padded[i:i + ORDER] for i in range(len(text)))
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    out = {c: 1 / 256 for c in range(256)}
    for n in range(1, ORDER + 1):
        sizes = Counter(counts[n].values())
        cut = (0, *discounts(*(sizes[i] for i in range(1, 5))))
        context = history[len(history) - n + 1:]
        seen = {g[-1]: c for g, c in counts[n].items() if g[:-1] == context}
        if seen:
            total = sum(seen.values())
            free = sum(cut[min(c, 3)] for c in seen.values()) / total
            out = {b: (max(0, seen.get(b, 0) - cut[min(seen.get(b, 0), 3)])) / total + free * p
                   for b, p in out.items()}
    return out


def test_model_matches_its_definition(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcde  ", (9, 5, 3, 2, 1, 4, 4), k=80)) for _ in range(40)]
    docs = spark.createDataFrame([(t, 1) for t in texts] + [("zzzz", 2), (None, 1)],
                                 "text string, lang long")
    got = {r.gram: np.exp(r.chance) for r in train(docs).where(F.shiftright("gram", 8 * ORDER) == 1).collect()}
    raw = [t.encode() for t in texts]
    padded = [bytes(ORDER - 1) + t for t in raw]
    grams = {t[i:i + ORDER] for t in padded for i in range(len(t) - ORDER + 1)}
    assert got.keys() == {int.from_bytes(b"\1" + g) for g in grams}
    for history in sorted({g[:-1] for g in grams})[::15]:
        expected = plain_chance(history, raw)
        assert sum(expected.values()) == pytest.approx(1)
        for g in grams:
            if g[:-1] == history:
                # Orders below the longest share one set of discounts among languages.
                assert got[int.from_bytes(b"\1" + g)] == pytest.approx(expected[g[-1]], rel=0.05, abs=1e-4)


def test_surprise_adds_up_over_parts(spark, monkeypatch):
    texts = ["abab cab", "", None, "é abba", "abab cab", "zz"]
    rows = spark.createDataFrame([(i, t, 1 + i % 2) for i, t in enumerate(texts)],
                                 f"{ROW_KEY} long, text string, lang long")
    model = train(rows.select("text", "lang"))
    chances = {r.gram: r.chance for r in model.collect()}
    for size in (1 << 22, 7):
        monkeypatch.setattr(perplexity, "PART_GRAMS", size)
        got = {r[ROW_KEY]: r.surprise for r in surprise(rows, model).collect()}
        for i, text in enumerate(texts):
            raw = bytes(ORDER - 1) + (text or "").encode()
            found = [chances[int.from_bytes(bytes([1 + i % 2]) + raw[j:j + ORDER])]
                     for j in range(len(raw) - ORDER + 1)]
            assert got[i] == pytest.approx(-sum(found) / max(1, len(found)), abs=1e-6)


def test_rare_ngrams_stay_in_a_large_model(spark):
    docs = spark.createDataFrame([("ab" * 2_200_000, 1), ("quartz", 1)], "text string, lang long")
    grams = {r.gram for r in train(docs).collect()}
    assert {int.from_bytes(b"\1" + g) for g in (b"quart", b"uartz")} <= grams


def test_verdicts(spark):
    rng = random.Random(10)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randrange(2, 8)))
    prose = [(i, " ".join(word("aeinrst") for _ in range(120)), "en") for i in range(150)]
    odd = [(900, " ".join(word("ЖФЩЪЫ") for _ in range(120)), "en"), (901, None, "en"), (902, "", None),
           (903, "short text", "xx"), (904, "same three words " * 50, "en"), (0, prose[0][1], "en")]
    docs = spark.createDataFrame(prose + odd, "doc_id long, text string, lang string").withColumns(
        {"quality": F.lit("x"), "kept": F.lit(1), "n": F.lit(None).cast("int")})
    got = defaultdict(list)
    for r in with_quality(docs).collect():
        got[r.doc_id].append(r.quality)
    assert all(q.kept for i in range(150) for q in got[i]) and len(got[0]) == 2
    assert not any(got[i][0].kept for i in range(900, 905))
    assert not got[900][0].base_failed and got[904][0].base_failed
    kept = good_documents(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 151
    assert with_quality(docs.limit(0)).count() == 0


def test_junk_in_the_script_of_the_corpus_is_rejected(spark):
    rng = random.Random(11)
    text = lambda weights: " ".join("".join(rng.choices("abcd", weights, k=rng.randrange(2, 8)))
                                    for _ in range(120))
    # Junk made up for the test: the corpus's letters, but all equally frequent.
    docs = spark.createDataFrame([(i, text((4, 3, 2, 1)), "en") for i in range(400)]
                                 + [(900, text((1, 1, 1, 1)), "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.quality for r in with_quality(docs).collect()}
    assert not got[900].kept and not got[900].base_failed
    assert sum(got[i].kept for i in range(400)) >= 398


def test_a_rare_language_has_a_band_of_its_own(spark):
    """Documents of a language with a tiny share are judged by their own kind, not as junk of others."""
    rng = random.Random(12)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(60))
    docs = [(i, text("aeinrst"), "en") for i in range(3000)] + [(5000, text("ЖФЩЪЫ"), "xx"), (5001, text("漢字語文"), "yy")]
    got = {r.doc_id: r.quality for r in with_quality(spark.createDataFrame(
        docs, "doc_id long, text string, lang string")).collect()}
    assert got[5000].kept and got[5001].kept
