"""I-Match fingerprints: edited texts against plain slicing, and the likeness of related texts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm.imatch import LEXICON_BITS, fingerprint_documents, lexicon, with_next


def test_every_row_gets_the_next_one(spark):
    keys = random.Random(3).sample(range(-500, 5000), 700)
    rows = with_next(spark.createDataFrame([(k, str(k)) for k in keys], "id long, text string"),
                     "id", ["text"], 9)
    order = sorted(keys)
    assert {r.id: r.next.text for r in rows.collect()} == {
        k: str(order[(i + 1) % len(order)]) for i, k in enumerate(order)}


def test_fingerprints(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(30, 400))) for i in range(0, 400, 2)}
    texts |= {401: texts[0], 403: None, 405: "", 407: "é", 409: "x" * 100_000, 411: "Only two"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprint_documents(spark, str(tmp_path)).collect()}
    order = sorted(texts)
    assert got.keys() == texts.keys()
    for i, key in enumerate(order):
        text, after = texts[key] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[key].n_chars == len(text)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_edited <= 1 and 0 <= got[key].near_next <= 1
        if text == edited:
            assert got[key].near_edited == 1
    assert got[0].fingerprint == got[401].fingerprint and got[403].near_next == 1
    prose = [got[i] for i in range(0, 398, 2)]
    assert sum(r.near_edited > r.near_next for r in prose) > 0.85 * len(prose)


def test_rare_words_never_add_up_to_a_term(spark):
    """More rare words than the bit map has bits: none of them is frequent, only the shared one is."""
    docs = spark.range(3000, numPartitions=8).select(F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(1200)), lambda i: F.concat(F.lit("w"), F.col("id") * 10_000 + i)),
        F.when(F.col("id") < 100, "shared")).alias("text"))
    assert 3000 * 1200 > 1 << LEXICON_BITS
    assert np.unpackbits(lexicon(docs).view("u1")).sum() == 1


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprint_documents(spark, str(tmp_path)).count() == 0
