"""The language guesser beats the majority-code baseline on held-out posts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tagpulse.operators import language_guess as lg
from tagpulse.sources import tables


def test_held_out_accuracy(spark, sf001):
    posts = tables.read_posts(spark, sf001)
    labelled = lg.labelled_posts(posts, tables.read_language_names(spark, sf001))
    fold = F.pmod(F.xxhash64("post_id"), F.lit(5))
    train, held = labelled.where(fold != 0), labelled.where(fold == 0).persist()
    model, codes = lg.train(train)
    pred = lg.predict(held.select("post_id", "text"), model, codes).join(held, "post_id")
    accuracy = pred.agg(F.avg((F.col("guessed_lang") == F.col("code")).cast("double"))).first()[0]
    majority = held.groupBy("code").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy > majority + 0.15
    by_script = pred.where(F.col("code").isin("ja", "ar", "ko", "ru")).agg(
        F.avg((F.col("guessed_lang") == F.col("code")).cast("double"))).first()[0]
    assert by_script > 0.9


def test_guesses_cover_missing_codes(spark):
    # Made-up posts in two languages, and others without a usable code.
    rows = [(1, "en", "the cat sat on the mat"), (2, "en", "the dog sat on the log"),
            (3, "fr", "le chat est sur le tapis"), (4, "fr", "le chien est sur le lit"),
            (5, None, "the cat sat on the log"), (6, "und", "le chat est sur le lit"),
            (7, "", "the dog on the mat"), (8, None, None), (9, None, "漢字漢字")]
    posts = spark.createDataFrame(
        [(i, None, t, lang, None, None, None, 1, None) for i, lang, t in rows],
        "post_id long, created_at timestamp, text string, lang string, "
        "hashtag_entities array<struct<text:string>>, place struct<country:string>, "
        "geo struct<latitude:double,longitude:double>, user_id long, received_at timestamp")
    names = spark.createDataFrame([("en", "English"), ("fr", "French")], "code string, name string")
    got = {r.post_id: r.guessed_lang for r in lg.guess_missing_language(posts, names).collect()}
    assert got == {5: "en", 6: "fr", 7: "en", 9: "en"}


def test_trigrams_of_each_text():
    number = lambda gram: sum(ord(c) << 21 * (2 - i) for i, c in enumerate(gram))
    got = lg._trigrams(pa.array(["abc", "", None, "x", "a😀b"])).to_pylist()
    assert got == [[*map(number, grams)] for grams in (
        [" ab", "abc", "bc "], [], [], [" x "], [" a😀", "a😀b", "😀b ", "?b "])]
    assert lg._trigrams(pa.array([], pa.string())).to_pylist() == []


def test_a_trigram_is_one_row_for_all_codes(spark):
    rows = [(1, "en", "the cat"), (2, "fr", "the chat"), (3, "de", "the katze")]  # made up
    model, codes = lg.train(spark.createDataFrame(rows, "post_id long, code string, text string"))
    assert codes.count() == 3
    assert model.count() == model.select("gram").distinct().count()
