"""Guess a language code for posts whose code is missing, empty or undetermined.

A multinomial naive Bayes model over character trigrams of the lower-cased
whole text, trained with Spark aggregations on posts whose code is known:
counts per (code, trigram) form the model.  It has one row per trigram with
the weights of all codes, so scoring joins each trigram of a post to one row.
Only codes seen with at least one of a post's trigrams are scored for it.  Codes are normalised to their base subtag in lower case ('en-gb' ->
'en'); unknown codes that are not in the code table are not learned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root
from tagpulse.sources.tables import unique_posts

UNDETERMINED = ("", "und")


def base_code(lang: Column) -> Column:
    return F.split(F.lower(F.trim(lang)), "-").getItem(0)


def needs_guess(lang: Column) -> Column:
    return lang.isNull() | F.lower(F.trim(lang)).isin(*UNDETERMINED)


def _trigrams(texts: pa.Array) -> pa.Array:
    """All overlapping trigrams of each text, as numbers of three code points of 21 bits.

    One that starts beyond U+FFFF, such as an emoji, counts again with '?' in its place.
    """
    padded = [f" {t} " if t else "" for t in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype("i8")
    ends = np.cumsum([0, *map(len, padded)])
    times = 1 + (points > 0xFFFF)
    for back in (1, 2):  # no trigram starts at the last two characters of a text
        times[ends[1:][np.diff(ends) > 0] - back] = 0
    starts = np.repeat(np.arange(len(points)), times)
    first = np.where(np.diff(starts, prepend=-1) == 0, ord("?"), points[starts])
    offsets = np.concatenate([[0], np.cumsum(times)])[ends]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(
        first << 42 | points[starts + 1] << 21 | points[starts + 2], pa.int64()))


def trigrams(text: Column) -> Column:
    """The trigrams of the whole lower-cased text, padded with a space at both ends."""
    return F.arrow_udf(_trigrams, "array<bigint>")(F.lower(text))


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model tables from (post_id, code, text).

    The model has each trigram with a weight per code, in the order of codes:
    how much likelier (Laplace-smoothed) it is than a trigram never seen with
    the code, as a logarithm.  The codes have their prior and the
    log-probability of an unseen trigram.
    """
    # (code, gram) counts are small next to the text; materialise them once
    # for the vocabulary size, the totals and the model.
    checkpoint_root(labelled.sparkSession)
    counts = labelled.select("code", F.explode(trigrams(F.col("text"))).alias("gram")).groupBy(
        "code", "gram").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    vocab = counts.select("gram").distinct().count()
    totals = counts.groupBy("code").agg(F.sum("c").alias("total"))
    docs = labelled.groupBy("code").agg(F.count(F.lit(1)).alias("docs"))
    all_docs = F.sum("docs").over(Window.partitionBy(F.lit(1)))
    codes = docs.join(totals, "code").select(
        "code", (F.log(F.col("docs")) - F.log(all_docs)).alias("prior"),
        (-F.log(F.col("total") + F.lit(vocab))).alias("unseen")).checkpoint()
    weights = [F.max(F.when(F.col("code") == r.code, F.log(F.col("c") + 1)))
               for r in codes.orderBy("code").collect()]
    model = counts.groupBy("gram").agg(F.array(*weights).cast("array<double>").alias("weights"))
    return model.checkpoint(), codes  # stored, so that a very common trigram's posts can be dealt out


def predict(posts: DataFrame, model: DataFrame, codes: DataFrame) -> DataFrame:
    """Most likely code per post with its posterior among the scored codes.

    A text without a known trigram gets the most common code, with its share.
    """
    known = codes.orderBy("code").collect()  # at most the languages of the code table
    grams = posts.select("post_id", trigrams(F.col("text")).alias("grams")).select(
        "post_id", F.size("grams").alias("len"), F.explode("grams").alias("gram"))
    sums = grams.join(model, "gram").groupBy("post_id").agg(
        F.max("len").alias("len"), *[F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(known))])
    scores = F.array(*[F.struct((F.col(f"s{i}") + r.prior + F.col("len") * r.unseen).alias("score"),
                                F.lit(r.code).alias("code")) for i, r in enumerate(known)])
    scored = sums.select("post_id", scores.cast("array<struct<score:double,code:string>>").alias("scores"))
    top = scored.withColumn("top", F.array_max("scores"))  # codes without a score come last
    best = top.select("post_id", F.col("top.code").alias("code"), (1 / F.aggregate(
        "scores", F.lit(0.0), lambda total, s: total + F.coalesce(F.exp(s["score"] - F.col("top.score")), F.lit(0.0))
    )).alias("p"))
    common = codes.orderBy(F.col("prior").desc(), "code").select("code", F.exp("prior")).first() or (None, None)
    return posts.where(F.col("text").isNotNull()).select("post_id").join(best, "post_id", "left").select(
        "post_id", F.coalesce("code", F.lit(common[0]).cast("string")).alias("guessed_lang"),
        F.coalesce("p", F.lit(common[1]).cast("double")).alias("probability"))


def labelled_posts(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Posts with a known code from the code table, one per post_id."""
    one = unique_posts(posts.where(~needs_guess(F.col("lang"))), "lang", "text")
    coded = one.withColumn("code", base_code(F.col("lang")))
    known = names.select(F.col("code").alias("k"))
    return coded.join(known, coded["code"] == known["k"], "left_semi").select(
        "post_id", "code", "text")


def guess_missing_language(posts: DataFrame, names: DataFrame) -> DataFrame:
    """post_id, lang as stored, guessed_lang and its probability, for posts
    whose code is null, empty or 'und' and whose text is present."""
    model, codes = train(labelled_posts(posts, names))
    todo = unique_posts(posts.where(needs_guess(F.col("lang"))), "lang", "text")
    guesses = predict(todo.select("post_id", "text"), model, codes)
    return todo.select("post_id", "lang").join(guesses, "post_id")
