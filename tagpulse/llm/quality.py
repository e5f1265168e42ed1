"""Quality rules: word statistics, and perplexity bands per language.

A document is rejected if it is short or repeats itself, or if the corpus's own
language model finds it far more or far less surprising than other documents
in its language.  Bands lie around the language's median, in multiples of the
distance between its quartiles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.perplexity import surprise, train
from tagpulse.llm.tables import ROW_KEY, documents, large, stored

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Widths of a band below and above the median.  Copies of a document make each other less
#: surprising, so the lower width is large: one of them must stay.  The upper width is fitted on
#: 3,534 labelled documents: the narrowest, in quarters, to reject at most one in 1,000 good ones.
BELOW, ABOVE = 20.0, 2.75
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def word_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated 3-word windows.

    Words are separated by ASCII white space only.  A null text has none.
    """
    text = text or ""
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(counts := Counter(windows)) < len(windows):
        end = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def with_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with a struct ``quality``: the statistics, surprise, base_failed and kept.

    Texts are judged whole, each by the model and the band of its language.
    Documents without a language are judged together.  Repeated rows get equal
    verdicts.
    """
    # Languages are numbered from 1 on; the window holds one row for each.
    langs = stored(docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("__name")).distinct().select(
        "__name", F.row_number().over(Window.orderBy("__name")).cast("long").alias("__lang")), "languages")

    @F.pandas_udf("struct<" + ",".join(f"{c}:long" for c in STATS) + ">")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([word_statistics(t) for t in texts], columns=STATS, dtype="int64")

    found = F.col("__found")
    failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    numbered = docs.join(langs, docs[lang] == langs["__name"], "left").drop("__name")
    rows = stored(numbered.withColumns({ROW_KEY: F.monotonically_increasing_id(),
                                        "__lang": F.coalesce("__lang", F.lit(0)),
                                        "__found": measure(F.col(text))})
                  .withColumn("__failed", failed), "quality")
    texts = rows.select(ROW_KEY, F.col(text).alias("text"), F.col("__lang").alias("lang"))
    surprises = surprise(texts, train(texts.select("text", "lang")))
    rows = rows.join(large(surprises.withColumnRenamed("surprise", "__surprise")), ROW_KEY)
    bands = stored(rows.where("not __failed").groupBy("__lang").agg(F.percentile_approx(
        "__surprise", [0.25, 0.5, 0.75], 10_000).alias("__band")), "bands")
    rows = rows.join(bands, "__lang", "left")
    low, middle, high = (F.col("__band")[i] for i in range(3))
    inside = F.coalesce(F.col("__surprise").between(
        middle - BELOW * (high - low) - 1e-6, middle + ABOVE * (high - low) + 1e-6), F.lit(False))
    verdict = F.struct(*(found[c].alias(c) for c in STATS), F.col("__surprise").alias("surprise"),
                       F.col("__failed").alias("base_failed"),
                       (~F.col("__failed") & inside).alias("kept"))
    return rows.select(*(c for c in docs.columns if c != "quality"), verdict.alias("quality"))


def document_quality(spark, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = documents(spark, root, "doc_id", "text", "lang")
    return with_quality(docs).select("doc_id", "quality.*")


def good_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass."""
    return with_quality(docs).where("quality.kept").select(*docs.columns)
