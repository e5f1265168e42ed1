"""A modified Kneser-Ney model over the bytes of texts, counted by Spark.

N-grams are the last ``ORDER`` bytes up to a position, packed into an integer
under the number of the text's language.  Spark counts them over the whole
corpus and derives each shorter order from the distinct extensions of the next
longer one.  The finished model is a
table of log probabilities by n-gram and holds every n-gram of the corpus.

Documents are scored against one part of the table at a time, and the parts'
sums are added up for each document.  A part has about ``PART_GRAMS`` n-grams,
so the model may grow with the corpus without having to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import ROW_KEY, large, stored

ORDER = 5
PART_GRAMS = 1 << 22
BLOCK_BYTES = 4_000_000
#: Upper-case letters count as lower-case ones, digits as 0, control characters as spaces.
FOLDED = bytes(ord("0") if 48 <= c < 58 else 32 if c < 32 else c for c in bytes(range(256)).lower())


def _grams(texts: list[bytes], langs: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams that end at each byte of the texts, and the number of the text of each."""
    pad = bytes(ORDER - 1)
    chars = np.frombuffer(b"".join(pad + t.translate(FOLDED) for t in texts), "u1")
    sizes = np.array([len(t) for t in texts])
    keys = np.zeros(max(0, len(chars) - ORDER + 1), "i8")
    for i in range(ORDER):
        keys = keys << 8 | chars[i:i + len(keys)]
    whole = chars[ORDER - 1:] != 0
    keys = keys[whole] | np.repeat(np.array(langs, "i8") << 8 * ORDER, sizes)
    return keys, np.repeat(np.arange(len(texts)), sizes)


def blocks(texts: list[str | None], langs: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """N-grams, text numbers and the number of texts, for consecutive texts of bounded size."""
    raw, held, start = [], 0, 0
    for i, text in enumerate(texts):
        raw.append((text or "").encode())
        held += len(raw[-1])
        if held >= BLOCK_BYTES or i == len(texts) - 1:
            yield *_grams(raw, langs[start:i + 1]), len(raw)
            raw, held, start = [], 0, i + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.unique(keys, return_counts=True) for keys, _, _ in blocks(
            batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        if parts:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            sums = np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["gram", "n"])


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and more, from how many n-grams have counts 1 to 4.

    Where a count doesn't occur, as for short n-grams in a large corpus, half is taken off.
    """
    if not (ones and twos and threes and fours):
        return 0.5, 0.5, 0.5
    y = ones / (ones + 2 * twos)
    found = (1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def _suffix(gram: Column, order: int) -> Column:
    """A longer n-gram's last ``order`` bytes, with the language."""
    return gram.bitwiseAND(F.lit(-1 << 8 * ORDER | (1 << 8 * order) - 1))


def _context(gram: Column, order: int) -> Column:
    """All but an n-gram's last byte; the language keeps its place."""
    bytes_ = F.shiftright(gram.bitwiseAND(F.lit((1 << 8 * order) - 1)), 8)
    return gram.bitwiseAND(F.lit(-1 << 8 * ORDER)).bitwiseOR(bytes_)


def train(docs: DataFrame) -> DataFrame:
    """Log probability ``chance`` of each ``gram``'s last byte, from rows (text, lang number)."""
    counts = docs.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    orders = [stored(counts, "grams")]
    for order in range(ORDER - 1, 0, -1):
        orders.append(stored(orders[-1].groupBy(_suffix(F.col("gram"), order).alias("gram")).agg(
            F.count(F.lit(1)).alias("n")), "grams"))
    shorter = None
    for order, grams in enumerate(reversed(orders), 1):
        of_count = grams.where("n <= 4").groupBy("n").count().collect()
        cut = discounts(*(dict(map(tuple, of_count)).get(i, 0) for i in range(1, 5)))
        off = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        grams = grams.withColumns({"context": _context(F.col("gram"), order), "off": off})
        contexts = grams.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("share"))
        found = grams.join(large(contexts), "context").withColumn("below", _suffix(F.col("gram"), order - 1))
        lower = F.lit(1 / 256)
        if shorter is not None:
            found = found.join(large(shorter), "below")
            lower = F.col("lower")
        chance = (F.col("n") - F.col("off")) / F.col("total") + F.col("share") * lower
        found = stored(found.select("gram", chance.alias("chance")), "chances")
        shorter = found.select(F.col("gram").alias("below"), F.col("chance").alias("lower"))
    return found.select("gram", F.log("chance").cast("float").alias("chance"))


def part_sums(grams: np.ndarray, chances: np.ndarray, texts: list[str | None],
              langs: list[int]) -> np.ndarray:
    """Each text's sum of log probabilities over its n-grams among the sorted ``grams``."""
    out = [np.zeros(0)]
    for keys, text, n in blocks(texts, langs):
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        out.append(np.bincount(text, np.where(grams[at] == keys, chances[at], 0), n))
    return np.concatenate(out)


def surprise(rows: DataFrame, model: DataFrame) -> DataFrame:
    """(row key, surprise) of rows (row key, text, lang number) that the model was trained on.

    Surprise is the mean negative log probability per byte, the perplexity's
    logarithm; 0 for empty texts.
    """
    parts = -(-model.count() // PART_GRAMS)
    sums = [rows.select(ROW_KEY, F.lit(0.0).alias("sum"))] if not parts else []
    for part in range(parts):
        table = model.where(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part).toArrow()
        grams, chances = (table.column(i).to_numpy() for i in range(2))
        order = np.argsort(grams)
        if not len(order):
            continue
        held = rows.sparkSession.sparkContext.broadcast((grams[order], chances[order]))

        @F.pandas_udf("double")
        def add(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for texts, langs in batches:
                yield pd.Series(part_sums(*held.value, texts.tolist(), langs.tolist()))

        sums.append(stored(rows.select(ROW_KEY, (-add("text", "lang") / F.greatest(
            F.octet_length("text"), F.lit(1))).alias("sum")), "surprise"))
        held.destroy()
    total = sums[0]
    for more in sums[1:]:
        total = total.unionByName(more)
    return total.groupBy(ROW_KEY).agg(F.coalesce(F.sum("sum"), F.lit(0.0)).alias("surprise"))
