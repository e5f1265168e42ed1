"""SimHash near-duplicate groups.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Two fingerprints of eight bytes that differ in at
most ``distance`` bits agree in at least ``8 - distance`` byte positions.  The
inverted index therefore lists fingerprints under several byte positions at
once: the position sets are chosen so that any pair with enough equal bytes
meets in at least one list.  Where a pair meets, its equal bytes are tallied; it
is kept if they reach the guaranteed minimum, in the list of the first of them
only, and then verified bit by bit.

Equal fingerprints collapse to one node before anything is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.components import smallest_reachable
from tagpulse.llm.tables import ROW_KEY, documents, keyed, large, stored

HASH_SEED = 42
BYTES = 8
LOWEST_BITS = 0x0101010101010101


def simhash(text: str | None, width: int) -> int:
    """Signed 64-bit fingerprint over the text's ``width``-word shingles, repeats included.

    ASCII letters are lower-cased.  A text of fewer words is one shingle; one
    without words, or a null, has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED)
              for a, b in zip(starts, ends[min(width, len(words)) - 1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, BYTES), axis=1)
    majority = 2 * bits.sum(axis=0, dtype="i8") > len(hashes)
    return int(np.packbits(majority).view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """Column of fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return run(text)


def _equal_bytes(a: Column, b: Column) -> Column:
    """The lowest bit of each byte that two numbers have in common."""
    bits = a.bitwiseXOR(b)
    for step in (4, 2, 1):  # gathers all differences of a byte in its lowest bit
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
    return F.bitwise_not(bits).bitwiseAND(F.lit(LOWEST_BITS))


def near_pairs(nodes: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of ``id`` whose different fingerprints ``fp`` are within ``distance`` bits."""
    least = BYTES - distance
    chosen = [sum(1 << 8 * i for i in places) for places in combinations(range(BYTES), least)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    lists = nodes.select("id", "fp", F.inline(F.array(*(F.struct(
        F.lit(places).alias("positions"), F.col("fp").bitwiseAND(F.lit(signed(places * 255))).alias("bytes"))
        for places in chosen))))
    other = lists.toDF("id2", "fp2", "positions2", "bytes2")
    shared, positions = _equal_bytes(F.col("fp"), F.col("fp2")), F.col("positions")
    # A pair counts where the equal bytes left out all lie below those of the list.
    first = shared.bitwiseXOR(positions) < positions.bitwiseAND(-positions)
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= distance
    return lists.join(large(other), (positions == F.col("positions2")) & (F.col("bytes") == F.col("bytes2"))
                      & (F.col("fp") < F.col("fp2")) & close & (F.bit_count(shared) >= least) & first).select(
        F.col("id").alias("a"), F.col("id2").alias("b"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    width: int = 3, distance: int = 3) -> DataFrame:
    """(key, fp, root) per row: its fingerprint and the smallest key reachable over close ones.

    Rows without a text have the fingerprint 0 and link like any other.
    Repeated rows each keep their own result row.  A null key stays null and
    takes the root of its fingerprint's group.
    """
    rows = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), width).alias("fp")),
                  "fingerprints")
    nodes = stored(rows.groupBy("fp").agg(F.min("key").alias("id")), "fingerprint-nodes")
    roots = smallest_reachable(near_pairs(nodes.where("id is not null"), distance))
    labels = nodes.join(large(roots), nodes.id == roots.node, "left").select(
        "fp", F.coalesce("root", "id").alias("root"))
    return rows.join(large(labels), "fp").select(F.col("key").alias(key), "fp", "root")


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near duplicates."""
    found = near_duplicates(documents(spark, root, "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("root").alias("component_id"))


def one_per_group(spark, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    rows = keyed(docs, "documents")
    found = near_duplicates(rows, key=ROW_KEY)
    first = found.where(F.col(ROW_KEY) == F.col("root")).select(ROW_KEY)
    return rows.join(large(first), ROW_KEY, "left_semi").select(*docs.columns)
