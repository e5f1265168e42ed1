"""I-Match fingerprints of documents, computed by Spark's own functions.

Terms that occur in too many or too few documents are set aside.  The others
form the lexicon.  A document's distinct lexicon terms are sorted and hashed
once for each of several random subsets of the lexicon, so a changed term
alters only the hashes of the subsets that hold it.  Coarse subsets suit short
documents and fine ones long documents.

Documents are counted for each term of its own.  The lexicon is then a bit map
over hashed terms of a fixed size, as few terms can lie within the band: at most
a thousand times as many as a document has distinct words on average.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import documents

LEXICON_BITS = 20
#: Shares of the documents between which a lexicon term occurs.
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
#: A subset holds one in so many terms; there are SUBSETS of each.
RATES = (16, 64, 256)
SUBSETS = 16
#: Ranges of keys hold texts of about so many bytes at most.
RANGE_BYTES = 16_000_000
SPACE = r"[\x20\x09-\x0D]+"


def _terms(text: Column) -> Column:
    """Hashes of a text's distinct words, letters lower-cased."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _bit(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - LEXICON_BITS)


def lexicon(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Bit map, as 64-bit integers, of the hashed terms whose document share lies in the band."""
    total = docs.count()
    terms = docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").count().where(
        F.col("count").between(LEAST_SHARE * total, MOST_SHARE * total))
    words = terms.select(_bit(F.col("term")).alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect()
    out = np.zeros(1 << LEXICON_BITS - 6, "i8")
    for at, bits in words:
        out[at] = bits
    return out


def _known_terms(text: Column, bits: Column) -> Column:
    """Sorted lexicon terms of a text."""
    return F.sort_array(F.filter(_terms(text), lambda t: F.getbit(F.element_at(
        bits, (F.shiftright(_bit(t), 6) + 1).cast("int")), _bit(t).bitwiseAND(63).cast("int")) == 1))


def _hashes(rate: int) -> Column:
    """One 32-bit hash for each subset of a rate; 0 where a document has none of its terms."""
    terms = F.col(f"__terms_{rate}")
    held = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.filter(
        terms, lambda t: t.bitwiseAND(rate - 1) == i))
    hashes = F.transform(held, lambda some: F.when(F.size(some) == 0, 0).otherwise(
        F.xxhash64(some).bitwiseAND(0xFFFFFFFF)))
    return F.when(F.size(terms) == 0, F.array_repeat(F.lit(0).cast("long"), SUBSETS)).otherwise(hashes)


def with_hashes(docs: DataFrame, bits: np.ndarray, text: str = "text",
                name: str = "hashes") -> DataFrame:
    """Add a text's subset hashes.  A text without a term in any subset is hashed as a whole."""
    whole = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(0xFFFFFFFF).bitwiseOR(1)
    return (docs.withColumn("__terms", _known_terms(F.col(text), F.lit(bits)))
            .withColumns({f"__terms_{rate}": F.filter(
                "__terms", lambda t, r=rate: t.bitwiseAND(r - 1) < SUBSETS) for rate in RATES})
            .withColumn(name, F.concat(*map(_hashes, RATES)))
            .withColumn(name, F.when(F.array_max(name) == 0, F.array_repeat(
                whole, SUBSETS * len(RATES))).otherwise(F.col(name)))
            .drop("__terms", *(f"__terms_{rate}" for rate in RATES)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets of which either document has a term."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs)


def fingerprint(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str], parts: int) -> DataFrame:
    """Add ``next``: those columns of the row with the next larger key, the last taking the first's.

    Rows are dealt to ranges of keys.  Each range also gets a copy of the first
    row of the range after it, so no range waits for another.
    """
    cuts = rows.select(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5])).first()[0]
    cut = F.lit(np.array(cuts or [0], "i8"))
    part = F.size(F.filter(cut, lambda c: c <= F.col(key)))
    firsts = sorted(map(tuple, rows.groupBy(part.alias("part")).agg(F.min(key)).collect()))
    if not firsts:
        return rows.withColumn("next", F.struct(*columns))
    heads = F.lit(np.array([first for _, first in firsts], "i8"))
    before = F.lit(np.array([firsts[i - 1][0] for i in range(len(firsts))], "i4"))
    lent = F.element_at(before, F.array_position(heads, F.col(key)).cast("int"))
    own = rows.withColumns({"__part": part, "__lent": F.lit(0)})
    copies = rows.where(F.array_contains(heads, F.col(key))).withColumns({"__part": lent, "__lent": F.lit(1)})
    order = Window.partitionBy("__part").orderBy("__lent", key)
    return own.unionByName(copies).withColumn("next", F.lead(F.struct(*columns)).over(order)).where(
        "__lent = 0").drop("__part", "__lent")


def fingerprint_documents(spark, root: str) -> DataFrame:
    """Fingerprints of every document and of an edit that takes its second half from the next one."""
    docs = documents(spark, root, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    bits = lexicon(docs)
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), held // RANGE_BYTES)
    rows = with_next(with_hashes(docs, bits), "doc_id", ["text", "hashes"], parts)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    both = with_hashes(rows.withColumn("edited", edited), bits, "edited", "edited_hashes")
    own = F.col("hashes")
    return both.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"),
        fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_hashes")).alias("near_edited"),
        likeness(own, F.col("next.hashes")).alias("near_next"))
