"""Mix sources to target weights by systematic sampling.

Sources share a budget by weight, but none takes more than a fixed multiple of
its own size; what it can't take goes to the others.  Within a source every
document expects the same number of copies.  The running sum of expected
copies, shifted by one random offset per source, crosses an integer once for
each copy taken.  Documents are ordered by size, so the words taken stay near
the target as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.ranking import global_positions
from tagpulse.llm.tables import ROW_KEY, WORD, documents, keyed, stored


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float,
                   most: float) -> DataFrame:
    """Add each source's ``target`` to rows (source, source_size).

    Weights repeat over the sources by code point, null last.  Each round finds
    the level at which the uncapped sources use up what the capped ones leave.
    """
    placed = global_positions(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.col("position") - 1, len(weights)) + 1).cast("int"))
    placed = placed.withColumns({"weight": weight, "limit": most * F.col("source_size")})
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, -1.0
    while level > last:
        full = F.col("weight") * level >= F.col("limit")
        capped, free = placed.agg(F.sum(F.when(full, F.col("limit"))),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        last = level
        if free:
            level = max(level, (budget * total - (capped or 0)) / free)
    return placed.select("source", "source_size",
                         F.least("limit", F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """(key, size, source_size, target, copies) per row; sizes are in words.

    ``budget`` is the mix's size as a multiple of the input's, ``most`` the
    largest multiple taken of any source.  A null text has no words.  Null
    sources form one source.  Rows that repeat are sampled separately.  The
    same rows and seed give the same copies.
    """
    rows = stored(docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(text)).alias("hash")), "word-counts")
    placed = global_positions(rows, [F.col("source"), F.col("size"), F.col("key"), F.col("hash")])
    sums = placed.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.min("position").alias("first"))
    targets = source_targets(sums.select("source", "source_size"), weights, budget, most)
    plan = stored(sums.select("source", "first").alias("s").join(
        targets, F.col("s.source").eqNullSafe(targets.source)).select(
        F.col("s.source").alias("of"), "first", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        .alias("rate"),
        (F.shiftrightunsigned(F.xxhash64("s.source", F.lit(seed)), 11) / float(2 ** 53))
        .alias("offset")), "source-plan")
    rank = F.col("position") - F.col("first")
    crossed = F.floor(F.col("rate") * (rank + 1) + F.col("offset")) - F.floor(
        F.col("rate") * rank + F.col("offset"))
    return placed.join(plan, placed.source.eqNullSafe(plan.of)).select(
        F.col("key").alias(key), "size", "source_size", "target", crossed.alias("copies"))


def mix_documents(spark, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(documents(spark, root, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed(spark, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    rows = keyed(docs, "documents")
    copies = mix(rows, key=ROW_KEY).where("copies > 0").select(
        ROW_KEY, F.explode(F.array_repeat("copies", F.col("copies").cast("int"))).alias("__copies"))
    return rows.join(copies, ROW_KEY).select(*docs.columns)
