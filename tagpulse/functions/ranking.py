"""Ranking helpers that never pull a whole group into one task.

``top_k_per_group`` relies on Spark's window group limit: a ``row_number() <=
k`` filter is planned with a partial limit before the shuffle, so a hot group
ships at most ``k`` rows per map task.  ``global_positions`` numbers rows in a
total order across the cluster the way ``zipWithIndex`` does: a range-
partitioned sort, per-partition counts, and offsets added back, with the
sorted data checkpointed so that positions are stable under retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; number them from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` with a rank column.

    ``orderBy().limit()`` runs as a per-partition top-k merged into one small
    result; the final numbering touches at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_positions(df: DataFrame, order: list[Column], pos_col: str = "position") -> DataFrame:
    """Attach each row's 1-based position in a total ``order`` over all rows.

    ``order`` must be a total order (end it with a unique key) so positions
    are deterministic.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), ROW_BITS)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data: a bounded table.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    local = F.col("_mid").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (sorted_df.withColumn("_part", part)
            .join(offsets, "_part")
            .withColumn(pos_col, F.col("_offset") + local + F.lit(1))
            .drop("_mid", "_part", "_offset"))
