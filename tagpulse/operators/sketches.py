"""Approximate reports in bounded memory per group.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay
exact-in-practice for small groups and hold at most 2^lg_k registers for
large ones.  Delay quantiles use Spark's quantile sketch.  The most frequent
hashtags are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.ranking import top_k
from tagpulse.operators.posts import lag_seconds, tag_uses
from tagpulse.sources.tables import unique_occurrences, unique_posts

# 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error about n / 10000.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = (0.5, 0.9, 0.99)


def _hll_estimate(col: str):
    """Estimated number of distinct values; the sketch skips empty strings, so none is passed."""
    value = F.concat(F.lit("="), F.col(col).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(HLL_LG_K))).cast("double")


def approx_distinct_hashtags_per_day(occ: DataFrame) -> DataFrame:
    rows = unique_occurrences(occ, "date", "value").where(F.col("value").isNotNull())
    return rows.groupBy(F.to_date("date").alias("day")).agg(
        _hll_estimate("value").alias("distinct_estimate"))


def approx_distinct_posters_per_hashtag(posts: DataFrame) -> DataFrame:
    return tag_uses(posts).groupBy("value").agg(_hll_estimate("user_id").alias("posters_estimate"))


def approx_ingest_lag_quantiles(posts: DataFrame) -> DataFrame:
    rows = unique_posts(posts, "created_at", "received_at").select(
        F.to_date("received_at").alias("day"), lag_seconds().alias("lag"))
    qs = F.array(*[F.lit(q) for q in LAG_QUANTILES])
    sketched = rows.groupBy("day").agg(
        F.percentile_approx("lag", qs, QUANTILE_ACCURACY).alias("v"))
    return sketched.select("day", F.posexplode("v").alias("i", "lag_seconds")).select(
        "day", F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("lag_seconds").cast("double"))


def approx_top_hashtags(occ: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags by occurrences.

    Counting each hashtag is exact and, with partial sums before the shuffle,
    no dearer than a summary, which would lose equally frequent tags.
    """
    counted = unique_occurrences(occ, "value").where(F.col("value").isNotNull()).groupBy(
        "value").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    return top_k(counted, [F.col("estimate").desc(), F.col("value").asc()], k).select(
        "value", "estimate")
