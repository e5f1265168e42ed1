"""The top hashtags of the trailing day, kept current by the post stream.

A post counts in the rankings of all hours from its arrival until the day after
its creation.  Each micro-batch adds its posts to the counts of just those hours.
So nothing has to be taken out later: an hour's counts never hold what its
period no longer covers, and a late post changes no ranking taken before it came.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.ranking import top_k_per_group
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources import storage

PERIOD = timedelta(days=1)
COUNTS = "as_of timestamp, value string, count bigint, batch_id int"


def hourly_counts(posts: DataFrame, period: timedelta = PERIOD) -> DataFrame:
    """What posts add to the counts of each hour's end ``as_of``.

    A null value marks the hours in which posts arrived.
    """
    hour = F.expr("interval 1 hour")
    first = F.date_trunc("hour", "received_at") + hour
    # The last full hour before the creation time plus the period.
    last = F.date_trunc("hour", F.col("created_at") + F.lit(period) - F.expr("interval 1 microsecond"))
    hours = F.when(first <= last, F.sequence(first, last, hour)).otherwise(F.array().cast("array<timestamp>"))
    values = F.filter("hashtag_entities.text", lambda t: t.isNotNull())
    used = posts.select(hours.alias("hours"), F.explode(values).alias("value")).groupBy("hours", "value").agg(
        F.count(F.lit(1)).alias("n")).select(F.explode("hours").alias("as_of"), "value", "n")
    arrived = posts.select(first.alias("as_of"), F.lit(None).cast("string").alias("value"), F.lit(1).alias("n"))
    return used.union(arrived).groupBy("as_of", "value").agg(F.sum("n").alias("count"))


def run_trailing(posts: DataFrame, out: str, period: timedelta = PERIOD) -> None:
    """Keep the counts under ``out`` for all posts of a stream; a later run resumes.

    A repeated micro-batch replaces the partition that it wrote before.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        (hourly_counts(batch, period).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/counts"))

    fresh = accepted_posts(posts).select("post_id", "created_at", "received_at", "hashtag_entities")
    fresh.dropDuplicates(["post_id"]).writeStream.foreachBatch(add).option(
        "checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_rankings(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags at the end of each hour in which posts arrived."""
    counts = storage.read_or_empty(spark, f"{out}/counts", COUNTS).groupBy("as_of", "value").agg(
        F.sum("count").alias("count"))
    arrived = counts.where("value is null").select("as_of")
    used = counts.where("value is not null").join(arrived, "as_of", "left_semi")
    ranked = top_k_per_group(used, ["as_of"], [F.col("count").desc(), F.col("value").asc()], k)
    return ranked.select("as_of", F.col("rank").cast("int"), "value", "count")


LIVE_TRAILING_HASHTAGS_SQL = """
WITH p AS (SELECT * FROM posts WHERE text IS NOT NULL AND len(hashtag_entities) > 0
           QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
h AS (SELECT DISTINCT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS as_of FROM p),
o AS (SELECT created_at, received_at, unnest(hashtag_entities).text AS value FROM p),
c AS (SELECT as_of, value, count(*) AS count
      FROM h JOIN o ON received_at < as_of AND created_at > as_of - INTERVAL 1 DAY
      WHERE value IS NOT NULL GROUP BY as_of, value)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM c QUALIFY rank <= 10
"""
