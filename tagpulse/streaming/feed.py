"""The live hashtag feed: the newest occurrences, kept current by the stream.

Each micro-batch turns its accepted posts into occurrences, merges them with
the previous feed (at most ``size`` rows), drops repeated (post_id, pos),
keeps rows newer than ``as_of - lookback`` and takes the newest ``size``.  A
non-empty result is published as the snapshot of that batch; an empty one
leaves the previous snapshot in place, so the feed never empties once
filled.  Sorting and limiting happen inside the micro-batch, where they are
bounded by the batch and the previous feed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import periods
from tagpulse.functions.ranking import top_k
from tagpulse.operators import flatten
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources import storage

FEED_COLUMNS = ["rank", "post_id", "pos", "value", "language", "date"]


def feed_order():
    return [F.col("date").desc(), F.col("post_id").desc(), F.col("pos").asc()]


class FeedWriter:
    def __init__(self, names: DataFrame, out: str, as_of: datetime | None,
                 lookback: timedelta, size: int = 50):
        self.names = names
        self.path = f"{out.rstrip('/')}/feed"
        self.as_of = as_of
        self.lookback = lookback
        self.size = size
        self.published: int | None = None

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest snapshot published before ``batch_id`` (at most ``size`` rows).

        The writer remembers what it published; after a restart the snapshot
        folders are listed once.
        """
        if self.published is None or self.published >= batch_id:
            earlier = [b for b in storage.partition_values(spark, self.path, "batch_id")
                       if b < batch_id]
            self.published = earlier[-1] if earlier else None
        if self.published is None:
            return None
        return spark.read.parquet(f"{self.path}/batch_id={self.published}").select(
            "post_id", "pos", "value", "date", "language")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        occ = flatten.occurrences(accepted_posts(batch), self.names)
        prev = self.previous(spark, batch_id)
        merged = occ if prev is None else occ.unionByName(prev)
        clock = periods.utc(self.as_of) if self.as_of else periods.now_utc()
        fresh = merged.dropDuplicates(["post_id", "pos"]).where(
            F.col("date") > F.lit(clock - self.lookback))
        rows = top_k(fresh, feed_order(), self.size).select(
            F.col("rank").cast("int"), "post_id", "pos", "value", "language", "date").collect()
        if not rows:
            return
        snapshot = spark.createDataFrame(rows, "rank int, post_id bigint, pos int, value string, "
                                               "language string, date timestamp")
        (snapshot.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))
        self.published = batch_id


def run_feed(stream: DataFrame, names: DataFrame, out: str, as_of: datetime | None,
             lookback: timedelta, size: int = 50, available_now: bool = True) -> None:
    writer = FeedWriter(names, out, as_of, lookback, size)
    query = stream.writeStream.foreachBatch(writer).option(
        "checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
    query = query.trigger(availableNow=True) if available_now else query.trigger(
        processingTime="3 seconds")
    query.start().awaitTermination()


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """The current feed: the newest published snapshot."""
    path = f"{out.rstrip('/')}/feed"
    published = storage.partition_values(spark, path, "batch_id")
    if not published:
        return spark.createDataFrame([], "rank int, post_id bigint, pos int, value string, "
                                         "language string, date timestamp")
    return spark.read.parquet(f"{path}/batch_id={published[-1]}").select(*FEED_COLUMNS)


# DuckDB statement stating the feed after all posts (clock 2024-01-31 00:00:00
# UTC, one-day lookback).
LIVE_HASHTAG_FEED_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
a AS (SELECT p.*, coalesce(n.name, lower(p.lang)) AS language
      FROM p LEFT JOIN language_names n ON n.code = lower(p.lang)
      WHERE p.text IS NOT NULL AND len(p.hashtag_entities) > 0),
occ AS (SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, hashtag_entities[i].text AS value,
               created_at AS date, language
        FROM a, range(1, len(hashtag_entities) + 1) r(i))
SELECT CAST(row_number() OVER (ORDER BY date DESC, post_id DESC, pos) AS INTEGER) AS rank,
       post_id, pos, value, language, date
FROM occ WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 DAY
ORDER BY date DESC, post_id DESC, pos LIMIT 50
"""
