"""Running aggregates maintained by the post stream.

Complete-mode aggregates publish a fresh snapshot on every micro-batch into
``<out>/snapshot/batch_id=N``; readers take the newest snapshot.  Update-mode
aggregates append each micro-batch's changed rows to ``<out>/changes`` and
readers keep the newest row per key.  Both sinks overwrite their own
``batch_id`` partition, so replays after a failure leave no duplicates, and
all state lives in the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import hashtags, languages, text
from tagpulse.functions.ranking import top_k
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources import storage

WINDOW = "10 minutes"


def _unique_accepted(stream: DataFrame, *cols: str) -> DataFrame:
    gated = accepted_posts(stream).select("post_id", *cols)
    return gated.dropDuplicates(["post_id"])


def country_counts(stream: DataFrame) -> DataFrame:
    """Posts per usable country string (exact), one per post_id."""
    placed = stream.where(text.has_visible_char(F.col("place.country"))).select(
        "post_id", F.col("place.country").alias("country"))
    return placed.dropDuplicates(["post_id"]).groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"))


def language_counts(stream: DataFrame, names: DataFrame) -> DataFrame:
    """Hashtag occurrences per language name of accepted posts (null included)."""
    posts = _unique_accepted(stream, "lang", "hashtag_entities")
    named = languages.with_language_name(posts, names, "lang", "language")
    return named.groupBy("language").agg(
        F.sum(hashtags.tag_count(F.col("hashtag_entities"))).cast("long").alias("occurrences"))


def _tag_uses(stream: DataFrame) -> DataFrame:
    posts = _unique_accepted(stream, "created_at", "hashtag_entities")
    return posts.select("created_at", F.explode("hashtag_entities.text").alias("value")).where(
        F.col("value").isNotNull())


def hashtag_counts(stream: DataFrame) -> DataFrame:
    """All-time occurrences per hashtag of accepted posts."""
    return _tag_uses(stream).groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def top_ten(counts: DataFrame) -> DataFrame:
    ranked = top_k(counts, [F.col("count").desc(), F.col("value").asc()], 10)
    return ranked.select(F.col("rank").cast("int"), "value", "count")


def windowed_counts(stream: DataFrame, width: str = WINDOW) -> DataFrame:
    """Occurrences per hashtag and epoch-aligned window of creation time.

    No watermark: a post counts in its window however late it arrives, so
    window state is kept for the life of the query.
    """
    grouped = _tag_uses(stream).groupBy(F.window("created_at", width), "value").agg(
        F.count(F.lit(1)).alias("count"))
    return grouped.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "value", "count")


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_complete(agg: DataFrame, out: str,
                 shape: Callable[[DataFrame], DataFrame] | None = None,
                 available_now: bool = True) -> None:
    """Run a complete-mode aggregate, publishing a snapshot every micro-batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(shape(batch) if shape else batch, f"{out}/snapshot", batch_id)

    query = (agg.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


def read_snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest published snapshot (empty, with ``schema``, before the first)."""
    published = storage.partition_values(spark, f"{out}/snapshot", "batch_id")
    if not published:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/snapshot/batch_id={published[-1]}")


def run_update(agg: DataFrame, out: str, available_now: bool = True) -> None:
    """Run an update-mode aggregate, appending each batch's changed rows."""
    def append(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, f"{out}/changes", batch_id)

    query = (agg.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", f"{out}/_checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


def read_latest(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """Newest row per key of an update-mode change table (empty, with
    ``schema``, before the first change)."""
    changes = storage.read_or_empty(spark, f"{out}/changes", f"{schema}, batch_id int")
    others = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *[c for c in changes.columns if c != "batch_id"])


def run_dedup(stream: DataFrame, out: str, available_now: bool = True) -> None:
    """Pass each post_id through once into the Parquet table ``<out>/posts``.

    The file sink commits every micro-batch exactly once through its log in
    the checkpoint, and the seen post_ids are checkpointed state.
    """
    query = (stream.dropDuplicates(["post_id"]).writeStream.format("parquet")
             .option("path", f"{out}/posts").option("checkpointLocation", f"{out}/_checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


# DuckDB statements stating the final results of the running aggregates.
_ACCEPTED = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
a AS (SELECT * FROM p WHERE text IS NOT NULL AND len(hashtag_entities) > 0),
uses AS (SELECT created_at, unnest(list_transform(hashtag_entities, lambda e: e.text)) AS value FROM a)
"""
_NOT_WS = ("[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]")

STREAMING_COUNTRY_COUNTS_SQL = f"""
SELECT place.country AS country, count(DISTINCT post_id) AS posts FROM posts
WHERE place.country IS NOT NULL AND regexp_matches(place.country, '{_NOT_WS}')
GROUP BY 1
"""

STREAMING_LANGUAGE_COUNTS_SQL = _ACCEPTED + """
SELECT coalesce(n.name, lower(a.lang)) AS language, sum(len(a.hashtag_entities)) AS occurrences
FROM a LEFT JOIN language_names n ON n.code = lower(a.lang) GROUP BY 1
"""

STREAMING_TOP_HASHTAGS_SQL = _ACCEPTED + """
, g AS (SELECT value, count(*) AS count FROM uses WHERE value IS NOT NULL GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM g ORDER BY count DESC, value LIMIT 10
"""

WINDOWED_HASHTAG_COUNTS_SQL = _ACCEPTED + """
SELECT time_bucket(INTERVAL 10 MINUTE, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL 10 MINUTE AS window_end,
       value, count(*) AS count
FROM uses WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

STREAMING_DEDUP_POSTS_SQL = """
SELECT post_id, created_at, lang, user_id, received_at FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
"""
