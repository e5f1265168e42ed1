"""Batch ingest and maintenance of the occurrence store.

``batch_ingest`` applies the same gate and flattening as the ingest stream to
a whole posts table.  ``backfill_day`` recomputes one day, ``merge_posts`` adds
posts that the store lacks, and ``compact`` rewrites its files.  All of them work
on any store, whichever job wrote it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import flatten, trends
from tagpulse.operators.filters import accepted_posts
from tagpulse.plans.clock import REPORT_AS_OF
from tagpulse.session import work_dir
from tagpulse.sources import payloads, tables
from tagpulse.sources.store import ALL, StoredTable, occurrence_table, post_table
from tagpulse.streaming.ingest import run_ingest_stream

OCC_COLUMNS = ["post_id", "pos", "value", "date", "language"]
BACKFILL_DAY = date(2024, 1, 30)


def accepted_unique_posts(posts: DataFrame) -> DataFrame:
    """Posts that pass the ingest gate, one per post_id.

    Copies of a post are identical, so the gate runs before the dedup
    shuffle, and the text (needed only by the gate) is not shuffled.
    """
    cols = ["created_at", "lang", "hashtag_entities", "place"]
    return tables.unique_posts(accepted_posts(posts), *cols)


def ingest_posts(posts: DataFrame, names: DataFrame, out: str) -> None:
    """Write per-post records and occurrences under ``out``, in place of all that it held."""
    accepted = accepted_unique_posts(posts).persist()
    post_table(posts.sparkSession, out).add(flatten.post_records(accepted, names), replaced=ALL)
    occurrence_table(posts.sparkSession, out).add(flatten.occurrences(accepted, names), replaced=ALL)
    accepted.unpersist()


def read_occurrences(spark: SparkSession, out: str) -> DataFrame:
    return occurrence_table(spark, out).read().select(*OCC_COLUMNS)


def batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole posts table in one batch; return the occurrences written."""
    out = work_dir(spark, "batch_ingest")
    ingest_posts(tables.read_posts(spark, root), tables.read_language_names(spark, root), out)
    return read_occurrences(spark, out)


def day_occurrences(posts: DataFrame, names: DataFrame, day: date) -> DataFrame:
    """Occurrences of accepted posts created on UTC ``day`` (filter pushed to the scan)."""
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    on_day = posts.where((F.col("created_at") >= F.lit(start))
                         & (F.col("created_at") < F.lit(start + timedelta(days=1))))
    return flatten.occurrences(accepted_unique_posts(on_day), names)


def backfill_day(posts: DataFrame, names: DataFrame, store: StoredTable, day: date) -> None:
    """Recompute ``day``'s occurrences and replace only that day in the store."""
    store.add(day_occurrences(posts, names, day), replaced=[day])


def backfill_day_job(spark: SparkSession, root: str, day: date = BACKFILL_DAY) -> DataFrame:
    """Backfill one day of a fresh store twice (idempotent) and return that day."""
    store = occurrence_table(spark, work_dir(spark, "backfill"))
    posts = tables.read_posts(spark, root)
    names = tables.read_language_names(spark, root)
    backfill_day(posts, names, store, day)
    backfill_day(posts, names, store, day)
    return store.read().where(F.col("day") == F.lit(day)).select(*OCC_COLUMNS)


def merge_posts(store: StoredTable, posts: DataFrame, names: DataFrame) -> None:
    """Add the occurrences of accepted posts whose post_id the store lacks.

    A post already in the store adds nothing, even with different tags, so
    merging the same posts again changes nothing.  Nothing stored is rewritten.
    The store's post_ids are first semi-joined with the landed ones: when a
    landed batch is small, adaptive execution broadcasts its ids and the store
    is only scanned and probed, never shuffled; otherwise both sides shuffle
    on post_id.
    """
    accepted = accepted_unique_posts(posts)
    known = store.read().select("post_id").join(accepted.select("post_id"), "post_id", "left_semi").distinct()
    store.add(flatten.occurrences(accepted.join(known, "post_id", "left_anti"), names))


def merge_landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Store the deduplicated hash_tag table, merge the landed posts into it,
    and return the merged store."""
    store = occurrence_table(spark, work_dir(spark, "merge"))
    store.add(tables.scan_hashtags(tables.read_hash_tag(spark, root)).select(*OCC_COLUMNS))
    merge_posts(store, tables.read_posts(spark, root), tables.read_language_names(spark, root))
    return store.read().select(*OCC_COLUMNS)


def compact(table: StoredTable) -> None:
    """Rewrite a stored table into few files per day without changing its rows.

    The result takes the place of all earlier batches at once.
    """
    table.add(table.read().drop("day"), replaced=ALL)


def ingest_then_report(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                       period: str = "hour") -> DataFrame:
    """Run a bounded ingest stream over all landed posts, then report the last
    hour of the store it wrote (hashtags and languages, rank and share)."""
    out = work_dir(spark, "ingest_then_report")
    run_ingest_stream(spark, root, out, available_now=True)
    occ = occurrence_table(spark, out).read()
    return trends.single_period_report(occ, period, as_of)


def ingest_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Decode the raw feed records into posts; quarantined records are written
    to ``quarantine`` under the job folder and registered as a view."""
    records = tables.read_post_payloads(spark, root)
    out = work_dir(spark, "raw_payloads")
    payloads.quarantine(records).write.parquet(f"{out}/quarantine")
    spark.read.parquet(f"{out}/quarantine").createOrReplaceTempView("payload_quarantine")
    return payloads.decode_statuses(records)


def feed_message_kinds(spark: SparkSession, root: str) -> DataFrame:
    return payloads.feed_message_kinds(tables.read_post_payloads(spark, root))


# DuckDB statements stating what the ingest jobs write, over the sample tables.
INGESTED_ROWS_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
a AS (SELECT p.*, coalesce(n.name, lower(p.lang)) AS language
      FROM p LEFT JOIN language_names n ON n.code = lower(p.lang)
      WHERE p.text IS NOT NULL AND len(p.hashtag_entities) > 0),
occ AS (SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, hashtag_entities[i].text AS value,
               created_at AS date, language
        FROM a, range(1, len(hashtag_entities) + 1) r(i))
"""

INGESTED_OCCURRENCES_SQL = INGESTED_ROWS_SQL + "SELECT * FROM occ"

INGESTED_POST_RECORDS_SQL = INGESTED_ROWS_SQL + """
SELECT post_id, created_at AS create_date,
       coalesce(array_to_string(list_transform(hashtag_entities, lambda e: e.text), ', '), '') AS hash_tags,
       language, place.country AS country
FROM a
"""

BACKFILL_DAY_SQL = INGESTED_ROWS_SQL + """
SELECT * FROM occ WHERE CAST(date AS DATE) = DATE '2024-01-30'
"""

MERGE_LANDED_POSTS_SQL = INGESTED_ROWS_SQL + """
, store AS (SELECT post_id, pos, value, date, language FROM hash_tag
            QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1)
SELECT * FROM store
UNION ALL
SELECT * FROM occ WHERE post_id NOT IN (SELECT post_id FROM store)
"""

COMPACTED_STORE_SQL = """
SELECT id, post_id, pos, value, date, language, CAST(date AS DATE) AS day FROM hash_tag
"""

INGEST_THEN_REPORT_SQL = INGESTED_ROWS_SQL + """
, g AS (
  SELECT 'hashtag' AS section, value, count(value) AS count FROM occ
  WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR GROUP BY value
  UNION ALL
  SELECT 'language', language, count(language) FROM occ
  WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR GROUP BY language),
r AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY count DESC, value ASC NULLS LAST) AS rank
      FROM g)
SELECT section, CAST(rank AS INTEGER) AS rank, value, count,
       CASE WHEN sum(count) OVER (PARTITION BY section) = 0 THEN NULL
            ELSE count / sum(count) OVER (PARTITION BY section) END AS share
FROM r WHERE rank <= 10
"""
