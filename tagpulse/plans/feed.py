"""Build and maintain both stored tables straight from the raw feed.

Each delivery of records adds the posts that are new and removes those that it
asks to delete, also posts stored long ago.  A notice may come before its post,
so all ids seen are kept in a table of their own.  Removing posts rewrites only
the days on which they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import flatten
from tagpulse.operators.filters import accepted_posts
from tagpulse.session import work_dir
from tagpulse.sources import payloads, tables
from tagpulse.sources.store import StoredTable, occurrence_table, post_table

QUARANTINE = "record_id bigint, received_at timestamp, reason string, payload binary"


def seen_ids(spark: SparkSession, out: str) -> StoredTable:
    """Ids of all statuses and delete notices that the store under ``out`` was given."""
    return StoredTable(spark, f"{out}/feed_ids", "post_id bigint, kind string", "", False)


def quarantine_table(spark: SparkSession, out: str) -> StoredTable:
    return StoredTable(spark, f"{out}/quarantine", QUARANTINE, "received_at", False)


def remove_posts(table: StoredTable, gone: DataFrame, number: int | None = None) -> None:
    """Delete the posts of ``gone`` (post_id) from a stored table, rewriting only their days."""
    rows, day = table.read(), F.to_date(table.time)
    days = [r[0] for r in rows.join(gone, "post_id", "left_semi").select(day).distinct().collect()]
    if days:
        within = F.col("day") if table.by_day else day
        left = rows.where(within.isin(days)).join(gone, "post_id", "left_anti")
        table.add(left.drop("day"), number, replaced=days)


def apply_feed(records: DataFrame, names: DataFrame, out: str, number: int | None = None) -> None:
    """Bring the store under ``out`` up to date with a delivery of raw records.

    Of the records of a status, the first counts.  A stream passes a ``number``
    for each delivery (see ``store.stream_batch``); it may then repeat its last
    delivery after a failure.
    """
    spark, path = records.sparkSession, f"{work_dir(records.sparkSession, 'feed')}/records"
    classified = payloads.classify(records)
    classified.write.parquet(path)
    classified = spark.read.schema(classified.schema).parquet(path)
    quarantine_table(spark, out).add(payloads.quarantined(classified), number)

    seen = seen_ids(spark, out)
    known = seen.read()
    gone = classified.where("kind = 'delete'").select(F.col("status.delete.status.id").alias("post_id")).where(
        "post_id is not null").distinct()
    deleted = known.where("kind = 'delete'").select("post_id").union(gone)
    statuses = payloads.first_statuses(classified, "record_id").join(
        known.where("kind = 'status'"), "post_id", "left_anti")
    fresh = accepted_posts(statuses.withColumn("hashtag_entities", F.transform(
        "hashtags", lambda t: F.struct(t.alias("text")))).withColumn("place", F.struct("country"))).join(
        deleted, "post_id", "left_anti")
    post_table(spark, out).add(flatten.post_records(fresh, names), number)
    occurrence_table(spark, out).add(flatten.occurrences(fresh, names), number)
    for table in (post_table(spark, out), occurrence_table(spark, out)):
        remove_posts(table, gone, number and number + 1)
    # The ids come last: until then a repeated delivery finds the same posts to add.
    seen.add(statuses.select("post_id", F.lit("status").alias("kind")).union(
        gone.select("post_id", F.lit("delete"))), number)


def feed_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Apply the raw feed in two deliveries, and return the stored occurrences.

    The views ``feed_post_records`` and ``feed_quarantine`` show the other tables.
    """
    out = work_dir(spark, "feed_to_store")
    records, names = tables.read_post_payloads(spark, root), tables.read_language_names(spark, root)
    half = records.agg(F.floor(F.avg("record_id"))).first()[0] or 0
    for part in (F.col("record_id") <= half, F.col("record_id") > half):
        apply_feed(records.where(part), names, out)
    post_table(spark, out).read().createOrReplaceTempView("feed_post_records")
    quarantine_table(spark, out).read().createOrReplaceTempView("feed_quarantine")
    return occurrence_table(spark, out).read().drop("day")
