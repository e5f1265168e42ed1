"""Move occurrences that no report can cover any more out of the store, and keep their counts.

The counts are committed together with the batch that takes the occurrences
out.  A run that breaks has done neither, and may be repeated at any time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import periods
from tagpulse.plans.clock import REPORT_AS_OF
from tagpulse.session import work_dir
from tagpulse.sources import tables
from tagpulse.sources.store import StoredTable, occurrence_table

COUNTS = "day date, value string, language string, occurrences bigint"


def archive_expired(store: StoredTable, as_of: datetime) -> None:
    """Take occurrences as old as the longest report period out of the store.

    Whole days are replaced, so a day on which some rows expire keeps the rest.
    """
    cutoff = periods.cutoff(as_of, "all_time")
    old = store.read().where(F.col("day") <= F.lit(cutoff.date()))
    expired = F.col("date") <= F.lit(cutoff)
    days = [r.day for r in old.where(expired).select("day").distinct().collect()]
    if days:
        counts = old.where(expired).groupBy("day", "value", "language").agg(F.count(F.lit(1)).alias("occurrences"))
        store.add(old.where(F.col("day").isin(days) & ~expired).drop("day"), replaced=days,
                  beside={"archive": counts})


def read_archive(store: StoredTable) -> DataFrame:
    """Daily counts of the occurrences that have left the store."""
    return store.read_beside("archive", COUNTS).groupBy("day", "value", "language").agg(
        F.sum("occurrences").alias("occurrences"))


def archive_expired_occurrences(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Archive the expired part of ``hash_tag``; the view ``unexpired_occurrences`` shows the rest."""
    store = occurrence_table(spark, work_dir(spark, "expiry"))
    store.add(tables.scan_hashtags(tables.read_hash_tag(spark, root)).drop("id"))
    archive_expired(store, as_of)
    store.read().createOrReplaceTempView("unexpired_occurrences")
    return read_archive(store)


ARCHIVE_EXPIRED_SQL = """
WITH occ AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1)
SELECT CAST(date AS DATE) AS day, value, language, count(*) AS occurrences FROM occ
WHERE date <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 300 DAY GROUP BY ALL
"""
