"""Read the landed and stored tables with their declared schemas.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
of Parquet files).  Reads are lazy; Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema.

    Days and hours in tagpulse reports are UTC, so reading through tagpulse
    pins the session clock to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def read_hash_tag(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hash_tag")


def read_language_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "language_names")


def read_trend_locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trend_locations")


def read_post_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_payloads")


def read_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def read_report_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_requests")


def unique_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per ``post_id``.

    Redelivered copies of a post are identical, so any copy represents it.
    Projecting first keeps the dedup shuffle to the columns a query needs.
    """
    cols = list(dict.fromkeys(("post_id",) + columns)) if columns else posts.columns
    return posts.select(*cols).dropDuplicates(["post_id"])


def unique_occurrences(occ: DataFrame, *columns: str) -> DataFrame:
    """Occurrences with replayed rows removed: one row per (post_id, pos).

    When the rows carry the store's surrogate ``id``, the earliest row (the
    smallest id) is the one that counts; the minimum of a struct led by the
    id selects it in a map-side partial aggregate.  Rows without an id (as
    ingest writes them) are unique on the key already and are deduplicated
    as they are.  ``columns`` names the columns to keep besides the key.
    """
    cols = [c for c in (columns or [c for c in occ.columns if c not in ("id", "post_id", "pos")])]
    if "id" not in occ.columns:
        return occ.select("post_id", "pos", *cols).dropDuplicates(["post_id", "pos"])
    first = F.min(F.struct("id", *[c for c in cols if c != "id"])).alias("_first")
    return occ.groupBy("post_id", "pos").agg(first).select(
        "post_id", "pos", *[F.col(f"_first.{c}").alias(c) for c in cols])


def newer_than(occ: DataFrame, cutoff) -> Column:
    """``date > cutoff``, plus ``day >= date(cutoff)`` on day-partitioned
    stores so that whole day folders are pruned (Spark does not derive the
    partition filter from the ``date`` predicate)."""
    cond = F.col("date") > F.lit(cutoff)
    if "day" in occ.columns:
        cond = cond & (F.col("day") >= F.lit(cutoff.astimezone(timezone.utc).date()))
    return cond


def first_rows_since(occ: DataFrame, cutoff, *columns: str) -> DataFrame:
    """Occurrences newer than ``cutoff`` without replayed rows.

    Replays agree with their first row on every column but ``id``, so all rows
    of a key lie on the same side of the cutoff and older rows aren't read.
    """
    return unique_occurrences(occ.where(newer_than(occ, cutoff)), *columns)


def scan_hashtags(hash_tag: DataFrame) -> DataFrame:
    """The occurrence store without replayed rows, keeping the smallest id.

    Replayed rows agree on every column but ``id``; the minimum of the row
    struct (ordered by ``id`` first) picks the earliest row deterministically
    and is computed with a map-side partial aggregate.
    """
    kept = unique_occurrences(hash_tag, "id", "value", "date", "language")
    return kept.select("id", "post_id", "pos", "value", "date", "language")
