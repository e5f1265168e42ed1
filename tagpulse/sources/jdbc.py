"""The stored tables over JDBC.

Appends per-post records and occurrences to relational tables, as a
micro-batch writer or a batch job, and reads the occurrence table back with
a partitioned scan so that the read is spread over executors instead of one
connection.  JDBC appends are at-least-once; readers deduplicate on the
natural key (see ``tables.unique_occurrences``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import flatten
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources.tables import unique_posts

POST_TABLE = "tweet_data"
OCCURRENCE_TABLE = "hash_tag"


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; each task writes its own partition in batches."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def append_ingest(posts: DataFrame, names: DataFrame, url: str,
                  properties: dict[str, str] | None = None) -> None:
    """Gate and flatten posts, then append both stored tables."""
    accepted = unique_posts(accepted_posts(posts), "created_at", "lang", "hashtag_entities",
                            "place")
    append(flatten.post_records(accepted, names), url, POST_TABLE, properties)
    append(flatten.occurrences(accepted, names), url, OCCURRENCE_TABLE, properties)


class JdbcIngestWriter:
    """``foreachBatch`` writer appending each micro-batch to both tables."""

    def __init__(self, names: DataFrame, url: str, properties: dict[str, str] | None = None):
        self.names, self.url, self.properties = names, url, properties

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            append(flatten.post_records(batch, self.names), self.url, POST_TABLE, self.properties)
            append(flatten.occurrences(batch, self.names), self.url, OCCURRENCE_TABLE,
                   self.properties)
        finally:
            batch.unpersist()


def read_occurrences(spark: SparkSession, url: str, lower: datetime, upper: datetime,
                     partitions: int, properties: dict[str, str] | None = None,
                     table: str = OCCURRENCE_TABLE) -> DataFrame:
    """Read the occurrence table in ``partitions`` parallel ranges of ``date``.

    Bounds only shape the ranges; rows outside them are still read by the
    first and last partition.  Time filters applied afterwards are pushed into
    each range's WHERE clause.
    """
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", "date").option("lowerBound", lower.isoformat(sep=" "))
            .option("upperBound", upper.isoformat(sep=" ")).option("numPartitions", partitions)
            .options(**(properties or {})).load()
            .select("post_id", "pos", "value", F.col("date").cast("timestamp").alias("date"),
                    "language"))
