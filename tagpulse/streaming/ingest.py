"""The ingest stream: gate, deduplicate and fan out into the two stored tables.

Posts that pass the gate (text present, at least one hashtag entity) are
deduplicated on post_id with checkpointed streaming state, so a post
redelivered in a later micro-batch is dropped.  Each micro-batch then writes
per-post records and occurrences as one batch of each table; a batch replayed
after a failure writes only what was not committed before.  The checkpoint and
both outputs live under one folder, which ties every output to exactly one
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators import flatten
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources import storage, tables
from tagpulse.sources.store import RECORD_COLUMNS, occurrence_table, post_table, stream_batch
from tagpulse.streaming.sources import read_post_stream

PREVIEW_TABLE = "preview"
TRIGGER_INTERVAL = "3 seconds"


class IngestWriter:
    """The per-micro-batch writer of the ingest stream (``foreachBatch``)."""

    def __init__(self, names: DataFrame, out: str, preview_rows: int = 10,
                 printer: Callable[[str], None] | None = print):
        self.names = names
        self.out = out.rstrip("/")
        self.preview_rows = preview_rows
        self.printer = printer

    def preview(self, records: DataFrame, batch_id: int) -> None:
        """Print the first records of the batch and keep them in the preview table.

        The head is a bounded top-k (``preview_rows`` rows), taken once.
        """
        rows = records.orderBy("create_date", "post_id").limit(self.preview_rows).collect()
        if self.printer is not None:
            lines = [f"-- batch {batch_id}: first {len(rows)} post records"]
            lines += [str(r.asDict()) for r in rows]
            self.printer("\n".join(lines))
        spark = records.sparkSession
        head = spark.createDataFrame(rows, records.schema).withColumn("batch_id", F.lit(batch_id))
        (head.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.out}/{PREVIEW_TABLE}"))

    def write_post_records(self, records: DataFrame, batch_id: int) -> None:
        post_table(records.sparkSession, self.out).add(records, stream_batch(batch_id))

    def write_occurrences(self, occ: DataFrame, batch_id: int) -> None:
        # Streams run without adaptive execution, which would gather each day's rows in few files.
        occ = occ.repartitionByRange(F.to_date("date"), "post_id")
        occurrence_table(occ.sparkSession, self.out).add(occ, stream_batch(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = flatten.post_records(batch, self.names)
            self.preview(records, batch_id)
            self.write_post_records(records, batch_id)
            self.write_occurrences(flatten.occurrences(batch, self.names), batch_id)
        finally:
            batch.unpersist()


def ingest_stream(posts_stream: DataFrame) -> DataFrame:
    """Gate and deduplicate a post stream (stateful on post_id)."""
    return accepted_posts(posts_stream).dropDuplicates(["post_id"])


def start_ingest(posts_stream: DataFrame, names: DataFrame, out: str,
                 writer: IngestWriter | None = None, available_now: bool = False,
                 interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Start the ingest query writing under ``out`` (checkpoint in ``out/_checkpoint``)."""
    writer = writer or IngestWriter(names, out)
    stream = ingest_stream(posts_stream).writeStream.foreachBatch(writer).option(
        "checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(
        processingTime=interval)
    return stream.start()


def run_ingest_stream(spark: SparkSession, root: str, out: str, available_now: bool = True,
                      printer: Callable[[str], None] | None = print) -> None:
    """Ingest the posts of ``root`` as a bounded stream and wait for it to finish."""
    names = tables.read_language_names(spark, root)
    writer = IngestWriter(names, out, printer=printer)
    query = start_ingest(read_post_stream(spark, root), names, out, writer,
                         available_now=available_now)
    query.awaitTermination()


def ingest_for(spark: SparkSession, root: str, out: str, seconds: float,
               stop: bool = True) -> StreamingQuery:
    """Start ingest on a processing-time trigger and wait up to ``seconds``.

    With ``stop=False`` the query keeps running after the wait, and the caller
    gets the live query; a later query on the same ``out`` resumes from its
    checkpoint.
    """
    names = tables.read_language_names(spark, root)
    query = start_ingest(read_post_stream(spark, root), names, out,
                         IngestWriter(names, out, printer=None))
    query.awaitTermination(seconds)
    if stop:
        query.stop()
    return query


def read_post_records(spark: SparkSession, out: str) -> DataFrame:
    return post_table(spark, out).read()


def read_occurrences(spark: SparkSession, out: str) -> DataFrame:
    return occurrence_table(spark, out).read().drop("day")


def read_previews(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out.rstrip('/')}/{PREVIEW_TABLE}"
    return storage.read_or_empty(spark, path, "batch_id int, " + RECORD_COLUMNS).select(
        "batch_id", "post_id", "create_date", "hash_tags", "language", "country")
