"""Stored tables as folders of committed batches.

A batch is written to a folder of its own and becomes readable with one small
file in ``_commits``.  Readers thus see all of a batch or nothing.  A batch may
replace days: rows of these days in earlier batches no longer count.  Streams,
merges, backfills, deletions and compaction all write such batches, so each
works on what the others wrote, and rewrites no more than the days it changes.

Folders of replaced batches stay for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources import storage

POST_TABLE = "tweet_data"
OCCURRENCE_TABLE = "hash_tag"
RECORD_COLUMNS = "post_id bigint, create_date timestamp, hash_tags string, language string, country string"
OCCURRENCE_COLUMNS = "post_id bigint, pos int, value string, date timestamp, language string"

ALL = "all"
#: Numbers left free after each batch of a stream for batches of other jobs.
ROOM = 1 << 20


def stream_batch(batch_id: int) -> int:
    """The number under which a stream's micro-batch is stored."""
    return (batch_id + 1) * ROOM


class StoredTable(NamedTuple):
    """One table of a store; ``time`` names the column that gives a row's UTC day."""
    spark: SparkSession
    path: str
    columns: str
    time: str
    by_day: bool = True  # each day in a folder of its own

    def commits(self) -> dict[int, list[str] | str]:
        """The committed batches with the days that each replaced: a list, or ``ALL``."""
        folder, found = f"{self.path}/_commits", {}
        for name in storage.file_names(self.spark, folder):
            number, _, kind = name.partition(".")
            found[int(number)] = kind if kind == ALL else storage.read_text(
                self.spark, f"{folder}/{name}").split() if kind else []
        return found

    def read(self) -> DataFrame:
        """The rows that count, with their ``day`` where days have folders."""
        commits = self.commits()
        first = max((n for n, days in commits.items() if days == ALL), default=0)
        live = sorted(n for n in commits if n >= first)
        columns = f"{self.columns}, day date" if self.by_day else self.columns
        if not live:
            return self.spark.createDataFrame([], columns)
        rows = self.spark.read.schema(f"{columns}, batch_id bigint").option("basePath", self.path).parquet(
            *(f"{self.path}/batch_id={n}" for n in live))
        day = F.col("day") if self.by_day else F.to_date(self.time)
        for number in live:
            if commits[number] and commits[number] != ALL:
                gone = day.isin([date.fromisoformat(d) for d in commits[number]])
                rows = rows.where((F.col("batch_id") >= number) | ~gone)
        return rows.drop("batch_id")

    def add(self, rows: DataFrame, number: int | None = None, replaced: Iterable[date] | str = (),
            beside: dict[str, DataFrame] | None = None) -> None:
        """Write and commit a batch, by default as the latest one.

        A number that is committed already is left as it is, so a stream may
        repeat its last batch.  Jobs other than the stream run one at a time.
        Tables given as ``beside`` are committed with the batch, see ``read_beside``.
        """
        commits = self.commits()
        if number in commits:
            return
        number = number or max(commits, default=0) + 1
        if self.by_day:  # days are spread over tasks by size: few files, and none too large
            rows = rows.withColumn("day", F.to_date(self.time)).hint("rebalance", F.col("day"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy("day") if self.by_day else writer).parquet(f"{self.path}/batch_id={number}")
        for name, table in (beside or {}).items():
            table.write.parquet(f"{self.path}/batch_id={number}/_{name}")
        days = [] if replaced == ALL else sorted(d.isoformat() for d in replaced)
        kind = ".all" if replaced == ALL else ".days" if days else ""
        storage.write_text(self.spark, f"{self.path}/_commits/{number}{kind}", "\n".join(days))

    def read_beside(self, name: str, columns: str) -> DataFrame:
        """All rows of the tables ``name`` that were committed with batches, replaced ones included."""
        commits = self.commits()
        found = storage.matching(self.spark, f"{self.path}/batch_id=*/_{name}")
        kept = [f"{p}/part-*" for p in found if int(p.rsplit("/", 2)[1].partition("=")[2]) in commits]
        return self.spark.read.schema(columns).parquet(*kept) if kept else self.spark.createDataFrame([], columns)


def post_table(spark: SparkSession, out: str) -> StoredTable:
    """Per-post records of the store under ``out``."""
    return StoredTable(spark, f"{out.rstrip('/')}/{POST_TABLE}", RECORD_COLUMNS, "create_date", False)


def occurrence_table(spark: SparkSession, out: str) -> StoredTable:
    """Hashtag occurrences of the store under ``out``."""
    return StoredTable(spark, f"{out.rstrip('/')}/{OCCURRENCE_TABLE}", OCCURRENCE_COLUMNS, "date")
