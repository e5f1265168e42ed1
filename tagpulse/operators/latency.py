"""How much of the store each report request covered, and how fresh it was.

A request at ``asked_at`` covers the occurrences that are newer than its
cutoff and were stored by then.  These are two conditions, on the creation and
on the commit time, so no sorted order answers them alone.

Cutoffs and request times are numbered by time.  An occurrence then serves the
requests in a rectangle: all cutoffs before its date, all request times from its
commit on.  Rectangles of equal occurrences are counted once and split into
aligned power-of-two blocks in both directions.  A request finds the few blocks
that contain it by an equi-join, and adds up their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.trends import aligned_blocks, numbered_minutes, request_cutoffs
from tagpulse.sources.tables import unique_occurrences

# Occurrences and batches meet by runs of so many consecutive ids.
ID_RUN = 256


def stored_at(occ: DataFrame, batches: DataFrame) -> DataFrame:
    """Occurrences with the time ``stored_at`` at which a batch committed their ``id``.

    Of several batches that hold an id the earliest counts; occurrences in
    none are left out.
    """
    run = F.explode(F.sequence(F.floor(F.col("first_id") / ID_RUN), F.floor(F.col("last_id") / ID_RUN)))
    held = batches.where("first_id <= last_id").select(run.alias("run"), F.struct(
        "first_id", "last_id", "committed_at").alias("batch")).groupBy("run").agg(
        F.collect_list("batch").alias("batches"))
    by = F.array_min(F.transform(F.filter("batches", lambda b: F.col("id").between(b["first_id"], b["last_id"])),
                                 lambda b: b["committed_at"]))
    return occ.withColumn("run", F.floor(F.col("id") / ID_RUN)).join(held, "run").withColumn(
        "stored_at", by).drop("run", "batches").where(F.col("stored_at").isNotNull())


def _numbered(rows: DataFrame, time: str, instants: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with how many ``instants`` lie before their ``time``, and the instants with their numbers."""
    minutes = numbered_minutes(rows.withColumn("date", F.col(time)), instants.select(F.col(name).alias("cutoff")))
    before = F.col("earlier") + F.size(F.filter("cutoffs", lambda c: c < F.col(time)))
    placed = rows.withColumn("minute", F.date_trunc("minute", time)).join(minutes, "minute").withColumn(
        f"{name}_before", before).drop("minute", "earlier", "cutoffs")
    numbers = minutes.select("earlier", F.posexplode("cutoffs").alias("at", name)).select(
        name, (F.col("earlier") + F.col("at")).alias(f"{name}_number"))
    return placed, numbers


def _containing(number: Column, levels: int) -> Column:
    """The aligned blocks of all levels that contain a number."""
    return F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.struct(
        level.alias("level"), F.call_function("shiftright", number, level).alias("block")))


def request_latency(requests: DataFrame, occ: DataFrame, batches: DataFrame) -> DataFrame:
    """Per request with a period option: ``occurrences`` covered, the
    ``newest_date`` among them, and after how many seconds that was stored."""
    asked = requests.select("request_id", "asked_at").join(request_cutoffs(requests), "request_id")
    rows = stored_at(unique_occurrences(occ, "id", "date"), batches).select("date", "stored_at")
    cutoffs, times = asked.select("cutoff").distinct(), asked.select("asked_at").distinct()
    rows, cutoff_numbers = _numbered(rows, "date", cutoffs, "cutoff")
    rows, time_numbers = _numbered(rows, "stored_at", times, "asked_at")
    asks = times.count()
    levels = max(cutoffs.count(), asks).bit_length()

    delay = (F.unix_micros("stored_at") - F.unix_micros("date")) / 1e6
    totals = [F.sum("occurrences").alias("occurrences"), F.max("newest").alias("newest")]
    served = rows.where((F.col("cutoff_before") > 0) & (F.col("asked_at_before") < asks)).groupBy(
        "cutoff_before", "asked_at_before").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max(F.struct("date", delay.alias("delay"))).alias("newest"))
    blocks = served.select(
        "occurrences", "newest", F.explode(aligned_blocks(F.lit(0).cast("long"), F.col("cutoff_before"))).alias("c"),
        F.col("asked_at_before").alias("from")).select(
        "occurrences", "newest", "c", F.explode(aligned_blocks(F.col("from"), F.lit(asks).cast("long"))).alias("a")
    ).groupBy("c", "a").agg(*totals)
    placed = asked.join(cutoff_numbers, "cutoff").join(time_numbers, "asked_at")
    found = placed.select("request_id", F.explode(_containing(F.col("cutoff_number"), levels)).alias("c"),
                          "asked_at_number").select(
        "request_id", "c", F.explode(_containing(F.col("asked_at_number"), levels)).alias("a")).join(
        blocks, ["c", "a"]).groupBy("request_id").agg(*totals)
    return asked.join(found, "request_id", "left").select(
        "request_id", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.col("newest.date").alias("newest_date"), F.col("newest.delay").alias("newest_delay"))


REQUEST_LATENCY_SQL = """
WITH occ AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1),
stored AS (SELECT o.date, min(b.committed_at) AS stored_at
           FROM occ o JOIN store_batches b ON o.id BETWEEN b.first_id AND b.last_id GROUP BY o.id, o.date),
req AS (SELECT request_id, asked_at,
               asked_at - CASE period_option WHEN 0 THEN INTERVAL 1 HOUR WHEN 1 THEN INTERVAL 1 DAY
                                             WHEN 2 THEN INTERVAL 300 DAY ELSE INTERVAL 0 DAY END AS cutoff
        FROM report_requests WHERE period_option IS NOT NULL)
SELECT request_id, count(date) AS occurrences, max(date) AS newest_date,
       (epoch_us(max(stored_at) FILTER (date = newest)) - epoch_us(max(date))) / 1e6 AS newest_delay
FROM (SELECT req.request_id, s.date, s.stored_at, max(s.date) OVER (PARTITION BY req.request_id) AS newest
      FROM req LEFT JOIN stored s ON s.date > req.cutoff AND s.stored_at <= req.asked_at)
GROUP BY request_id
"""
