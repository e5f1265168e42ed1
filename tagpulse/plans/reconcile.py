"""Audit the stored occurrences against the landed posts, and write what needs repair.

Both sides are first summed up as one digest per day and range of posts.  Ranges
whose digests agree hold the same rows; only the others are compared row by row.
A store that is mostly right is thus audited with two aggregations, without
joining its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import flatten
from tagpulse.plans.ingest import INGESTED_ROWS_SQL, accepted_unique_posts
from tagpulse.session import work_dir
from tagpulse.sources import tables

#: About so many stored rows share a range, whatever the size of the store.
RANGE_ROWS = 10_000
KEY = ["post_id", "pos"]
VALUES = ["value", "date", "language"]
RANGE = ["day", "range"]


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Per day and range: its number of rows and posts, and two independent digests of the rows."""
    # Hashes skip nulls, so which values are null is hashed as well.
    columns = [*KEY, *VALUES, *(F.col(c).isNull() for c in VALUES)]
    posts = rows.groupBy(*RANGE, "post_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*columns)).alias("a"),
        F.sum(F.hash(*columns).cast("long")).alias("b"))
    return posts.groupBy(*RANGE).agg(F.struct(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("posts"), F.bit_xor("a").alias("a"),
        F.sum("b").alias("b")).alias(side))


def reconcile(expected: DataFrame, stored: DataFrame, out: str, ranges: int) -> DataFrame:
    """Occurrences and posts per day and status: same, changed, missing or surplus.

    Both tables have one row per (post_id, pos) with value, date and language.
    The expected rows that are missing or changed in the store are written to
    ``<out>/repair``.  The day is that of the expected row, if there is one.
    """
    def placed(rows: DataFrame) -> DataFrame:
        return rows.select(*KEY, *VALUES, F.to_date("date").alias("day"),
                           F.pmod(F.xxhash64("post_id"), F.lit(ranges)).alias("range"))

    expected, stored = placed(expected), placed(stored)
    spark = expected.sparkSession
    both = _digests(expected, "expected").join(_digests(stored, "stored"), RANGE, "full")
    both.write.parquet(f"{out}/digests")
    both = spark.read.schema(both.schema).parquet(f"{out}/digests")
    agree = F.col("expected").eqNullSafe(F.col("stored"))
    differ = both.where(~agree).select(*RANGE)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(differ, RANGE, "left_semi").select(*KEY, F.struct(*VALUES, "day").alias(name))

    pairs = side(expected, "expected").join(side(stored, "stored"), KEY, "full").withColumn(
        "status", F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "surplus")
        .when(F.col("expected").eqNullSafe(F.col("stored")), "same").otherwise("changed"))
    pairs.write.parquet(f"{out}/compared")
    pairs = spark.read.schema(pairs.schema).parquet(f"{out}/compared")
    pairs.where(F.col("status").isin("missing", "changed")).select(
        *KEY, *(f"expected.{v}" for v in VALUES), "status").write.parquet(f"{out}/repair")

    counted = pairs.groupBy(F.coalesce("expected.day", "stored.day").alias("day"), "status", "post_id").agg(
        F.count(F.lit(1)).alias("occurrences")).select("day", "status", "occurrences", F.lit(1).alias("posts"))
    agreed = both.where(agree).select("day", F.lit("same").alias("status"), "expected.rows", "expected.posts")
    return agreed.union(counted).groupBy("day", "status").agg(
        F.sum("rows").alias("occurrences"), F.sum("posts").alias("posts"))


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Audit ``hash_tag`` against the posts; the view ``store_repairs`` lists what to mend."""
    stored = tables.read_hash_tag(spark, root)
    expected = flatten.occurrences(accepted_unique_posts(tables.read_posts(spark, root)),
                                   tables.read_language_names(spark, root))
    out = work_dir(spark, "reconciliation")
    found = reconcile(expected, tables.unique_occurrences(stored, *VALUES), out,
                      1 + stored.count() // RANGE_ROWS)
    spark.read.parquet(f"{out}/repair").createOrReplaceTempView("store_repairs")
    return found


STORE_RECONCILIATION_SQL = INGESTED_ROWS_SQL + """
, stored AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1),
pairs AS (
  SELECT coalesce(o.post_id, s.post_id) AS post_id, CAST(coalesce(o.date, s.date) AS DATE) AS day,
         CASE WHEN s.id IS NULL THEN 'missing' WHEN o.post_id IS NULL THEN 'surplus'
              WHEN o.value IS NOT DISTINCT FROM s.value AND o.date = s.date
                   AND o.language IS NOT DISTINCT FROM s.language THEN 'same' ELSE 'changed' END AS status
  FROM occ o FULL JOIN stored s ON o.post_id = s.post_id AND o.pos = s.pos)
SELECT day, status, count(*) AS occurrences, count(DISTINCT post_id) AS posts FROM pairs GROUP BY day, status
"""
