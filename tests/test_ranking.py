"""Distributed ranking helpers agree with a single-partition numbering."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagpulse.functions.ranking import global_positions, top_k_per_group


def test_global_positions_match_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") % 13).alias("g"), (F.col("id") * 7919 % 1000).alias("v"))
    order = [F.col("g").asc(), F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in global_positions(df, order).collect()}
    expected = {r.id: r.rn for r in df.withColumn(
        "rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == expected


def test_top_k_per_group_with_a_hot_group(spark):
    hot = spark.range(0, 20000).select(F.lit("hot").alias("g"), F.col("id").alias("v"))
    cold = spark.range(0, 30).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("v"))
    got = top_k_per_group(hot.unionByName(cold), ["g"], [F.col("v").desc()], 3).collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append((r["rank"], r.v))
    assert sorted(by["hot"]) == [(1, 19999), (2, 19998), (3, 19997)]
    assert all(len(v) == 3 for v in by.values())
