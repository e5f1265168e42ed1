"""Approximate reports stay inside their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd

from oracle import duck
from tagpulse.plans import post_jobs, store_jobs

UNIQUE_OCC = """
WITH occ AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1)
"""


def test_distinct_hashtags_per_day(spark, sf001):
    est = {r.day: r.distinct_estimate for r in
           store_jobs.approx_distinct_hashtags_per_day(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(UNIQUE_OCC + """
        SELECT CAST(date AS DATE), count(DISTINCT value) FROM occ WHERE value IS NOT NULL GROUP BY 1
    """).fetchall())
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_distinct_posters_per_hashtag(spark, sf001):
    est = {r.value: r.posters_estimate for r in
           post_jobs.approx_distinct_posters_per_hashtag(spark, sf001).collect()}
    exact = {r.value: r.posters for r in
             post_jobs.distinct_posters_per_hashtag(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for value, n in exact.items():
        if n <= 100:
            assert est[value] == n
        else:
            assert abs(est[value] - n) <= 0.05 * n


def test_ingest_lag_quantiles_rank_error(spark, sf001):
    got = post_jobs.approx_ingest_lag_quantiles(spark, sf001).toPandas()
    lags = duck(sf001).execute("""
        WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
        SELECT CAST(received_at AS DATE) AS day, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag FROM p
    """).df()
    by_day = {pd.Timestamp(d).date(): sorted(g["lag"]) for d, g in lags.groupby("day")}
    assert len(got) == 3 * len(by_day)
    for r in got.itertuples():
        values = by_day[pd.Timestamp(r.day).date()]
        n = len(values)
        target = math.ceil(r.q * n)
        lo = sum(v < r.lag_seconds for v in values) + 1
        hi = sum(v <= r.lag_seconds for v in values)
        assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


def test_approx_top_hashtags_bounds(spark, sf001):
    got = {r.value: r.estimate for r in store_jobs.approx_top_hashtags(spark, sf001).collect()}
    counts = dict(duck(sf001).execute(
        UNIQUE_OCC + "SELECT value, count(*) FROM occ WHERE value IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    assert len(got) == 10
    for value, e in got.items():
        assert abs(e - counts[value]) <= 0.001 * n
        assert counts[value] >= tenth - 0.002 * n
    for value, c in counts.items():
        if c > tenth + 0.002 * n:
            assert value in got


def test_equally_frequent_and_empty_tags_count(spark):
    from datetime import datetime

    from tagpulse.operators.sketches import approx_distinct_hashtags_per_day, approx_top_hashtags

    day = datetime(2024, 1, 2)
    rows = [(i, i, 0, f"t{i:04}", day, "English") for i in range(3000)] + [
        (9000, 9000, 0, "", datetime(2024, 1, 3), "English"),
        (9001, 9001, 0, "a", datetime(2024, 1, 3), "English")]
    occ = spark.createDataFrame(
        rows, "id long, post_id long, pos int, value string, date timestamp, language string")
    top = approx_top_hashtags(occ)
    assert top.count() == 10 and {r.estimate for r in top.collect()} == {1.0}
    assert {r.distinct_estimate for r in approx_distinct_hashtags_per_day(
        occ.where("id >= 9000")).collect()} == {2.0}
