"""Replayed store rows count once, and period reports read only their period."""

from __future__ import annotations

from fixtures import AS_OF, ts
from tagpulse import schemas
from tagpulse.operators import trends
from tagpulse.sources.tables import first_rows_since, scan_hashtags, unique_occurrences


def store(spark):
    # Made-up store rows; replays differ from their first row in the id alone.
    rows = [
        (1, 1, 0, "old", ts("2024-01-01 00:00:00"), "English"),
        (5, 1, 0, "old", ts("2024-01-01 00:00:00"), "English"),
        (2, 2, 0, "new", ts("2024-01-31 11:30:00"), "English"),
        (6, 2, 0, "new", ts("2024-01-31 11:30:00"), "English"),
        (3, 3, 0, None, ts("2024-01-31 11:40:00"), None),
        (4, 3, 1, "x", ts("2024-01-31 11:40:00"), None),
        (7, 3, 1, "x", ts("2024-01-31 11:40:00"), None),
    ]
    return spark.createDataFrame(rows, schemas.HASH_TAG)


def test_first_rows_since_equals_dedup_then_filter(spark):
    occ = store(spark)
    cutoff = ts("2024-01-31 11:00:00")
    fast = sorted(tuple(r) for r in first_rows_since(occ, cutoff, "id", "value", "date").collect())
    slow = sorted(tuple(r) for r in unique_occurrences(occ, "id", "value", "date").where(
        f"date > timestamp'{cutoff.isoformat()}'").collect())
    assert fast == slow
    assert [r[0] for r in fast] == [2, 3, 3]


def test_scan_keeps_smallest_id(spark):
    got = sorted((r.post_id, r.pos, r.id, r.value) for r in scan_hashtags(store(spark)).collect())
    assert got == [(1, 0, 1, "old"), (2, 0, 2, "new"), (3, 0, 3, None), (3, 1, 4, "x")]


def test_top_hashtags_counts_first_rows_only(spark):
    got = {r.value: r["count"] for r in trends.top_hashtags(store(spark), "hour", AS_OF).collect()}
    assert got == {"new": 1, "x": 1, None: 0}


def test_period_report_scans_its_period_once(spark, tmp_path):
    store(spark).write.parquet(str(tmp_path / "store"))
    occ = spark.read.schema(schemas.HASH_TAG).parquet(str(tmp_path / "store"))
    for report in (trends.top_hashtags(occ, "hour", AS_OF), trends.period_report(occ, AS_OF)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1
        assert "GreaterThan(date," in plan
