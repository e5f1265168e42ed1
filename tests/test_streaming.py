"""The ingest stream over several micro-batches equals the batch ingest."""

from __future__ import annotations

import os
import tempfile
from tagpulse.operators import flatten
from tagpulse.streaming.ingest import (IngestWriter, read_occurrences, read_post_records,
                                       )


def test_ingest_for_a_while_then_resume(spark, sf001):
    from tagpulse.streaming.ingest import ingest_for, run_ingest_stream

    out = os.path.join(tempfile.mkdtemp(prefix="tagpulse-ingest-for-"), "out")
    query = ingest_for(spark, sf001, out, seconds=5)
    assert not query.isActive
    run_ingest_stream(spark, sf001, out, printer=None)
    records = read_post_records(spark, out)
    assert records.count() == records.select("post_id").distinct().count()


def test_days_of_a_batch_are_not_scattered_over_files(spark, tmp_path):
    occ = spark.range(2000).selectExpr(
        "id as post_id", "0 as pos", "'tag' as value",
        "timestamp'2023-03-01' + make_dt_interval(cast(id % 20 as int)) as date", "'English' as language")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a running stream
    try:
        IngestWriter(None, str(tmp_path)).write_occurrences(occ.repartition(8, "post_id"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(list(tmp_path.glob("hash_tag/batch_id=*/day=*/*.parquet"))) <= 20 + 8
    assert read_occurrences(spark, str(tmp_path)).count() == 2000
