"""Raw feed decoding against a plain-Python reading of the same records."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq

from tagpulse.plans import ingest


def python_kinds(root):
    table = pq.read_table(os.path.join(root, "post_payloads.parquet")).to_pylist()
    seen, kinds, statuses = set(), Counter(), {}
    for rec in sorted(table, key=lambda r: r["record_id"]):
        raw = rec["payload"]
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            kinds["bad_utf8"] += 1
            continue
        if not text.strip():
            kinds["keep_alive"] += 1
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            kinds["bad_json"] += 1
        elif "delete" in obj:
            kinds["delete"] += 1
        elif "limit" in obj:
            kinds["limit"] += 1
        elif isinstance(obj.get("id"), int) and isinstance(obj.get("created_at"), str):
            if obj["id"] in seen:
                kinds["repeat"] += 1
            else:
                seen.add(obj["id"])
                kinds["status"] += 1
                statuses[obj["id"]] = obj
        else:
            kinds["other"] += 1
    return kinds, statuses


def test_kinds_and_statuses(spark, sf001, odd):
    for root in (sf001, odd):
        kinds, statuses = python_kinds(root)
        got = Counter()
        for r in ingest.feed_message_kinds(spark, root).collect():
            got[r.kind] += r.records
        assert got == kinds
        posts = {r.post_id: r for r in ingest.ingest_raw_payloads(spark, root).collect()}
        assert posts.keys() == statuses.keys()
        for pid, obj in statuses.items():
            row = posts[pid]
            tags = (obj.get("entities") or {}).get("hashtags")
            assert row.text == obj.get("text")
            assert row.hashtags == (None if tags is None else [t.get("text") for t in tags])
            assert row.user_id == (obj.get("user") or {}).get("id")
        quarantined = spark.table("payload_quarantine").count()
        assert quarantined == kinds["bad_utf8"] + kinds["bad_json"] + kinds["other"]


def test_stream_decoding_matches_batch(spark, sf001):
    import tempfile

    from tagpulse import schemas
    from tagpulse.sources.payloads import decode_status_stream

    folder = tempfile.mkdtemp(prefix="tagpulse-payload-stream-")
    stream = spark.readStream.schema(schemas.POST_PAYLOADS).option(
        "pathGlobFilter", "post_payloads.parquet").parquet(sf001)
    query = (decode_status_stream(stream).writeStream.format("parquet")
             .option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ckpt")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = sorted(r.post_id for r in spark.read.parquet(f"{folder}/out").collect())
    batch = sorted(r.post_id for r in ingest.ingest_raw_payloads(spark, sf001).collect())
    assert streamed == batch


def test_text_after_the_object_and_nested_creation_times(spark):
    """Records made up to look like statuses without being any."""
    from pyspark.sql import functions as F

    from tagpulse.sources.payloads import classify

    texts = ['{"id": 1, "created_at": "Wed Jan 31 11:30:00 +0000 2024"}',
             '{"id": 2, "created_at": 5, "user": {"created_at": "Wed Jan 31 11:30:00 +0000 2024"}}',
             '{"id": 3, "created_at": "Wed Jan 31 11:30:00 +0000 2024"} stray',
             '{"id": 4, "created_at": "Wed Jan 31 11:30:00 +0000 2024"}, {"id": 5}']
    records = spark.createDataFrame(list(enumerate(texts)), "record_id long, text string").select(
        "record_id", F.current_timestamp().alias("received_at"), F.encode("text", "UTF-8").alias("payload"))
    kinds = {r.record_id: r.kind for r in classify(records).collect()}
    assert kinds == {0: "status", 1: "other", 2: "bad_json", 3: "bad_json"}
