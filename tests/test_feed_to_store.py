"""The store built from the raw feed against a plain loop over its records."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from tagpulse.plans.feed import apply_feed, feed_to_store, seen_ids
from tagpulse.sources import tables
from tagpulse.sources.store import occurrence_table, post_table, stream_batch


def plain(records, names):
    """Occurrences of the posts that no notice deletes."""
    first, gone = {}, set()
    for number, payload in sorted(records):
        try:
            message = json.loads(bytes(payload).decode())
        except ValueError:
            continue
        if not isinstance(message, dict) or "limit" in message and "delete" not in message:
            continue
        if "delete" in message:
            gone.add(message["delete"]["status"]["id"])
        elif type(message.get("id")) is int and isinstance(message.get("created_at"), str):
            first.setdefault(message["id"], message)
    out = set()
    for post, m in first.items():
        tags = (m.get("entities") or {}).get("hashtags") or []
        if post in gone or m.get("text") is None:
            continue
        date = datetime.strptime(m["created_at"], "%a %b %d %H:%M:%S %z %Y").replace(tzinfo=None)
        lang = m.get("lang")
        lang = None if lang is None else names.get(lang.lower(), lang.lower())
        out |= {(post, i, t["text"], date, lang) for i, t in enumerate(tags)}
    return out


def stored(frame):
    rows = frame.selectExpr("post_id", "pos", "value", "cast(date as timestamp_ntz)", "language").collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_plain_loop(spark, request, folder):
    root = request.getfixturevalue(folder)
    names = {r.code: r.name for r in tables.read_language_names(spark, root).collect()}
    records = [(r.record_id, r.payload) for r in tables.read_post_payloads(spark, root).collect()]
    assert stored(feed_to_store(spark, root)) == plain(records, names)
    posts = [r.post_id for r in spark.table("feed_post_records").collect()]
    assert len(posts) == len(set(posts)) and spark.table("feed_quarantine").count() > 0


def status(post, day, text="hi", tags=("a", "b")):
    # Made-up feed messages.
    return json.dumps({"created_at": f"Wed Jan {day} 11:30:00 +0000 2024", "id": post, "text": text,
                       "lang": "EN", "entities": {"hashtags": [{"text": t} for t in tags]}})


def test_deletes_in_either_order_touch_only_their_days(spark, tmp_path):
    notice = lambda post: json.dumps({"delete": {"status": {"id": post}}})
    deliveries = [
        [status(1, 10), status(2, 10), status(3, 11), notice(9), status(6, 12, text=None)],
        [notice(2), status(9, 11), status(1, 10, tags=("late",)), status(6, 12)],
        [notice(77), status(4, 12), "{", ""],
    ]
    names = spark.createDataFrame([("en", "English")], "code string, name string")
    out, number, kept = str(tmp_path), 0, []
    for batch, delivery in enumerate(deliveries):
        rows = []
        for text in delivery:
            number += 1
            rows.append((number, datetime(2024, 2, 1), text.encode()))
        records = spark.createDataFrame(rows, "record_id long, received_at timestamp, payload binary")
        for _ in range(2):  # the second time changes nothing
            apply_feed(records, names, out, stream_batch(batch))
            kept.append(stored(occurrence_table(spark, out).read()))
        assert kept[-1] == kept[-2]
    assert {(r[0], r[2]) for r in kept[-1]} == {(p, t) for p in (1, 3, 4) for t in "ab"}
    assert {r.post_id for r in post_table(spark, out).read().collect()} == {1, 3, 4}
    replaced = [days for days in occurrence_table(spark, out).commits().values() if days]
    assert replaced == [["2024-01-10"]]
    assert os.listdir(seen_ids(spark, out).path)
