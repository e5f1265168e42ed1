"""Occurrences leave the store once, however often the job runs or breaks."""

from __future__ import annotations

from datetime import timedelta

import pytest

from fixtures import ts
from tagpulse.plans.expiry import archive_expired, read_archive
from tagpulse.sources.store import occurrence_table

AS_OF = ts("2024-01-31 12:00:00")


def test_nothing_is_lost_or_counted_twice(spark, tmp_path, monkeypatch):
    edge = AS_OF - timedelta(days=300)
    times = [edge, edge + timedelta(seconds=1), edge - timedelta(days=2), AS_OF]
    rows = lambda post: spark.createDataFrame(
        [(post, i, "a", t, None) for i, t in enumerate(times)],
        "post_id long, pos int, value string, date timestamp, language string")
    store = occurrence_table(spark, str(tmp_path))
    state = lambda: (sorted((r.day.isoformat(), r.occurrences) for r in read_archive(store).collect()),
                     sorted((r.post_id, r.pos) for r in store.read().collect()))
    store.add(rows(1))
    whole = [(1, i) for i in range(4)]

    with monkeypatch.context() as broken:
        broken.setattr("tagpulse.sources.storage.write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive_expired(store, AS_OF)
    assert state() == ([], whole)
    store.add(rows(2))  # late occurrences arrive before the job is repeated
    for _ in range(2):
        archive_expired(store, AS_OF)
        assert state() == ([("2023-04-04", 2), ("2023-04-06", 2)], [(1, 1), (1, 3), (2, 1), (2, 3)])
    store.add(rows(3).where("pos = 2"))
    archive_expired(store, AS_OF + timedelta(hours=1))
    assert state() == ([("2023-04-04", 3), ("2023-04-06", 4)], [(1, 3), (2, 3)])
