"""Per-request reports agree with a brute-force count on edge-case cutoffs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

from fixtures import ts
from tagpulse import schemas
from tagpulse.operators.trends import request_reports

# Made-up store rows and report requests around hour and day boundaries.
OCC = [
    (1, 1, 0, "a", "2024-01-30 23:00:00", "English"),
    (2, 1, 1, "b", "2024-01-30 23:00:00", "English"),
    (3, 2, 0, "a", "2024-01-30 23:59:59", "French"),
    (4, 3, 0, "a", "2024-01-31 00:00:00", None),
    (5, 4, 0, "c", "2024-01-31 00:30:00", "English"),
    (6, 5, 0, "a", "2024-01-29 12:00:00", "English"),
    (7, 6, 0, None, "2024-01-31 01:00:01", "English"),
    (8, 1, 0, "a", "2024-01-30 23:00:00", "English"),   # replay of id 1
]

# request_id, asked_at, option
REQUESTS = [
    (10, "2024-01-31 00:00:00", 0),   # cutoff 23:00:00 exactly on the hour
    (11, "2024-01-31 00:00:00", 1),   # one day back
    (12, "2024-01-31 00:59:59", 0),   # cutoff inside the 23:00 hour
    (13, "2024-01-30 00:30:00", 5),   # unknown option: cutoff at asked_at
    (14, "2024-02-05 00:00:00", 2),   # 300 days back
    (15, "2024-02-05 00:00:00", 5),   # cutoff after all data
    (16, "2024-01-31 00:00:00", None),  # no report
]
PERIOD = {0: timedelta(hours=1), 1: timedelta(days=1), 2: timedelta(days=300)}


def brute(requests, occ):
    first = {}
    for row in sorted(occ):
        first.setdefault((row[1], row[2]), row)
    out = set()
    for rid, asked, opt in requests:
        if opt is None:
            continue
        cutoff = ts(asked) - PERIOD.get(opt, timedelta(0))
        rows = [r for r in first.values() if ts(r[4]) > cutoff]
        for section, col in (("hashtag", 3), ("language", 5)):
            groups, present = Counter(), set()
            for r in rows:
                present.add(r[col])
                if r[col] is not None:
                    groups[r[col]] += 1
            ranked = sorted(present, key=lambda v: (-groups[v], v is None, v or ""))[:10]
            total = sum(groups[v] for v in ranked)
            for i, v in enumerate(ranked, 1):
                share = None if total == 0 else groups[v] / total
                out.add((rid, section, i, v, groups[v], None if share is None else round(share, 12)))
    return out


def reports(spark, store, requests):
    occ = spark.createDataFrame([(i, p, q, v, ts(d), lang) for i, p, q, v, d, lang in store],
                                schemas.HASH_TAG)
    req = spark.createDataFrame([(r, ts(a), o) for r, a, o in requests], schemas.REPORT_REQUESTS)
    return {(r.request_id, r.section, r.rank, r.value, r["count"],
            None if r.share is None else round(r.share, 12))
           for r in request_reports(occ, req).collect()}


def test_edge_cutoffs(spark):
    assert reports(spark, OCC, REQUESTS) == brute(REQUESTS, OCC)


def test_many_values_and_cutoffs(spark):
    rng = random.Random(5)

    def moment():
        return f"2024-01-{rng.randint(1, 4):02} {rng.randint(0, 3):02}:{rng.randint(0, 2):02}:{rng.randint(0, 59):02}"

    store = [(i, i, 0, f"v{int(rng.expovariate(0.1))}", moment(), rng.choice(["English", "French", None]))
             for i in range(600)]
    requests = [(i, moment(), rng.choice([0, 1, 5])) for i in range(83)]
    assert reports(spark, store, requests) == brute(requests, store)
