"""Coverage of report requests against pairing every request with every occurrence."""

import random
from datetime import timedelta

from fixtures import ts
from tagpulse import schemas
from tagpulse.operators.latency import request_latency

PERIOD = {0: timedelta(hours=1), 1: timedelta(days=1), 2: timedelta(days=300)}


def test_matches_all_pairs(spark):
    rng = random.Random(2)
    start = ts("2024-01-30 00:00:00")
    at = lambda: start + timedelta(seconds=rng.choice([60, 3600]) * rng.randrange(90))
    # ids repeat a post's tag, batches overlap and some ids lie in none
    occ = [(i, rng.randrange(300), 0, "a", at(), None) for i in range(0, 900, 2)]
    dates = {}
    occ = [(i, p, k, v, dates.setdefault(p, d), lang) for i, p, k, v, d, lang in occ]
    batches = [(n, at(), a := rng.randrange(850), a + rng.randrange(60)) for n in range(40)]
    batches += [(98, at(), None, None)]
    requests = [(n, at(), rng.choice([0, 1, 2, 7, None])) for n in range(60)]
    first = {}
    for row in occ:
        first.setdefault((row[1], row[2]), row)
    want = {}
    for number, asked, option in requests:
        if option is None:
            continue
        rows = []
        for i, _, _, _, date, _ in first.values():
            stored = min((b[1] for b in batches if b[2] is not None and b[2] <= i <= b[3]), default=None)
            if stored and stored <= asked and date > asked - PERIOD.get(option, timedelta(0)):
                rows.append((date, (stored - date).total_seconds()))
        newest = max(rows, default=(None, None))
        want[number] = (len(rows), newest[0] and newest[0].replace(tzinfo=None), newest[1])
    got = request_latency(spark.createDataFrame(requests, schemas.REPORT_REQUESTS),
                          spark.createDataFrame(occ, schemas.HASH_TAG),
                          spark.createDataFrame(batches, schemas.STORE_BATCHES))
    rows = got.selectExpr("request_id", "occurrences", "cast(newest_date as timestamp_ntz)", "newest_delay")
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == want
