"""Bursts against a search of all sets of separate runs of hours."""

import random
from itertools import combinations
from math import isclose, log

from fixtures import ts
from tagpulse import schemas
from tagpulse.operators.bursts import best_bursts, hashtag_bursts


def exhaustive(hours, uses):
    """Least set of runs with the greatest total gain."""
    held, first = dict(zip(hours, uses)), hours[0]
    life = hours[-1] - first + 1
    mean = sum(uses) / life
    gains = [held.get(first + i, 0) * log(2) - mean for i in range(life)]
    runs = [(a, b) for a in range(life) for b in range(a + 1, life + 1)]
    best = (1e-12, ())
    for size in range(1, 4):
        for found in combinations(runs, size):
            if all(x[1] < y[0] for x, y in zip(found, found[1:])):
                total = sum(sum(gains[a:b]) - log(life) for a, b in found)
                best = max(best, (total, found))
    return [(first + a, first + b) for a, b in best[1]]


def test_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        hours = sorted(rng.sample(range(50, 59), rng.randrange(1, 6)))
        uses = [rng.choice([1, 1, 2, 9, 30]) for _ in hours]
        found = best_bursts(hours, uses)
        assert [b[:2] for b in found] == exhaustive(hours, uses), (hours, uses)


def test_rows(spark):
    # Made-up uses: one a day, and 40 within two hours; one row is a replay.
    times = [f"2024-01-{d:02} 05:30:00" for d in range(1, 21)]
    times += ["2024-01-10 17:10:00"] * 25 + ["2024-01-10 18:59:59"] * 15
    rows = [(i, i, 0, "x", ts(t), None) for i, t in enumerate(times)]
    rows += [(100, 30, 0, "x", ts(times[30]), None), (101, 101, 0, None, ts(times[0]), None),
             (102, 102, 0, "once", ts(times[0]), None)]
    got = hashtag_bursts(spark.createDataFrame(rows, schemas.HASH_TAG)).collect()
    mean = 60 / (19 * 24 + 1)
    assert [(r.value, r.occurrences) for r in got if r.value == "x"] == [("x", 40)]
    burst = next(r for r in got if r.value == "x")
    assert (burst.burst_end - burst.burst_start).total_seconds() == 7200
    assert isclose(burst.weight, 40 * log(2) - 2 * mean)


def test_all_hashtags(spark, sf001):
    from tagpulse.plans.store_jobs import hashtag_bursts as job

    rows = job(spark, sf001).collect()
    assert rows and all(r.weight > 0 and r.occurrences > 0 for r in rows)
