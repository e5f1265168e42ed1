"""The audit of a store against a comparison row by row."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from fixtures import ts
from tagpulse.plans.reconcile import reconcile

SCHEMA = "post_id long, pos int, value string, date timestamp, language string"


@pytest.mark.parametrize("ranges", [1, 7, 1000])
def test_every_pair_has_one_status(spark, tmp_path, ranges):
    rng = random.Random(ranges)
    expected = {(post, pos): (rng.choice(["a", "b", None]), ts("2024-01-01 22:00:00") + timedelta(hours=post % 90),
                              rng.choice(["x", None])) for post in range(400) for pos in range(post % 4)}
    stored = dict(expected)
    for key in rng.sample(sorted(expected), 40):
        value, date, language = expected[key]
        change = rng.randrange(4)
        if change == 0:
            del stored[key]
        elif change == 1:
            stored[key[0], key[1] + 10] = stored.pop(key)
        elif change == 2:
            stored[key] = (language, date, value)  # nulls change places
        else:
            stored[key] = (value, date + timedelta(days=1), language)
    want, repair, posts = defaultdict(int), set(), defaultdict(set)
    for key in expected.keys() | stored.keys():
        a, b = expected.get(key), stored.get(key)
        status = "missing" if b is None else "surplus" if a is None else "same" if a == b else "changed"
        day = (a or b)[1].date()
        want[day, status] += 1
        posts[day, status].add(key[0])
        if status in ("missing", "changed"):
            repair.add(key)
    frames = [spark.createDataFrame([(*k, *v) for k, v in side.items()], SCHEMA) for side in (expected, stored)]
    got = reconcile(*frames, str(tmp_path), ranges).collect()
    assert {(r.day, r.status): (r.occurrences, r.posts) for r in got} == {
        k: (n, len(posts[k])) for k, n in want.items()}
    assert {(r.post_id, r.pos) for r in spark.read.parquet(f"{tmp_path}/repair").collect()} == repair
