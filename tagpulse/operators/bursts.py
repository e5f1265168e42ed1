"""Periods in which a hashtag was used far more often than over its lifetime.

A hashtag is either in its usual state or in a burst, in which its rate is twice
the mean.  An hour with ``r`` uses favours the burst by ``r * ln 2 - mean``, and
entering a burst costs ``ln n`` for a life of ``n`` hours.  The best sequence of
states comes from one pass over the hours that have uses.

Uses are counted per hashtag and hour before anything is gathered, so the list
of a hashtag grows with the time it spans and not with its uses.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import unique_occurrences

BURSTS = "array<struct<start:long,stop:long,occurrences:long,weight:double>>"


def best_bursts(hours: list[int], uses: list[int]) -> list[tuple[int, int, int, float]]:
    """(first hour, hour after the last, uses, gain) of each burst in the best set.

    ``hours`` are the ascending numbers of the hours with uses.
    """
    life = hours[-1] - hours[0] + 1
    mean, price = sum(uses) / life, log(life)
    # Best totals up to here outside and inside a burst; how each came about is
    # a chain of (first place, last place, chain before).
    outside, inside = (0.0, None), (float("-inf"), None)
    for i, (hour, count) in enumerate(zip(hours, uses)):
        gain = count * log(2) - mean
        idle = mean * (hour - hours[i - 1] - 1) if i else 0.0
        begun, kept = outside[0] - price + gain, inside[0] - idle + gain
        inside = (begun, (i, i, outside[1])) if begun >= kept else (kept, (inside[1][0], i, inside[1][2]))
        outside = max(outside, inside, key=lambda state: state[0])
    found, chain = [], outside[1]
    while chain:
        first, last, chain = chain
        total, length = sum(uses[first:last + 1]), hours[last] - hours[first] + 1
        found.append((hours[first], hours[last] + 1, total, total * log(2) - mean * length))
    return found[::-1]


def _bursts(hours: pa.Array, uses: pa.Array) -> pa.Array:
    names = ("start", "stop", "occurrences", "weight")
    return pa.array([[dict(zip(names, b)) for b in best_bursts(h, u)]
                     for h, u in zip(hours.to_pylist(), uses.to_pylist())],
                    pa.list_(pa.struct([(n, pa.float64() if n == "weight" else pa.int64()) for n in names])))


def hashtag_bursts(occ: DataFrame) -> DataFrame:
    """One row per burst of each hashtag, with its uses and its total gain as ``weight``."""
    hour = F.floor(F.unix_seconds(F.date_trunc("hour", "date")) / 3600)
    counts = unique_occurrences(occ, "date", "value").where("value is not null").groupBy(
        "value", hour.alias("hour")).agg(F.count(F.lit(1)).alias("uses"))
    series = counts.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("hour", "uses"))).alias("s"))
    found = series.select("value", F.inline(F.arrow_udf(_bursts, BURSTS)("s.hour", "s.uses")))
    return found.select("value", F.timestamp_seconds(F.col("start") * 3600).alias("burst_start"),
                        F.timestamp_seconds(F.col("stop") * 3600).alias("burst_end"), "occurrences", "weight")
