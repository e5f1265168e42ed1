"""Contiguous shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text, so equal texts form one atomic
group.  The smallest feasible shard capacity is found by binary search; a
candidate capacity is checked by filling shards greedily.  The search works on
a histogram of the hash order held by the driver.  Histogram bars that a cut
could fall into are read again at a finer resolution until every such bar is a
single group, so the result equals that of a search over all group sizes while
only a bounded part of them leaves the cluster.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import documents, stored

STEP_BITS = 10
SLICE_ROWS = 100_000


def fits(ends: np.ndarray, capacity: int, shards: int) -> bool:
    """Whether filling shards greedily up to ``capacity`` takes at most ``shards`` of them."""
    done = 0
    for _ in range(shards):
        if done == ends[-1]:
            break
        i = np.searchsorted(ends, done + capacity, "right")
        if i == 0 or ends[i - 1] == done:
            return False
        done = ends[i - 1]
    return bool(done == ends[-1])


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which consecutive ``sizes`` fit into ``shards``."""
    ends = np.cumsum(sizes)
    low, high = max(-(-int(ends[-1]) // shards), int(sizes.max())), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, middle, shards) else (middle + 1, high)
    return low


def cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Indexes at which shards 1, 2, ... begin: none exceeds the smallest capacity.

    Among the cuts that keep the rest feasible, the one nearest to an equal
    share of what is left is taken, so that slack doesn't pile up at the end.
    """
    capacity, ends = smallest_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    latest = [len(sizes)]  # working back, the first index from which the rest still fits
    for _ in range(shards - 1):
        latest.append(int(np.searchsorted(ends, ends[latest[-1]] - capacity, "left")))
    found, at = [], 0
    for left in range(shards - 1, 0, -1):
        most = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        ideal = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = int(np.searchsorted(ends, ideal))
        near -= near > 0 and ideal - ends[near - 1] < ends[min(near, len(sizes))] - ideal
        at = min(max(near, latest[left], at), most)
        found.append(at)
    return found


def _bars(groups: DataFrame, bits: int, within: list[tuple[int, int]]) -> np.ndarray:
    """Rows (first hash, width in bits, bytes, groups) of the hash ranges ``within``."""
    inside = reduce(lambda a, b: a | b, (F.col("hash").between(lo, hi) for lo, hi in within))
    shift = 64 - bits
    rows = groups.where(inside).groupBy(F.shiftright("hash", shift).alias("bar")).agg(
        F.sum("bytes"), F.count(F.lit(1))).collect()
    return np.array([(r[0] << shift, shift, r[1], r[2]) for r in rows], "i8").reshape(-1, 4)


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """Inclusive hash ranges of bars, neighbours joined."""
    out: list[tuple[int, int]] = []
    for lo, shift in spans[:, :2].tolist():
        hi = lo + (1 << shift) - 1
        if out and out[-1][1] + 1 == lo:
            lo = out.pop()[0]
        out.append((lo, hi))
    return out


def boundaries(groups: DataFrame, shards: int) -> list[int]:
    """Hashes at which shards 1, 2, ... begin, given the groups' ``hash`` and ``bytes``."""
    bits = STEP_BITS
    bars = _bars(groups, bits, [(-2 ** 63, 2 ** 63 - 1)])
    while len(bars):
        bars = bars[np.argsort(bars[:, 0])]
        size, many = bars[:, 2], bars[:, 3] > 1
        total, capacity = int(size.sum()), smallest_capacity(size, shards)
        floor = max(-(-total // shards), int(size[~many].max(initial=0)))
        split = many & (size > floor)
        if capacity > floor and not split.any():
            ends, cut = np.cumsum(size), np.arange(1, shards)[:, None]
            first, last = total - (shards - cut) * capacity, cut * capacity
            split = many & ((ends - size < last) & (ends > first)).any(axis=0)
        if capacity == floor or not split.any():
            return [int(bars[i, 0]) if i < len(bars) else 2 ** 63 - 1 for i in cuts(size, shards)]
        bits = min(64, bits + STEP_BITS)
        bars = np.concatenate([bars[~split], _bars(groups, bits, _merged(bars[split]))])
    return []


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(key, size, crc, shard, slot) per row; size is the text's UTF-8 bytes plus 1.

    A null text counts as an empty one.  Equal texts share a shard.  Slots run
    from 0 without gaps within each shard.  Repeated rows each get a slot.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("key"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("crc"), F.xxhash64(value).alias("hash")), "sizes")
    groups = stored(rows.groupBy("hash").agg(F.sum("size").alias("bytes"),
                                             F.count(F.lit(1)).alias("rows")), "text-groups")
    begins = boundaries(groups, shards)
    shard = sum(((F.col("hash") >= b).cast("int") for b in begins), F.lit(0))
    slices = 1 + (groups.agg(F.sum("rows")).first()[0] or 0) // SLICE_ROWS
    placed = rows.withColumns({"shard": shard, "slice": F.pmod(F.xxhash64("key", "size"), slices)})
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "slice").orderBy("key", "hash")
    return (placed.withColumn("place", F.row_number().over(order) - 1)
            .join(offsets, ["shard", "slice"])
            .select(F.col("key").alias(key), "size", "crc", "shard",
                    (F.col("offset") + F.col("place")).alias("slot")))


def shard_documents(spark, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = assign_shards(documents(spark, root, "doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
