"""Find and remove documents that hold passages of a benchmark.

A window of a benchmark item is ``window`` consecutive words of it, or the
whole item where it has fewer.  The documents are cut into shards.  Each shard
gets a suffix array over its words: its places in the order of the words from
there on.  Every benchmark suffix is searched in it by bisection, which yields
all places where its window occurs, and how far the longest match reaches.

Only words of the benchmark have numbers; all others count as breaks.  Places
in stretches too short for any window are left out of the array.  The order
comes from doubling: the ranks of all stretches of one length, taken in pairs,
give those of twice the length.

The benchmark travels to the tasks in parts of at most ``PART_CHARS``
characters, with one pass over the documents for each part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import documents, stored

WINDOW = 10
SHARD_BYTES = 8_000_000
PART_CHARS = 8_000_000
OVERLAP = ("struct<n_words:long,hits:array<struct<start:long,stop:long>>,items:array<string>,"
           "longest:long>")
OVERLAP_ARROW = pa.struct([
    ("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string())), ("longest", pa.int64())])
#: ASCII letters in lower case and digits stay, as do all bytes of other characters.
LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(LETTERS).split()


class Benchmark(NamedTuple):
    """Items as numbers of their words, from 1 on, with a break after each item."""
    numbers: dict[bytes, int]
    text: np.ndarray
    owner: np.ndarray
    names: list[str]
    starts: np.ndarray  # where windows begin
    need: np.ndarray  # how many words these windows have
    most: int  # words of the longest item


def prepared(rows: list[tuple[str, str]], window: int) -> Benchmark:
    numbers: dict[bytes, int] = {}
    text, owner, starts, need, most = [], [], [], [], 0
    for i, (_, item) in enumerate(rows):
        found = [numbers.setdefault(w, len(numbers) + 1) for w in words(item.encode())]
        size = min(window, len(found))
        windows = len(found) - size + 1 if found else 0
        starts += range(len(text), len(text) + windows)
        need += [size] * windows
        text += [*found, 0]
        owner += [i] * (len(found) + 1)
        most = max(most, len(found))
    return Benchmark(numbers, np.array(text, "i8"), np.array(owner, "i8"), [r[0] for r in rows],
                     np.array(starts, "i8"), np.array(need, "i8"), most)


class Suffixes:
    """Ranks of the stretches of 1, 2, 4, ... words from each place of a text that ends in a break."""

    def __init__(self, text: np.ndarray, least: int, most: int):
        breaks = np.flatnonzero(text == 0)
        after = np.searchsorted(breaks, np.arange(len(text)))
        self.left = breaks[after] - np.arange(len(text))  # words up to the next break
        self.place = np.flatnonzero((np.diff(breaks, prepend=-1) > least)[after] & (text > 0))
        self.ranks = [np.zeros(len(text), "i8")]
        self.ranks[0][self.place] = text[self.place]
        while 1 << len(self.ranks) <= most:
            ranks = np.zeros(len(text), "i8")
            keys = self.pairs(self.place, 1 << len(self.ranks))
            ranks[self.place] = np.unique(keys, return_inverse=True)[1] + 1
            self.ranks.append(ranks)

    def pairs(self, place: np.ndarray, length: int) -> np.ndarray:
        """Numbers in the order of the ``length`` words from each place on.

        They join the ranks of the longest known stretches at the start and at
        the end, which may overlap.
        """
        level = min(length.bit_length(), len(self.ranks)) - 1
        ranks, end = self.ranks[level], len(self.left) - 1
        return ranks[place] << 32 | ranks[np.minimum(place + length - (1 << level), end)]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from place a on equal those from place b on."""
        size, end = np.zeros(len(a), "i8"), len(self.left) - 1
        for level in reversed(range(len(self.ranks))):
            ranks = self.ranks[level]
            same = ranks[np.minimum(a + size, end)] == ranks[np.minimum(b + size, end)]
            size += same << level
        return np.minimum(size, np.minimum(self.left[a], self.left[b]))


def overlaps(texts: list[bytes], bench: Benchmark) -> list[dict]:
    """For each text of a shard: its number of words, the stretches of them that
    benchmark windows cover, the items of these windows, and the longest match."""
    found = [np.fromiter(map(bench.numbers.get, words(t), repeat(0)), "i8") for t in texts]
    sizes = np.array([len(f) for f in found], "i8")
    starts = np.cumsum(sizes + 1) - sizes - 1
    n = int(sizes.sum()) + len(texts)
    text = np.zeros(n + len(bench.text), "i8")
    for at, numbers in zip(starts.tolist(), found):
        text[at:at + len(numbers)] = numbers
    text[n:] = bench.text
    out = [{"n_words": s, "hits": [], "items": [], "longest": 0} for s in sizes.tolist()]

    if not len(bench.starts):
        return out
    suffixes = Suffixes(text, int(bench.need.min()), bench.most)
    last = suffixes.ranks[-1]
    array = suffixes.place[suffixes.place < n]
    array = array[np.argsort(last[array], kind="stable")]

    cover, places, owners = np.zeros(n + 1, "i8"), [], defaultdict(set)
    for length in np.unique(bench.need).tolist():
        able = array[suffixes.left[array] >= length]
        keys = suffixes.pairs(able, length)
        asked = bench.starts[bench.need == length]
        windows, which = np.unique(suffixes.pairs(asked + n, length), return_inverse=True)
        low, high = np.searchsorted(keys, windows), np.searchsorted(keys, windows, "right")
        items = defaultdict(set)
        for window, item in zip(which.tolist(), bench.owner[asked].tolist()):
            if low[window] < high[window]:
                items[window].add(item)
        for window, members in items.items():
            at = able[low[window]:high[window]]
            cover[at] += 1
            cover[at + length] -= 1
            places.append(at)
            members = frozenset(members)
            for number in np.unique(np.searchsorted(starts, at, "right") - 1).tolist():
                owners[number].add(members)
    if not places:
        return out

    at = np.unique(np.concatenate(places))
    tests = np.flatnonzero(bench.text) + n
    tests = tests[np.argsort(last[tests], kind="stable")]
    near = np.searchsorted(last[tests], last[at])
    reach = np.maximum(suffixes.common(at, tests[np.maximum(near - 1, 0)]),
                       suffixes.common(at, tests[np.minimum(near, len(tests) - 1)]))
    longest = np.zeros(len(texts), "i8")
    np.maximum.at(longest, np.searchsorted(starts, at, "right") - 1, reach)
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
    number = np.searchsorted(starts, edges[::2], "right") - 1
    for i, a, b in zip(number.tolist(), (edges[::2] - starts[number]).tolist(),
                       (edges[1::2] - starts[number]).tolist()):
        out[i]["hits"].append({"start": a, "stop": b})
    for i, sets in owners.items():
        out[i] |= {"items": sorted({bench.names[x] for x in set().union(*sets)}),
                   "longest": int(longest[i])}
    return out


def _shards(column: pa.Array) -> Iterator[list[bytes]]:
    shard, size = [], 0
    for text in column.fill_null("").cast(pa.large_binary()).to_pylist():
        if shard and size + len(text) > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard.append(text)
        size += len(text)
    yield shard


def _joined(a: dict | None, b: dict) -> dict:
    """What a text shares with two parts of a benchmark."""
    if a is None:
        return b
    hits = []
    for hit in sorted(a["hits"] + b["hits"], key=lambda h: h["start"]):
        if hits and hit["start"] <= hits[-1]["stop"]:
            hits[-1]["stop"] = max(hits[-1]["stop"], hit["stop"])
        else:
            hits.append(hit)
    return {"n_words": b["n_words"], "hits": hits, "items": sorted({*a["items"], *b["items"]}),
            "longest": max(a["longest"], b["longest"])}


def _overlap(text: Column, before: Column, bench: Benchmark) -> Column:
    @F.arrow_udf(OVERLAP)
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known in batches:
            found = (row for shard in _shards(texts) for row in overlaps(shard, bench))
            yield pa.array(map(_joined, known.to_pylist(), found), OVERLAP_ARROW)

    return run(text, before)


def with_overlap(docs: DataFrame, benchmark: DataFrame, name: str = "overlap", window: int = WINDOW,
                 part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with a column of what their ``text`` shares with the items of ``benchmark``.

    It holds ``n_words``, ``hits`` (stretches of words inside windows of the
    items, as start and stop), ``items`` (the ids of these items, sorted as
    strings) and ``longest`` (the words of the longest match).  A null text has no
    words.  Items without words match nothing; items of equal id count as one,
    and a null id reads as an empty string.  An empty benchmark matches nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // part_chars
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    found = docs.withColumn(name, F.lit(None).cast(OVERLAP))
    for number in range(parts):
        rows = [tuple(r) for r in items.where(part == number).distinct().collect()]
        found = found.withColumn(name, _overlap(F.col("text"), F.col(name), prepared(rows, window)))
        if parts > 1:
            found = stored(found, "contamination")
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without a window of any benchmark item, columns unchanged."""
    found = with_overlap(docs, benchmark, "__overlap", window)
    return found.where(F.size("__overlap.hits") == 0).drop("__overlap")


def benchmark_overlap(spark, root: str) -> DataFrame:
    """What each document shares with the benchmark, and whether that contaminates it."""
    docs = documents(spark, root, "doc_id", "text")
    bench = spark.read.parquet(f"{root}/benchmark.parquet")
    found = with_overlap(docs, bench).select("doc_id", "overlap.*")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.col("longest").alias("longest_match"))
