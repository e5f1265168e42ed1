"""Remove long passages that already occur earlier in the corpus.

Recompression gives every text the same shape wherever it occurs.  In each
round a symbol belongs to one of two classes by its name, and a symbol of the
first class followed by one of the second becomes a pair with a name of its
own.  Names are hashes of what they stand for, so all tasks agree on them.
Equal neighbours share a class and never pair, so runs keep their places.  A
symbol of ``FULL`` words no longer pairs.

Where a symbol begins after the last round depends on the ``REACH`` words on
either side, and no symbol is longer than ``2 * (FULL - 1)`` words.  Each
window of ``WINDOW`` words thus holds at least one beginning that is the same
in all its copies.  The ``NAMED`` words from there on are the symbol's high-level
name.  Only windows whose names all occur twice in the corpus are compared.

Names travel as packed arrays, one for each block of documents and range of
hashes.  A frequent passage costs one entry per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import documents, stored

WINDOW = 20
ROUNDS = 3
FULL = 4
REACH = 7
NAMED = 6
#: Names found twice are marked in a bit map of fixed size; more marks only mean more comparisons.
MARK_BITS = 27
RANGE_BYTES = 32_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Makes a second hash of a window.  Windows count as equal only if both hashes agree.
CHECK_STEP = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words in a row, and the number of words of each text."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(words) for words in split], "i8")
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for words in split for w in words), "u8", int(sizes.sum())), sizes


def joined(hashes: np.ndarray, count: int, step: np.uint64 = STEP) -> np.ndarray:
    """A hash of the ``count`` words from each place on, where so many follow."""
    out = np.zeros(max(0, len(hashes) - count + 1), "u8")
    for i in range(count):
        out = out * step + hashes[i:i + len(out)]
    return (out ^ out >> np.uint64(32)) * STEP


def beginnings(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places at which a symbol begins after the last round."""
    names, span = hashes.copy(), np.ones(len(hashes), "i8")
    place, text = np.arange(len(hashes)), np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(1, ROUNDS + 1):
        second = (names * STEP * np.uint64(2 * turn + 1)) >> np.uint64(63) == 1
        short = span < FULL
        pair = np.flatnonzero(~second[:-1] & second[1:] & short[:-1] & short[1:]
                              & (text[:-1] == text[1:]))
        names[pair] = (names[pair] * STEP + names[pair + 1]) ^ (names[pair] >> np.uint64(29))
        span[pair] += span[pair + 1]
        names, span, place, text = (np.delete(x, pair + 1) for x in (names, span, place, text))
    return place


def named(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places at which symbols begin with enough words after them, and their names."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    place = beginnings(hashes, sizes)
    place = place[place + NAMED <= ends[place]]
    return place, joined(hashes, NAMED)[place]


def _by_range(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts of a sorted array that fall into each range of hashes."""
    found, begins = np.unique(hashes >> np.uint64(64 - bits) if bits else hashes * 0, return_index=True)
    for number, a, b in zip(found.tolist(), begins, [*begins[1:], len(hashes)]):
        yield number, slice(a, b)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[t]) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)],
        names=names)


def shared_names(docs: DataFrame, bits: int) -> np.ndarray:
    """Bit map of the names that occur more than once in rows (key, text)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, names = named(*word_hashes(batch.column(1).to_pylist()))
            names, counts = np.unique(names, return_counts=True)
            names = np.repeat(names, np.minimum(counts, 2))
            short = names.astype("<u8").view("u1").reshape(-1, 8)[:, 2:]  # the upper six bytes will do
            yield _rows("part int, names binary",
                        [(n, short[s].tobytes()) for n, s in _by_range(names, bits)])

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        short = np.frombuffer(b"".join(group["names"]), "u1").reshape(-1, 6)
        names = np.zeros((len(short), 8), "u1")
        names[:, 2:] = short
        names = np.sort(names.view("<u8").ravel())
        marks = np.zeros(1 << MARK_BITS - bits, bool)
        twice = names[1:][names[1:] == names[:-1]] >> np.uint64(64 - MARK_BITS)
        marks[twice & np.uint64(len(marks) - 1)] = True
        return pd.DataFrame({"part": group["part"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    found = docs.mapInArrow(gather, "part int, names binary").groupBy("part").applyInPandas(
        mark, "part int, marks binary").toArrow()
    out = np.zeros((1 << bits, 1 << MARK_BITS - bits - 3), "u1")
    for part, marks in zip(found.column(0).to_pylist(), found.column(1).to_pylist()):
        out[part] = np.frombuffer(marks, "u1")
    return out.ravel()


def candidate_windows(hashes: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places of the windows whose settled names are all marked."""
    place, names = named(hashes, sizes)
    bit = names >> np.uint64(64 - MARK_BITS)
    new = marks[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype("u1") & 1 == 0
    unmarked = np.zeros(len(hashes) + 1, "i8")
    unmarked[place[new] + 1] = 1
    unmarked = np.cumsum(unmarked)
    ends = np.repeat(np.cumsum(sizes), sizes)
    start = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= ends)
    return start[unmarked[start + WINDOW - REACH + 1] == unmarked[start + REACH]]


def _later(hashes: np.ndarray, checks: np.ndarray, keys: np.ndarray, starts: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows by hashes, key and start, and which of them repeat the one before."""
    order = np.lexsort((starts, keys, checks, hashes))
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    # Windows at one place of one key are the same window.
    same = again[1:] & (keys[order][1:] == keys[order][:-1]) & (starts[order][1:] == starts[order][:-1])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    lead = order[first]
    if same.any():
        again &= (keys[order] != keys[lead]) | (starts[order] != starts[lead])
    return order, again


def _by_home(keys: np.ndarray, starts: np.ndarray, bits: int) -> list[tuple[int, bytes, bytes]]:
    """Windows packed by a hash of their key."""
    home = keys.astype("u8") * STEP
    order = np.argsort(home)
    return [(n, keys[order[s]].astype("<i8").tobytes(), starts[order[s]].astype("<u4").tobytes())
            for n, s in _by_range(home[order], bits)] if len(keys) else []


def repeated_windows(docs: DataFrame, bits: int, marks: np.ndarray) -> DataFrame:
    """(key, starts) of the windows in rows (key, text) that also start earlier.

    Each block settles its own repeats; the first of each then meet those of other blocks.
    """
    held = docs.sparkSession.sparkContext.broadcast(marks)
    schema = "part int, home int, hashes binary, checks binary, keys binary, starts binary"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = word_hashes(batch.column(1).to_pylist())
            place = candidate_windows(hashes, sizes, held.value)
            if not len(place):
                continue
            begins = np.cumsum(sizes) - sizes
            text = np.searchsorted(begins + sizes, place, "right")
            windows, starts = joined(hashes, WINDOW)[place], place - begins[text]
            checks = (joined(hashes, WINDOW, CHECK_STEP)[place] >> np.uint64(32)).astype("u4")
            keys = batch.column(0).to_numpy(zero_copy_only=False).astype("i8")[text]
            order, again = _later(windows, checks, keys, starts)
            late, first = order[again], order[~again]
            rows = [(None, n, None, None, k, s) for n, k, s in _by_home(keys[late], starts[late], bits)]
            rows += [(n, None, *(x[first[s]].astype(t).tobytes() for x, t in (
                (windows, "<u8"), (checks, "<u4"), (keys, "<i8"), (starts, "<u4"))))
                for n, s in _by_range(windows[first], bits)]
            yield _rows(schema, rows)

    def unpacked(group: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(group[c]), t) for c, t in (("keys", "<i8"), ("starts", "<u4"))]

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        keys, starts = unpacked(group)
        hashes, checks = (np.frombuffer(b"".join(group[c]), t) for c, t in (("hashes", "<u8"), ("checks", "<u4")))
        order, again = _later(hashes, checks, keys, starts)
        late = order[again]
        return pd.DataFrame(_by_home(keys[late], starts[late], bits), columns=["home", "keys", "starts"])

    def by_key(group: pd.DataFrame) -> pd.DataFrame:
        keys, starts = unpacked(group)
        order = np.argsort(keys, kind="stable")
        found, begins = np.unique(keys[order], return_index=True)
        return pd.DataFrame({"key": found, "starts": [
            s.tobytes() for s in np.split(starts[order], begins[1:])]})

    found = stored(docs.mapInArrow(gather, schema), "windows")
    across = found.where("part is not null").groupBy("part").applyInPandas(
        settle, "home int, keys binary, starts binary")
    within = found.where("part is null").select("home", "keys", "starts")
    return within.unionByName(across).groupBy("home").applyInPandas(by_key, "key long, starts binary")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept) per row: its text without the words of repeated windows.

    A window repeats if its words also start at a smaller key, or earlier in
    the same text.  Kept words are joined by one space.  A null text has no
    words.  Rows that share a key count as copies of one document, and a null
    key is smaller than any other.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63)).alias("key"),
                       F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MARK_BITS - 3, (size // RANGE_BYTES).bit_length())  # full at 500 TB
    late = repeated_windows(rows, bits, shared_names(rows, bits))

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        press = zstandard.ZstdCompressor(3)
        for texts in batches:
            yield pd.Series([press.compress((t or "").encode()) for t in texts], dtype=object)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        open_ = zstandard.ZstdDecompressor()
        for packed, starts in batches:
            out = []
            for data, found in zip(packed, starts):
                words = open_.decompress(data).split()
                edges = np.zeros(len(words) + 1, "i8")
                place = np.frombuffer(found or b"", "<u4")
                np.add.at(edges, place, 1)
                np.add.at(edges, place + WINDOW, -1)
                keep = np.cumsum(edges[:-1]) == 0
                kept = b" ".join(w for w, k in zip(words, keep.tolist()) if k)
                out.append((len(words), len(words) - int(keep.sum()), kept.decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    packed = docs.select(F.col(key).alias("name"), F.coalesce(
        F.col(key).cast("long"), F.lit(-2 ** 63)).alias("key"), pack(F.col(text)).alias("packed"))
    return packed.join(late, "key", "left").select(
        F.col("name").alias(key), cut("packed", "starts").alias("cut")).select(key, "cut.*")


def documents_without_repeats(spark, root: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    found = without_repeats(documents(spark, root, "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
