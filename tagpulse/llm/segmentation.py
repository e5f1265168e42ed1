"""Sample distinct segmentations of texts into SentencePiece pieces, and decode them.

A text's lattice has an edge for every vocabulary piece that fits.  Pieces
never reach over the end of a word, so each distinct word's lattice is built
once for a block of texts.  Summing backwards gives each edge its probability
among those that leave the same place.

Samples are drawn without replacement by a best-first search over perturbed
log probabilities.  The highest value in a subtree is known before the subtree
is opened, so the search opens one path per sample: the best branch not taken
so far, completed by sampling.  The first value left behind is the threshold
that gives each sample's inclusion probability.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import documents

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
BLOCK_CHARS = 4_000_000
#: Samples leave a task in batches of about so many ids.
BATCH_IDS = 1_000_000
#: Leading spaces belong to the word after them; no piece but a single byte holds a line break.
WORDS = re.compile(r" *[^ \n]+| +|\n")
BASE = np.uint64(0x9E3779B97F4A7C15)
START_BITS = 16


class Prefixes(NamedTuple):
    """Hashes of all prefixes of one length in order, each with its piece's id or -1."""
    hashes: np.ndarray
    ids: np.ndarray
    starts: np.ndarray  # where the hashes of each value of their upper bits start
    steps: int  # how many hashes share these bits at most

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The place of the first hash that is not below each code; the last hash is the greatest number."""
        spot = self.starts[codes >> np.uint64(64 - START_BITS)]
        for _ in range(self.steps):
            spot += self.hashes[spot] < codes
        return spot


class Vocabulary(NamedTuple):
    """Prefixes of pieces by length; log weights and bytes by id, the bytes also in a row."""
    prefixes: dict[int, Prefixes]
    weights: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    letters: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray


class Lattice(NamedTuple):
    """Edges by the place they leave; ``words`` has the place at which each word starts."""
    words: dict[str, int]
    piece: np.ndarray  # -1 where a character is spelt in bytes
    source: np.ndarray
    target: np.ndarray  # -1 at the end of a word
    chance: np.ndarray  # log probability among the edges that leave the same place
    under: np.ndarray  # probability of the edges before this one that leave the same place
    last: np.ndarray  # the last edge that leaves each place
    chars: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model.

    A merge model has ranks instead of probabilities.  Pieces therefore weigh
    as frequencies do by rank: the inverse of the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, byte_ids, by_length = [b""] * size, np.zeros(256, "i4"), {}
    weights = np.zeros(size)
    weights[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = -np.log(
        np.arange(size) + 2.0)
    for i in range(size):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            texts[i], byte_ids[value] = bytes([value]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ")
            texts[i] = piece.encode()
            for n, code in enumerate(_hashes(piece), 1):
                code = code * int(BASE) % 2 ** 64  # so that the upper bits differ
                prefixes = by_length.setdefault(n, {})
                prefixes[code] = i if n == len(piece) else prefixes.get(code, -1)
    prefixes = {}
    for n, found in by_length.items():
        hashes = np.array([*sorted(found), 2 ** 64 - 1], "u8")
        upper = hashes[:-1] >> np.uint64(64 - START_BITS)
        starts = np.searchsorted(upper, np.arange(1 << START_BITS)).astype("i4")
        prefixes[n] = Prefixes(hashes, np.array([*(found[h] for h in sorted(found)), -1], "i4"), starts,
                               int(np.bincount(upper.astype("i8")).max()))
    sizes = np.array([len(t) for t in texts], "i4")
    return Vocabulary(prefixes, weights, texts, byte_ids, np.frombuffer(b"".join(texts), "u1"),
                      np.cumsum(sizes, dtype="i4") - sizes, sizes)


def _hashes(piece: str) -> Iterator[int]:
    """Hashes of all prefixes of a piece, shortest first."""
    code = 0
    for char in piece:
        yield (code := (code * int(BASE) + ord(char) + 1) % 2 ** 64)


def build_lattice(words: Iterable[str], vocabulary: Vocabulary) -> Lattice:
    """The joint lattice of distinct words.

    Places are numbered by the characters left to the end of their word, so
    those that an edge can reach come before the one it leaves.
    """
    order = list(words)
    sizes = np.array([len(w) for w in order])
    text = np.frombuffer("".join(order).encode("utf-32-le"), "u4")
    left = (np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))).astype("i4")
    home = np.argsort(left.astype("u2") if sizes.max() < 1 << 16 else left, kind="stable").astype("i4")
    at, place = home, np.empty(len(text), "i4")
    place[at] = own = np.arange(len(text), dtype="i4")
    left, chars, code = left[at], text[at], np.zeros(len(text), "u8")
    sources, targets, pieces = [], [], []
    plain = np.ones(len(text), bool)
    for n, known in sorted(vocabulary.prefixes.items()):
        keep = left[own] >= n
        at, own, code = at[keep], own[keep], code[keep]
        code = code * BASE + text[at + n - 1] + np.uint64(1)
        spread = code * BASE
        spot = known.find(spread)
        keep = np.flatnonzero(known.hashes[spot] == spread)
        at, own, code, found = at[keep], own[keep], code[keep], known.ids[spot[keep]]
        hit = np.flatnonzero(found >= 0)
        sources.append(own[hit])
        targets.append(np.where(left[own[hit]] == n, np.int32(-1), place[(at[hit] + n) % len(place)]))
        pieces.append(found[hit])
        if n == 1:
            plain[sources[0]] = False
    sources.append(rest := np.flatnonzero(plain).astype("i4"))
    targets.append(np.where(left[rest] == 1, np.int32(-1), place[(home[rest] + 1) % len(place)]))
    pieces.append(np.full(len(rest), -1, "i4"))
    source = np.concatenate(sources)
    by_source = np.argsort(source, kind="stable")
    source, target, piece = (x[by_source] for x in (source, np.concatenate(targets), np.concatenate(pieces)))
    spelt = np.select([chars[rest] < 0x80, chars[rest] < 0x800, chars[rest] < 0x10000], [1, 2, 3], 4)
    weight = vocabulary.weights[piece]
    weight[piece < 0] = spelt * vocabulary.weights.min()
    total = np.zeros(len(text) + 1)  # log weight of all ways to the word's end; 0 at the end itself
    begins = np.flatnonzero(np.diff(source, prepend=-1))  # each place has an edge
    levels = np.flatnonzero(np.diff(left, prepend=0))
    for a, b in zip(levels.tolist(), [*levels[1:].tolist(), len(left)]):
        first, end = begins[a], begins[b] if b < len(begins) else len(source)
        total[a:b] = np.logaddexp.reduceat(weight[first:end] + total[target[first:end]], begins[a:b] - first)
    weight += total[target]
    weight -= total[source]
    odds = np.exp(weight)
    under = np.cumsum(odds)
    under -= odds
    under -= under[begins][source]
    last = np.append(begins[1:], len(source)).astype("i4") - 1
    starts = place[np.cumsum(sizes) - sizes].tolist()
    return Lattice(dict(zip(order, starts)), piece, source, target, weight, under.astype("f4"), last, chars)


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    keys = (keys ^ keys >> np.uint64(32)) * BASE
    keys = (keys ^ keys >> np.uint64(29)) * BASE
    return keys ^ keys >> np.uint64(32)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Random numbers between 0 and 1, each fixed by its key."""
    return ((_mixed(keys) >> np.uint64(11)) + 0.5) * 2.0 ** -53


def _walk(lattice: Lattice, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random path from each place to the end of its word: edges in order, and their number by place."""
    owners, edges, owner = [], [], np.arange(len(places), dtype="i4")
    while len(owner):
        edge, drawn = lattice.last[places], _uniform(keys).astype("f4")
        high = np.flatnonzero(lattice.under[edge] > drawn)
        while len(high):
            edge[high] -= 1
            high = high[lattice.under[edge[high]] > drawn[high]]
        owners.append(owner)
        edges.append(edge)
        places = lattice.target[edge]
        on = np.flatnonzero(places >= 0)
        owner, places, keys = owner[on], places[on], keys[on] + BASE
    if not edges:
        return np.zeros(0, "i4"), np.zeros(0, "i8")
    owner = np.concatenate(owners)
    return np.concatenate(edges)[np.argsort(owner, kind="stable")], np.bincount(owner)


def _below(location: np.ndarray, bound: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Gumbel variables at ``location``, given that none is over ``bound``, from uniform ones."""
    return -np.logaddexp(-bound, np.log(-np.log(drawn)) - location)


def _rest(chances: np.ndarray) -> np.ndarray:
    """Log probability of the edges not taken; a lone edge leaves none."""
    with np.errstate(divide="ignore"):
        return np.log(np.maximum(-np.expm1(np.minimum(chances, 0)), 0))


class _Search:
    """The samples drawn from one text so far, and the best value that each leaves behind at every edge."""

    def __init__(self, starts: np.ndarray, best: float):
        self.starts, self.best = starts, best
        self.paths: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        self.values: list[np.ndarray] = []
        self.tops: list[float] = []
        self.taken: dict[tuple[int, int], list[int]] = {}
        self.head, self.ahead = np.zeros(0, "i4"), starts

    def add(self, path: np.ndarray, before: np.ndarray, values: np.ndarray) -> None:
        values[:len(self.head)] = -np.inf
        self.paths.append(path)
        self.before.append(before)
        self.values.append(values)
        self.tops.append(float(values.max()))
        self.best = max(self.tops)

    def branch(self, lattice: Lattice, choice: float, drawn: float) -> None:
        """Leave a known path at the best branch: sets the new path's head and the places ahead."""
        i = self.tops.index(self.best)
        path, before, values = self.paths[i], self.before[i], self.values[i]
        t = int(values.argmax())
        used = self.taken.setdefault((i, t), [int(path[t])])
        place = lattice.source[path[t]]
        first = lattice.last[place - 1] + 1 if place else 0
        others = [e for e in range(first, lattice.last[place] + 1) if e not in used]
        odds = np.cumsum(np.exp(lattice.chance[others]))
        at = min(int(np.searchsorted(odds, choice * odds[-1], "right")), len(others) - 1)
        edge = others.pop(at)
        used.append(edge)
        left = float(np.exp(lattice.chance[others]).sum())
        values[t] = _below(before[t] + np.log(left), self.best, drawn) if left > 0 else -np.inf
        self.tops[i] = float(values.max())
        self.head = np.append(path[:t], np.int32(edge))
        self.ahead = self.starts[np.count_nonzero(lattice.target[self.head] < 0):]
        if lattice.target[edge] >= 0:
            self.ahead = np.append(lattice.target[edge], self.ahead[1:])

    def samples(self, lattice: Lattice) -> Iterator[tuple[np.ndarray, float, float]]:
        for path, before in zip(self.paths, self.before):
            chance = float(before[-1] + lattice.chance[path[-1]])
            over = chance - self.best
            yield path, chance, over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 50)))))


def sample_paths(lattice: Lattice, texts: list[np.ndarray], k: int, seeds: np.ndarray
                 ) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct paths with their log probabilities and log inclusion probabilities.

    Texts are given by the places at which their words start; each has at
    least one.  A text's samples depend on its seed alone.
    """
    seeds = _mixed(seeds)
    searches = [_Search(t, b) for t, b in zip(texts, (-np.log(-np.log(_uniform(seeds)))).tolist())]
    live = np.arange(len(texts))
    for turn in range(k):
        keys = _mixed(seeds[live] + np.uint64(turn + 1))
        if turn:
            draws = zip(live, _uniform(keys + np.uint64(1)).tolist(), _uniform(keys + np.uint64(2)).tolist())
            for i, choice, drawn in draws:
                searches[i].branch(lattice, choice, drawn)
        some = [searches[i] for i in live]
        words = np.array([len(s.ahead) for s in some])
        number = np.arange(words.sum()) - np.repeat(np.cumsum(words) - words, words)
        tails, sizes = _walk(lattice, np.concatenate([s.ahead for s in some]),
                             _mixed(np.repeat(keys, words) + number.astype("u8") * BASE))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(words)].tolist()
        paths = [np.append(s.head, tails[a:b]) for s, a, b in zip(some, [0, *ends], ends)]
        sizes = np.array([len(p) for p in paths])
        begins, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(paths)), sizes)
        chances = lattice.chance[np.concatenate(paths)]
        before = np.cumsum(chances) - chances
        before -= before[begins][text]
        drawn = _uniform(~keys[text] + (np.arange(len(text)) - begins[text]).astype("u8") * BASE)
        values = _below(before + _rest(chances), np.array([s.best for s in some])[text], drawn)
        for search, path, a, b in zip(some, paths, begins.tolist(), np.cumsum(sizes).tolist()):
            search.add(path, before[a:b], values[a:b])
        live = live[[s.best > -np.inf for s in some]]
        if not len(live):
            break
    return [list(s.samples(lattice)) for s in searches]


def _ids(lattice: Lattice, path: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids along a path; a character without a piece becomes its bytes' ids."""
    ids = lattice.piece[path]
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids
    spelt = [vocabulary.byte_ids[list(chr(lattice.chars[lattice.source[path[i]]]).encode())] for i in odd]
    counts = np.ones(len(ids), "i8")
    counts[odd] = [len(s) for s in spelt]
    out = np.repeat(ids, counts)
    out[out < 0] = np.concatenate(spelt)
    return out


def spell(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text that piece ids stand for, without the space that was put before it."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def spells(ids: np.ndarray, vocabulary: Vocabulary, text: bytes) -> bool:
    """Whether piece ids stand for exactly these bytes after the first space."""
    sizes = vocabulary.sizes[ids]
    ends = np.cumsum(sizes, dtype="i4")
    if not len(ids) or ends[-1] != len(text) + 1:
        return not len(ids) and not text
    at = np.repeat(vocabulary.begins[ids] - ends + sizes, sizes)
    at += np.arange(len(at), dtype="i4")
    return vocabulary.letters[at[1:]].tobytes() == text


def segment(texts: list[str], seeds: list[int], k: int, vocabulary: Vocabulary
            ) -> Iterator[list[tuple[np.ndarray, float, float, bool]]]:
    """For each text its samples; the text is read with a space before it, as the model does."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and size < BLOCK_CHARS:
            size += len(texts[stop])
            stop += 1
        split = [WORDS.findall(" " + t) if t else [] for t in texts[start:stop]]
        found = iter(())
        if filled := [i for i, words in enumerate(split) if words]:
            numbers = defaultdict(count().__next__)
            words = [np.fromiter(map(numbers.__getitem__, split[i]), "i4", len(split[i])) for i in filled]
            lattice = build_lattice(numbers, vocabulary)
            places = np.fromiter(lattice.words.values(), "i4", len(numbers))
            found = iter(sample_paths(lattice, [places[w] for w in words], k, np.array(
                [seeds[start + i] % 2 ** 64 for i in filled], "u8")))
        for text, held in zip(texts[start:stop], split):
            samples = [(_ids(lattice, path, vocabulary), *chances) for path, *chances in next(found)
                       ] if held else [(np.zeros(0, "i4"), 0.0, 0.0)]
            whole = text.encode()
            yield [(ids, *chances, spells(ids, vocabulary, whole)) for ids, *chances in samples]
        start = stop


def _table(rows: pa.Array, found: list[list[tuple]]) -> pa.RecordBatch:
    """One row per sample; ``rows`` has the keys of the texts."""
    at = np.repeat(np.arange(len(found)), [len(f) for f in found])
    sample = np.concatenate([np.arange(len(f)) for f in found])
    ids, chance, inclusion, decodes = zip(*chain(*found))
    ends = np.cumsum([0, *map(len, ids)])
    return pa.RecordBatch.from_arrays([
        rows.take(pa.array(at)), pa.array(sample, pa.int32()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
        pa.array(chance), pa.array(inclusion), pa.array(decodes)],
        names=["key", "sample", "ids", "log_probability", "log_inclusion", "decodes"])


def encode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text",
           k: int = SAMPLES) -> DataFrame:
    """Up to ``k`` distinct segmentations per row, numbered from 0 in the order drawn.

    Returns (key, sample, ids, log_probability, log_inclusion, decodes); the
    last tells whether the ids spell the text again.  The same key and text
    always give the same samples.  A text with fewer segmentations gets them
    all; a null or empty one has a single empty one.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, seeds, texts = batch.columns
            held, size, done = [], 0, 0
            for found in segment([t or "" for t in texts.to_pylist()], seeds.to_pylist(), k,
                                 vocabulary.value):
                held.append(found)
                size += sum(len(ids) for ids, *_ in found)
                if size >= BATCH_IDS or done + len(held) == len(keys):
                    yield _table(keys.slice(done, len(held)), held)
                    held, size, done = [], 0, done + len(held)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), F.col(text).alias("text")
                       ).mapInArrow(run, f"key {kind}, sample int, ids array<int>, log_probability double,"
                                         "log_inclusion double, decodes boolean"
                                    ).withColumnRenamed("key", key)


def decode(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text that a list of piece ids spells."""
    pieces = spark.sparkContext.broadcast(load_vocabulary(model_path).texts)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([spell(x, pieces.value) for x in batch], dtype=object)

    return run(ids)


def segmented(spark, docs: DataFrame, root: str, model_path: str | None = None) -> DataFrame:
    """One row per document and sample.

    The model file defaults to one in the folder that TOKENIZER_DIR names.
    """
    return encode(docs, model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def segment_documents(spark, root: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return segmented(spark, documents(spark, root, "doc_id", "text"), root)
