"""Scan texts for credentials with a trigram index.

Each rule's regular expression implies which trigrams a matching text must
hold: one of several alternatives, each a set of trigrams.  Every block of
texts gets an inverted index of the trigrams that any rule asks for.  A rule's
candidates come from intersecting postings and joining the alternatives, and
the expression itself is run only on them.  A rule that implies no trigram is
run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _parser as regex_parser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.spans import SPAN, count, digest, of_kinds, written
from tagpulse.llm.tables import documents

BASE = ["assign", "access", "hex"]
#: Expressions by kind, and the least length of the last group or the whole match.
RULES = {
    "assign": (r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]+", 32),
    "private_key": (r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----", 0),
    "code_host": (r"gh[opsu]_[A-Za-z0-9]{36,}", 0),
    "chat": (r"xox[abps]-[A-Za-z0-9-]{10,}", 0),
    # A run of its letters is tried once, from its start.
    "web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0),
}
#: Sets of characters up to this size are tried one by one.
CHOICES = 4
BLOCK_CHARS = 4_000_000

Alternative = tuple[frozenset[str], str]


def _settle(found: set[Alternative]) -> set[Alternative]:
    """Turn each literal tail into trigrams: the next character is unknown."""
    return {(need | {tail[i:i + 3] for i in range(len(tail) - 2)}, "") for need, tail in found}


def _follow(items, found: set[Alternative]) -> set[Alternative]:
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            found = {(need, tail + chr(arg).lower()) for need, tail in found}
        elif name == "IN" and len(arg) <= CHOICES and all(str(o) == "LITERAL" for o, _ in arg):
            found = {(need, tail + chr(c).lower()) for need, tail in found for _, c in arg}
        elif name == "SUBPATTERN":
            found = _follow(arg[-1], found)
        elif name == "BRANCH":
            found = set().union(*(_follow(branch, found) for branch in arg[1]))
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            found = found | _follow(arg[2], found)
        elif name == "MAX_REPEAT" and arg[0] > 0:
            found = _settle(_follow(arg[2], found))
        elif name != "AT":
            found = _settle(found)
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds; empty if none is implied."""
    sets = {need for need, _ in _settle(_follow(regex_parser.parse(pattern), {(frozenset(), "")}))}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def _code(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def postings(texts: list[str], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram flagged in ``wanted``, the sorted numbers of the texts that hold it."""
    raw = [t.encode() for t in texts]
    chars = np.frombuffer(b"\0\0".join(raw).lower(), "u1").astype("u4")
    codes = chars[:-2] << 16 | chars[1:-1] << 8 | chars[2:]
    hits = np.flatnonzero(wanted[codes])
    ends = np.cumsum([len(r) + 2 for r in raw])
    pairs = np.unique(codes[hits].astype("u8") << 32
                      | np.searchsorted(ends, hits, "right").astype("u8"))
    trigrams, begins = np.unique(pairs >> 32, return_index=True)
    return dict(zip(trigrams.tolist(), np.split(pairs & 0xFFFFFFFF, begins[1:])))


def candidates(index: dict[int, np.ndarray], query: list[frozenset[str]]) -> np.ndarray:
    """Numbers of the texts that hold all trigrams of one of the query's sets."""
    none = np.array([], "u8")
    met = [reduce(np.intersect1d, (index.get(_code(t.encode()), none) for t in need))
           for need in query]
    return reduce(np.union1d, met, none).astype("i8")


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def secrets_in(text: Column, rules: dict[str, tuple[str, int]] = RULES) -> Column:
    """Spans (kind, start, end) of each text's secrets, by start and then in the rules' order.

    Positions count code points and ends are exclusive.  Matches of a kind
    don't overlap; one that is too short is dropped without another try.  A
    null or empty text has none.
    """
    queries = {kind: trigram_query(pattern) for kind, (pattern, _) in rules.items()}
    codes = [_code(t.encode()) for q in queries.values() for need in q for t in need]

    @F.pandas_udf(f"array<{SPAN}>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wanted = np.zeros(1 << 24, bool)
        wanted[codes] = True
        compiled = {kind: (re.compile(p), least) for kind, (p, least) in rules.items()}
        for batch in batches:
            out: list[list[dict]] = []
            for block in _blocks(batch.fillna("").tolist()):
                index = postings(block, wanted)
                found: list[list[dict]] = [[] for _ in block]
                for kind, (pattern, least) in compiled.items():
                    query = queries[kind]
                    for i in candidates(index, query) if query else range(len(block)):
                        found[i] += ({"kind": kind, "start": m.start(), "end": m.end()}
                                     for m in pattern.finditer(block[i])
                                     if len(m[pattern.groups]) >= least)
                out += (sorted(f, key=lambda s: s["start"]) for f in found)
            yield pd.Series(out, dtype=object)

    return scan(text)


def secrets_in_documents(spark, root: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = documents(spark, root, "doc_id", "text").select(
        "doc_id", secrets_in(F.col("text")).alias("spans"))
    return found.select(
        "doc_id", *(count(F.col("spans"), k).alias(f"n_{k}") for k in BASE),
        digest(of_kinds(F.col("spans"), BASE)).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
