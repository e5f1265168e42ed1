"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system message, then user and assistant
messages in turn, ending with the assistant.  Each message is kept, given
another role or deleted, and empty messages may be inserted.  The cheapest
such edits come from a dynamic program over four states: nothing said yet, and
after a system, user or assistant message.

One message changes the costs of the states by a min-plus matrix that depends
only on its role and fault.  Equal consecutive messages form a run.  A run is
taken in powers of two, whose matrices are cached, from the end to the start.
The choices are then unrolled from the start, also by powers of two.

Faults are found on small rows without the texts.  A conversation meets in one
task only as two letters a message, about as long as the audit itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Which state a message of a role leads to; the states are numbered from 0.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The messages that complete a conversation from each state.
ENDING = ("", "ua", "a", "")
SPACES = " \t\n\x0b\x0c\r"
BLOCK_BITS = 12
ORDER = ["turn", "role", "start", "digest"]
REPORT = ("struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,edits:string>")
MESSAGES = "conv_id {}, place long, role string, text string"


def _steps(symbol: str, state: int) -> list[tuple[str, str, int, int]]:
    """Ways to treat the next message: letter in the audit, edit, cost, next state.

    Inserting leaves the message to be treated still.  Edits are written as K
    and D, as U and A for a new role, and as u and a for an inserted message.
    """
    role, fault = symbol
    extra = TRUNCATED if fault == "t" else 0
    steps = [("D", "D", DELETE, state)]
    steps += [("I", r, INSERT, NEXT[state, r]) for r in "ua" if (state, r) in NEXT]
    if fault not in "bd":
        if (state, role) in NEXT:
            steps.append(("K", "K", extra, NEXT[state, role]))
        steps += [("R", r.upper(), RELABEL + extra, NEXT[state, r]) for r in "ua" if (state, r) in NEXT]
    return steps


@lru_cache(maxsize=None)
def transition(symbol: str, power: int) -> tuple:
    """Least costs from each state to each other over ``2 ** power`` equal messages."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4)) for row in half)
    out = []
    for start in range(4):
        costs, state = [float("inf")] * 4, start
        for inserted in range(3):  # more insertions only lead back to a state seen before
            for letter, _, cost, after in _steps(symbol, state):
                if letter != "I":
                    costs[after] = min(costs[after], INSERT * inserted + cost)
            state = next(s[3] for s in _steps(symbol, state) if s[0] == "I")
        out.append(tuple(costs))
    return tuple(out)


def _before(costs: tuple, after: tuple) -> tuple:
    """Least costs to the end from each state, given those after some messages."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in costs)


@lru_cache(maxsize=1 << 16)
def choices(symbol: str, power: int, state: int, after: tuple) -> tuple[str, int]:
    """The first of the cheapest edits of ``2 ** power`` equal messages, and the state they lead to."""
    if power:
        middle = _before(transition(symbol, power - 1), after)
        first, state = choices(symbol, power - 1, state, _level(middle))
        second, state = choices(symbol, power - 1, state, after)
        return first + second, state
    edits, costs = "", _before(transition(symbol, 0), after)
    while True:
        for letter, edit, cost, to in sorted(_steps(symbol, state)):
            if cost + (costs if letter == "I" else after)[to] == costs[state]:
                edits, state = edits + edit, to
                break
        if letter != "I":
            return edits, state


def _level(costs: tuple) -> tuple:
    return tuple(c - min(costs) for c in costs)


def repair(symbols: str) -> tuple[int, str]:
    """Cost and edits of a conversation given as role and fault of each message."""
    parts = []
    for run in re.finditer(r"(..)\1*", symbols):
        count = len(run[0]) // 2
        parts += [(run[1], power) for power in range(count.bit_length()) if count >> power & 1]
    costs, afters = tuple(INSERT * len(e) for e in ENDING), []
    for part in reversed(parts):
        afters.append(costs)
        costs = _before(transition(*part), costs)
    edits, state = [], 0
    for part, after in zip(parts, reversed(afters)):
        text, state = choices(*part, state, _level(after))
        edits.append(text)
    return costs[0], "".join(edits) + ENDING[state]


def _report(blocks: pa.Array) -> pa.Array:
    """Faults and repair of conversations given as blocks of symbols."""
    rows = []
    for symbols in map("".join, blocks.to_pylist()):
        cost, edits = repair(symbols)
        roles, faults = symbols[::2], symbols[1::2]
        legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
        rows.append({"blank": faults.count("b"), "duplicate": faults.count("d"),
                     "truncated": faults.count("t"), "illegal": max(0, len(roles) - 1) - legal,
                     "cost": cost, "edits": edits})
    count = pa.int64()
    return pa.array(rows, pa.struct([("blank", count), ("duplicate", count), ("truncated", count),
                                     ("illegal", count), ("cost", count), ("edits", pa.string())]))


def _ordered(turns: DataFrame) -> DataFrame:
    """Messages with what their order in the conversation depends on."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 32).alias("start"), F.unhex(F.sha2(text, 256)).alias("digest"))


def diagnosed(turns: DataFrame) -> DataFrame:
    """One row per conversation of rows (conv_id, turn, role, text) with its faults and repair.

    ``gaps`` counts the missing numbers between the least and greatest turn.  Each
    message counts with its first fault: ``blank``, ``duplicate`` (role and text
    seen earlier) or ``truncated`` (no mark at its end).  ``illegal`` counts
    neighbours whose roles may not follow each other.  ``cost`` and ``edits``
    state the repair, see ``audit`` for its letters.

    Messages go by turn, nulls first; those of one turn by role and text.  A null
    role or text reads as a space, and a null conv_id is a conversation too.
    """
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    small = _ordered(turns).select(
        "conv_id", *ORDER, F.when(end == "", "b").when(~end.isin(*".!?"), "t").otherwise(".").alias("fault"),
        F.monotonically_increasing_id().alias("copy"))
    keys = ["conv_id", *ORDER, "copy"]  # copies of a message may go to several tasks
    rows = stored(small.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", "turn", "role", "digest", "fault", F.monotonically_increasing_id().alias("place")), "turns")

    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    symbol = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("x"), fault)
    blocks = rows.join(first, "place", "left").groupBy(
        "conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol")))).alias("rows"))
    whole = blocks.select("conv_id", "block", F.array_join("rows.symbol", "").alias("symbols")).groupBy(
        "conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "symbols"))).alias("blocks"))
    found = whole.select("conv_id", F.arrow_udf(_report, REPORT)("blocks.symbols").alias("report"))
    gaps = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return found.join(gaps, F.col("conv_id").eqNullSafe(F.col("conv"))).select("conv_id", "gaps", "report.*")


def audit(edits: Column) -> Column:
    """Edits by their initials: keep, rerole, delete or insert."""
    return F.translate(edits, "UAua", "RRII")


def repaired(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The messages (conv_id, place, role, text) after the edits of ``diagnosed``.

    Conversations lie in order, each within one partition, and stream through
    their task one batch at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.col("edits").alias("text"), F.lit(None).cast("string").alias("start"),
                          F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("kind"))
    keys = ["conv_id", "kind", *ORDER]
    both = edits.union(_ordered(turns).withColumn("turn", F.col("turn").cast("long")).select(
        *edits.columns[:-1], F.lit(1).alias("kind")))
    rows = both.repartition("conv_id").sortWithinPartitions(*keys).select("conv_id", "kind", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, todo, place, out, types = None, iter(""), 0, [], None

        def put(role, text):
            nonlocal place
            out.append((conv, place, role, text))
            place += 1

        def batch() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * 4
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["conv_id", "place", "role", "text"])
            out.clear()
            return made

        names = {"u": "user", "a": "assistant"}
        for rows in batches:
            types = [rows.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            for key, turn, role, text in zip(*(c.to_pylist() for c in rows.columns)):
                if not turn:
                    for letter in todo:  # messages inserted at the end
                        put(names[letter], "")
                    conv, todo, place = key, iter(text), 0
                    continue
                for letter in todo:
                    if letter in names:
                        put(names[letter], "")
                        continue
                    if letter != "D":
                        put(names.get(letter.lower(), role), text)
                    break
            yield batch()
        if types:
            for letter in todo:
                put(names[letter], "")
            yield batch()

    return rows.mapInArrow(edit, MESSAGES.format(kind))


def digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, for messages as ``repaired`` leaves them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for rows in batches:
            done, kind = [], rows.schema.field("conv_id").type
            for key, place, role, text in zip(*(c.to_pylist() for c in rows.columns)):
                if place == 0:
                    done += [] if state is None else [(conv, state.hexdigest())]
                    conv, state = key, sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _pairs(done, kind)
        if state is not None:
            yield _pairs([(conv, state.hexdigest())], kind)

    kind = messages.schema["conv_id"].dataType.simpleString()
    return messages.mapInArrow(run, f"conv_id {kind}, sha256 string")


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array(
        [r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
