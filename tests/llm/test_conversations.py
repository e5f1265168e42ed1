"""Repaired conversations against a search of all edits, message by message.

The conversations are made up for the tests."""

import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from tagpulse.llm.conversations import audit, diagnosed, repair, repaired

INITIALS = re.compile(r"(s?(ua)+)?")


def cheapest(symbols):
    """Least cost and then least letters over every way to edit the messages."""
    rows = [symbols[i:i + 2] for i in range(0, len(symbols), 2)]

    @lru_cache(None)
    def best(i, said, inserted):
        # only the last role matters for what may follow, and whether anything was said
        options = []
        if i == len(rows) and said in ("", "a"):
            options.append((0, "", ""))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[said]
        add = lambda cost, letter, edit, rest: options.append((cost + rest[0], letter + rest[1], edit + rest[2]))
        if inserted < 2:
            for role in set(follows) & set("ua"):
                add(3, "I", role, best(i, role, inserted + 1))
        if i < len(rows):
            role, fault = rows[i]
            add(4, "D", "D", best(i + 1, said, 0))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                if role in follows:
                    add(extra, "K", "K", best(i + 1, role, 0))
                for other in set(follows) & set("ua"):
                    add(3 + extra, "R", other.upper(), best(i + 1, other, 0))
        return min(options, default=(10 ** 9, "", ""))

    return best(0, "", 0)


def test_edits_match_a_full_search():
    rng = random.Random(3)
    for _ in range(3000):
        symbols = "".join(rng.choice("suax") + rng.choice("...tbd") for _ in range(rng.randrange(9)))
        if rng.random() < 0.5:
            symbols = "".join(s * rng.randrange(1, 9) for s in re.findall("..", symbols[:8]))
        cost, letters, edits = cheapest(symbols)
        assert repair(symbols) == (cost, edits), symbols


def test_long_runs():
    cost, edits = repair("u." * 1_000_001)
    assert cost == 3 * 500_001 and len(edits) == 1_000_002


def plain(rows):
    """Faults and repaired messages of one conversation, in order."""
    seen, symbols, roles = set(), "", ""
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
        roles += role[0] if role[:1] in tuple("sua") else "x"
        symbols += roles[-1] + fault
    cost, letters, edits = cheapest(symbols)
    out, left = [], iter(rows)
    for e in edits:
        role, text = ({"u": "user", "a": "assistant"}[e], "") if e in "ua" else next(left)[1:]
        if e != "D":
            out.append(({"U": "user", "A": "assistant"}.get(e, role), text))
    turns = {t for t, *_ in rows if t is not None}
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "letters": letters} | {
        name: symbols[1::2].count(name[0]) for name in ("blank", "duplicate", "truncated")}, out


def test_matches_plain_repair(spark):
    rng = random.Random(9)
    texts = ["Yes.", "No!", "So what?", "and then", "", " \n\t", " ", "Fine. ", "é"]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
             rng.choice([*texts, None])) for conv in range(60) for _ in range(rng.randrange(12))]
    rows += [(99, i, "user" if i % 2 else "assistant", rng.choice(texts)) for i in range(6000)]
    rows += [(None, 1, "user", "Hi.")]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    turns = turns.repartition(5).withColumns({"place": F.lit("x"), "block": F.lit(None).cast("int")})
    report = diagnosed(turns)
    got = {r.conv_id: r.asDict() for r in report.withColumn("letters", audit(F.col("edits"))).collect()}
    messages = {}
    for r in sorted(repaired(turns, report).collect(), key=lambda r: r.place):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    convs = {}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(convs)
    for conv, own in convs.items():
        if conv == 99:
            assert got[99]["gaps"] == 0 and len(messages.get(99, [])) % 2 == 0
            continue
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        want, out = plain(own)
        assert {k: got[conv][k] for k in want} == want
        assert messages.get(conv, []) == out


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    report = diagnosed(turns)
    assert report.count() == 0 and repaired(turns, report).count() == 0
