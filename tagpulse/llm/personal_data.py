"""Find personal data in texts and mask it.

Regular expressions propose spans, validators confirm them by digit counts and
checksums, and words shortly before a span adjust its score.  Kinds whose form
alone says little are reported only with a sufficient score.

All work is done by Spark's own functions.  The patterns use possessive
repetition and begin either where the previous match ended or where no
character of the same run precedes.  What surrounds a match is taken from the
piece of text before it, never by its place in the text.  So the time grows in
proportion to the text, also where it is full of matches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.spans import count, digest, of_kinds, written
from tagpulse.llm.tables import documents

CONTEXT_CHARS = 48
CONTEXT_GAIN = 0.4
LEAST_SCORE = 0.5
SPAN = "struct<kind:string,start:int,end:int,score:double>"
#: Long lists are summed up in blocks of so many.
BLOCK = 256
#: Length of international bank account numbers by country.
IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29
ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20
LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25
QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
""".split()


class Kind(NamedTuple):
    name: str
    hint: str  # a cheap pattern that any text with a match also matches
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _parts_fit(value: Column) -> Column:
    """Whether no number of the address is over 255, leading zeros aside."""
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
    return F.rlike(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _mod_97(value: Column) -> Column:
    """Whether an account number's check digits hold: letters count from 10, the first four go last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        return F.when(letter, rest * 100 + F.ascii(char) - 55).otherwise(
            rest * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add) == 1


def _iban_pattern() -> str:
    """Account numbers of each country's own length, with or without spaces."""
    countries: dict[int, list[str]] = {}
    for entry in IBAN_LENGTHS:
        countries.setdefault(int(entry[2:]), []).append(entry[:2])
    return r"\b(?:%s)\b" % "|".join(rf"(?:{'|'.join(names)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}"
                                    for size, names in sorted(countries.items()))


KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write to"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _parts_fit, 0.6,
         r"\bip\b|address|host|server"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++", _is_card, 0.8,
         "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}",
         _iban_pattern(), _mod_97, 0.9,
         "iban|account|bank"),
    Kind("national_id", "[0-9]-[0-9]", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
         lambda v: ~F.rlike(v, F.lit("^(?:000|666|9)|-00-|-0000$")), 0.2,
         r"\bssn\b|social security|tax id"),
]
#: Reported whatever their score.
ALWAYS = ["email", "ip", "card", "phone"]
#: Of overlapping matches, the kind that comes first here is masked.
MASKED_FIRST = ["email", "iban", "phone", "card", "ip", "national_id"]


def _running(sizes: Column) -> Column:
    """Sums of a list up to each element."""
    def sums(values: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(values, start, lambda s, v: F.struct(
            (s["at"] + v).alias("at"), F.array_append(s["out"], s["at"] + v).alias("out")), lambda s: s["out"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")),
                         lambda i: F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK)))
    ends = sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, v: s + v)), F.lit(0))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), ends.alias("end")), lambda b: sums(
        b["block"], b["end"] - F.aggregate(b["block"], F.lit(0), lambda s, v: s + v))))


def _matches(text: Column, kind: Kind) -> Column:
    """Matches of a kind's pattern; most texts are settled by its hint."""
    return F.when(F.rlike(text, F.lit(kind.hint)), F.regexp_extract_all(text, F.lit(kind.pattern), 0)
                  ).otherwise(F.array().cast("array<string>"))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    return F.round(F.lit(kind.score) + F.when(
        F.rlike(near, F.lit(kind.context)), CONTEXT_GAIN * (1 - kind.score)).otherwise(0.0), 2)


def _reported(kind: Kind, match: Column, score: Column) -> Column:
    valid = match.isNotNull() & F.coalesce(kind.valid(match), F.lit(False))
    return valid if kind.name in ALWAYS else valid & (score >= LEAST_SCORE)


def _located(text: Column, kind: Kind, matches: Column) -> Column:
    """The valid ones of a kind's ``matches`` as spans, placed by the pieces of text between them."""
    pieces = F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches))
    pairs = F.arrays_zip(pieces.alias("piece"), matches.alias("match"))
    ends = _running(F.transform(pairs, lambda p: F.length(p["piece"]) + F.length(p["match"])))
    rows = F.transform(F.arrays_zip(pieces.alias("piece"), matches.alias("match"), ends.alias("end")),
                       lambda p: F.struct(p["match"].alias("match"), p["end"].alias("end"),
                                          _score(kind, p["piece"]).alias("score")))
    spans = F.transform(F.filter(rows, lambda r: _reported(kind, r["match"], r["score"])), lambda r: F.struct(
        F.lit(kind.name).alias("kind"), (r["end"] - F.length(r["match"])).alias("start"), r["end"].alias("end"),
        r["score"].alias("score")))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with a column of spans (kind, start, end, score), by kind and then start.

    Positions count code points and ends are exclusive.  A null text has no
    spans.  Spans of different kinds may overlap.
    """
    names = {k.name: f"__matches_{k.name}" for k in KINDS}
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({names[k.name]: _matches(value, k) for k in KINDS})
    return found.withColumn("__spans", F.concat(
        *(_located(value, k, F.col(names[k.name])) for k in KINDS))).select(
        *(docs[c] for c in docs.columns if c != spans), F.col("__spans").alias(spans))


def personal_data_in_documents(spark, root: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    found = with_personal_data(documents(spark, root, "doc_id", "text"))
    return found.select(
        "doc_id", *(count(F.col("spans"), k).alias(f"n_{k}") for k in ALWAYS),
        digest(of_kinds(F.col("spans"), ALWAYS)).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def _without(text: Column, kind: Kind, matches: Column) -> Column:
    """A text with its kind's name in place of each valid match."""
    def put(pair: Column) -> Column:  # the last piece has no match after it
        good = _reported(kind, pair["match"], _score(kind, pair["piece"]))
        return F.concat(pair["piece"], F.when(good, F.lit(f"<{kind.name}>")).otherwise(
            F.coalesce(pair["match"], F.lit(""))))

    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("piece"), matches.alias("match"))
    return F.array_join(F.transform(pairs, put), "")


def masked(spark, docs: DataFrame, root: str) -> DataFrame:
    """Replace each piece of personal data in the text by its kind in angle brackets.

    Kinds are masked one after the other.  A null text stays null; ``n_chars``
    follows the new text.  Other columns and repeated rows stay as they are.
    """
    kinds = {k.name: k for k in KINDS}
    found, text = docs.withColumn("__text", F.col("text")), F.col("__text")
    for name in MASKED_FIRST:
        found = found.withColumn("__matches", _matches(text, kinds[name])).withColumn("__text", F.when(
            F.size("__matches") > 0, _without(text, kinds[name], F.col("__matches"))).otherwise(text))
    change = {"text": text, "n_chars": F.coalesce(F.length(text).cast("long"), F.col("n_chars"))
              if "n_chars" in docs.columns else None}
    return found.select(*(change.get(c, F.col(c)).alias(c) for c in docs.columns))
