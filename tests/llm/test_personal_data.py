"""Personal data against plain regular expressions. All names, numbers and addresses are made up."""

import random
import re
from time import perf_counter

from pyspark.sql import functions as F

from tagpulse.llm.personal_data import ALWAYS, masked, with_personal_data

PARTS = ["ann@x.org", "a.b+c@mail.example.com", "@", "x@y", ".", "_", "a@b.co_x@d.com", "192.168.0.1",
         "1.2.3.4.5", "300.1.1.1", "0255.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "5",
         "5500005555555559", " ", "-", "+49 (30) 1234567", "+1", "+1 555 ", "(", ")", "é", "漢", "😀",
         "\n", "+12345678901234567890", "word", "00"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(map(int, digits[::-1]))]
    return sum(doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits or "0"),
            "phone": 9 <= len(digits) <= 15}[kind]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"spans": F.lit(1), "kind": F.lit("x"), "at": F.lit(None).cast("int")})
    return {r.doc_id: r.spans for r in with_personal_data(docs).collect()}


def test_spans_match_plain_expressions(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", "9" * 2000, "a" * 2000, "1 " * 2000, "a." * 2000 + "@", "x@" + "y." * 2000]
    for i, spans in found(spark, texts).items():
        expected = [(kind, m.start(), m.end()) for kind in ALWAYS
                    for m in re.finditer(PATTERNS[kind], texts[i] or "") if holds(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in spans if s.kind in ALWAYS] == expected


def test_long_runs_take_linear_time(spark):
    texts = ["9" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1 " + " " * 200_000]
    assert set(map(len, found(spark, texts).values())) == {0}
    assert found(spark, ["x@" + "y." * 100_000 + "z"])[0][0].end == 200_003
    assert len(found(spark, ["1." * 100_000])[0]) == 25_000  # an address every eight characters


def test_many_matches_take_linear_time(spark):
    took = []
    for count in (5_000, 20_000, 80_000):
        docs = spark.createDataFrame([(1, "a@b.org, " * count, 0)], "doc_id long, text string, n_chars long")
        start = perf_counter()
        assert with_personal_data(docs).select(F.size("spans")).first()[0] == count
        assert masked(spark, docs, "").select("text").first()[0] == "<email>, " * count
        took.append(perf_counter() - start)
    assert took[2] < 8 * took[1] + 1


def test_checksums_and_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB82 WEST 1234 5698 7654 33",
             "DE89370400440532013000", "my ssn is 123-45-6789", "part no 123-45-6789",
             "ssn 000-45-6789", "card 4111111111111111", "4111111111111111",
             "BE68 5390 0754 7034 2024", "BE68 5390 0754 70342"]
    got = {i: [(s.kind, s.score) for s in spans] for i, spans in found(spark, texts).items()}
    assert [k for k, _ in got[0]] == ["iban"]
    assert got[1] == [] and got[4] == [] and got[5] == []
    assert [k for k, _ in got[2]] == ["iban"]
    assert [k for k, _ in got[3]] == ["national_id"]
    assert got[6][0][1] > got[7][0][1]
    assert "iban" in dict(got[8]) and "iban" not in dict(got[9])


def test_masking(spark):
    rows = [(1, "to ann@x.org or +49 (30) 1234567!", 5), (2, None, None), (3, "", 0), (3, "clean", 9),
            (4, "😀 4111 1111 1111 1111, 192.168.0.1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumn(
        "spans", F.lit("x"))
    out = masked(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r.n_chars) for r in out.collect()) == [
        (1, "to <email> or <phone>!", 22), (2, "", None), (3, "", 0), (3, "clean", 5),
        (4, "😀 <card>, <ip>", 14)]
    assert masked(spark, docs.limit(0), "").count() == 0
