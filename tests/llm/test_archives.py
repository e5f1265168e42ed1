"""Legacy archives, made up here byte by byte, against the WARC records they become."""

import base64
import hashlib

from pyspark.sql import functions as F

from tagpulse.llm.archives import convert_archives, parse_arc

VERSION_1 = b"1 0 org\nURL IP-address Archive-date Content-type Archive-length\n\n"
VERSION_2 = (b"2 0 org\nURL IP-address Archive-date Content-type Result-code Checksum Location "
             b"Offset Filename Archive-length\n\n")


def archive(version, *records):
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(version) + version
    more = b"200 - - 0 x.arc " if version is VERSION_2 else b""
    for url, body in records:
        out += url + b" 192.0.2.7 20010203040506 text/html " + more + b"%d\n" % len(body) + body + b"\n"
    return out


def test_both_versions_round_trip(spark):
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    tricky = b"WARC/1.1\r\n\r\nhttp://x 1 2 3 4\n\xff\xfe\x00\r\n\r\n"
    rows = [(2, archive(VERSION_1, (b"u:1", http + b"same"), (b"u:2", http + tricky))),
            (1, archive(VERSION_2, (b"u:3", http + b"same"), (b"u:4", http), (b"u:5", b"no header"))),
            (3, archive(VERSION_1, (b"u:6", http), (b"u:7", http + b"z" * 200_000))),
            (4, None), (5, b""), (6, b"no archive\n"), (7, archive(VERSION_1))]
    got = {r.uri: r for r in convert_archives(
        spark.createDataFrame(rows, "archive long, content binary")).collect()}
    payloads = {"u:1": b"same", "u:2": tricky, "u:3": b"same", "u:4": b"", "u:5": b"no header",
                "u:6": b"", "u:7": b"z" * 200_000}
    refers = {"u:1": 1, "u:6": 1}
    assert got.keys() == payloads.keys()
    for uri, payload in payloads.items():
        r = got[uri]
        kind = "revisit" if uri in refers else "resource" if uri == "u:5" else "response"
        assert (r.record_type, r.refers_to, r.payload_bytes) == (kind, refers.get(uri), len(payload))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (None if uri in refers else payload)
        assert r.date == "2001-02-03T04:05:06Z"


def test_short_and_damaged_archives():
    whole = archive(VERSION_1, (b"u:1", b"abc"), (b"u:2", b"defgh"))
    assert [b for _, _, b in parse_arc(whole)] == [b"abc", b"defgh"]
    assert [b for _, _, b in parse_arc(whole[:-4])] == [b"abc", b"de"]
    spaced = list(parse_arc(whole.replace(b"u:2", b"u 2")))
    assert [(h["url"], b) for _, h, b in spaced] == [("u:1", b"abc"), ("u 2", b"defgh")]
    assert [b for _, _, b in parse_arc(whole.replace(b"192.0.2.7", b"", 1))] == [b"abc", b"defgh"]
    assert list(parse_arc(archive(b"1 0 org\n", (b"u:1", b"abc")))) == []


def test_large_and_frequent_payloads(spark):
    """Pages of several MB share a file with none or few others, and equal pages are stored once."""
    http = b"HTTP/1.0 200 OK\r\n\r\n"
    rows = [(i, archive(VERSION_1, (b"big:%d" % i, http + b"%d" % i * 4_000_000))) for i in range(1, 9)]
    rows += [(i, archive(VERSION_2, (b"same:%d" % i, http + b"same"))) for i in range(10, 900)]
    got = convert_archives(spark.createDataFrame(rows, "archive long, content binary").repartition(4))
    found = got.groupBy("record_type").agg(F.count(F.lit(1)), F.sum("payload_bytes")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {"response": (9, 32_000_004), "revisit": (889, 889 * 4)}


def test_no_archives(spark):
    assert convert_archives(spark.createDataFrame([], "archive long, content binary")).count() == 0
