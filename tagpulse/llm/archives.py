"""Convert legacy ARC web archives to WARC files, and read WARC files back.

An ARC archive opens with a version block.  Its last line names the fields of
the header line that precedes each record; version 1 has five, version 2 ten.
The last field declares the record's length in bytes, which alone says where
the next record starts.

Each record becomes a WARC record with an identifier made from its archive's
number and its offset, an ISO date, a type and a payload digest.  Of records
with equal payloads the first is stored whole and the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored
from tagpulse.session import work_dir

CRLF = "\r\n"
END_OF_RECORD = CRLF * 2
#: Files hold payloads of about so many bytes, and at most so many records.
FILE_BYTES, FILE_RECORDS = 64_000_000, 4_000
#: Records leave a task in batches of about so many bytes.
BATCH_BYTES = 16_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("archive long, offset long, uri string, ip string, date string, http binary, "
          "payload binary, payload_bytes long, payload_digest string")
ENTRY = ("archive long, offset long, record_type string, uri string, date string, "
         "payload_bytes long, payload_digest string, refers_to long, payload binary")


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; the payload's length is in the column payload_bytes."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    length, held, size = names.index("payload_bytes"), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], names=names)

    for row in rows:
        held.append(row)
        size += row[length]
        if len(held) == 500 or size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, body) of each record of an archive.

    A body that its archive cuts short is returned as far as it goes.  Content
    without a version block has no records; parsing ends at a header line that
    doesn't have the declared fields.  Only the first field, the URL, may hold spaces.
    """
    line, _, rest = content.partition(b"\n")
    last = line.split(b" ")[-1]
    if not line.startswith(b"filedesc://") or not last.isdigit():
        return
    at = len(line) + 1 + int(last)
    names = rest[:int(last)].rstrip(b"\n").decode("latin-1").split("\n")[-1].lower().split(" ")
    if "url" not in names:
        return
    while at < len(content):
        end = content.find(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        if end < 0 or len(values) != len(names) or not values[-1].isdigit():
            return
        start, stop = end + 1, end + 1 + int(values[-1])
        yield at, dict(zip(names, values)), content[start:stop]
        at = stop + 1


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(archive: int, content: bytes) -> Iterator[tuple]:
        for offset, head, body in parse_arc(content):
            http, gap, payload = body.partition(END_OF_RECORD.encode())
            if not (gap and body.startswith(b"HTTP/")):
                http, payload = b"", body
            yield (archive, offset, head["url"], head["ip-address"], head["archive-date"], http, payload,
                   len(payload), payload_digest(payload))

    for batch in batches:
        yield from _batches((row for archive, content in zip(*batch.columns)
                             for row in rows(archive.as_py(), content.as_py() or b"")), RECORD)


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of archives given as rows (archive number, content)."""
    return archives.select("archive", "content").mapInArrow(_records, RECORD)


def _identifier(archive: Column, offset: Column) -> Column:
    """A record's identifier; a dash stands for a missing archive number."""
    number = F.coalesce(archive.cast("string"), F.lit("-"))
    return F.concat(F.lit("<urn:arc:"), number, F.lit(":"), offset, F.lit(">"))


def _warc_text(revisit: Column) -> Column:
    """A whole WARC record but for the blank lines that end it."""
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    whole = F.col("http") != F.lit(b"")
    block = F.when(revisit, F.concat("http", F.lit(END_OF_RECORD.encode()))).when(
        whole, F.concat("http", F.lit(END_OF_RECORD.encode()), "payload")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").when(whole, "response").otherwise("resource"),
        "WARC-Record-ID": _identifier(F.col("archive"), F.col("offset")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(revisit, PROFILE),
        "WARC-Refers-To": F.when(revisit, _identifier(F.col("first.archive"),
                                                      F.col("first.offset"))),
        "Payload-Length": F.col("payload_bytes"),
        "Content-Type": F.when(whole, "application/http; msgtype=response").otherwise(
            "application/octet-stream"),
        "Content-Length": F.octet_length(block),
    }
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"),
                       *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()))
    return F.concat((F.concat(head, F.lit(END_OF_RECORD))).cast("binary"), block).cast("string")


def write_warc(records: DataFrame, path: str, least: int = 0) -> None:
    """Write the records as compressed WARC files in a new folder.

    Payloads of ``least`` bytes or more are stored once, with the record whose
    archive number and offset are smallest.  Records that repeat under the same
    number and offset are stored each time.
    """
    spot = F.struct("archive", "offset")
    # Stored, so that both sides of the join are shuffled and a frequent payload's records can be split.
    firsts = stored(records.groupBy("payload_digest").agg(
        F.min(spot).alias("first"), F.first("payload_bytes").alias("bytes")), "payloads")
    size = firsts.agg(F.avg("bytes")).first()[0] or 1
    revisit = (F.col("payload_bytes") >= least) & ~spot.eqNullSafe(F.col("first"))
    (records.join(firsts.select("payload_digest", "first"), "payload_digest").select(_warc_text(revisit))
     .write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("maxRecordsPerFile", int(min(FILE_RECORDS, max(1, FILE_BYTES // size)))).text(path))


def parse_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an uncompressed WARC file, read one at a time."""
    while file.readline():
        head, gap = {}, CRLF.encode()
        while (line := file.readline()) not in (gap, b""):
            name, _, value = line.removesuffix(gap).decode("utf-8", "replace").partition(": ")
            head[name] = value
        yield head, file.read(int(head["Content-Length"]))
        file.read(len(END_OF_RECORD))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = lambda urn: [None if x == "-" else int(x) for x in urn.strip("<>").split(":")[2:]]

    def rows(packed: bytes) -> Iterator[tuple]:
        for head, block in parse_warc(gzip.open(BytesIO(packed))):
            refers = head.get("WARC-Refers-To")
            payload = (None if refers else block if head["WARC-Type"] == "resource"
                       else block.split(END_OF_RECORD.encode(), 1)[1])
            yield (*place(head["WARC-Record-ID"]), head["WARC-Type"], head["WARC-Target-URI"],
                   head["WARC-Date"], int(head["Payload-Length"]), head["WARC-Payload-Digest"][5:],
                   place(refers)[0] if refers else None, payload)

    for batch in batches:
        for packed in batch.column(0):
            yield from _batches(rows(packed.as_py()), ENTRY)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of compressed WARC files; revisits have no payload.

    ``refers_to`` is the number of the archive that holds the revisited record.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_entries, ENTRY)


def convert_archives(archives: DataFrame, least: int = 0) -> DataFrame:
    """Write ARC archives (archive, content) as WARC files and return what those hold.

    An archive without content, or without a readable version block, has no
    records.  Repeated archives are converted each time.
    """
    path = work_dir(archives.sparkSession, "warc")
    write_warc(arc_records(archives), path, least)
    return read_warc(archives.sparkSession, path)
