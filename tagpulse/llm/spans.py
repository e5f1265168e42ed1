"""Lists of text spans as digests and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans of some kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def digest(spans: Column) -> Column:
    return F.sha2(written(spans), 256)


def count(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")
