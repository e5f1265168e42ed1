"""Find rarely used hashtags that are probably misspellings of common ones.

Two spellings within a few edits become equal when few characters are deleted
from each.  So every spelling is listed under what remains of it after such
deletions, and only spellings that meet there are compared.

Deletions of a long spelling are many.  It is cut into three parts instead, one
of which any two edits leave whole, if shifted by up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.store import nfc
from tagpulse.sources.tables import unique_occurrences

FEWEST_CHARS = 4
#: Spellings from this length on may differ by two edits.
TWO_EDITS = 8
#: Spellings beyond this length meet by their parts.
LONG = 40
RATIO = 10


def _without(s: Column, at: Column) -> Column:
    return F.concat(F.substring(s, F.lit(1), at - 1), F.substring(s, at + 1, F.length(s)))


def _deletions(s: Column) -> Column:
    """The spelling, and what remains of it after one deletion, or two where it may differ by two."""
    size = F.length(s)
    once = F.transform(F.sequence(F.lit(1), size), lambda i: _without(s, i))
    twice = F.flatten(F.transform(F.sequence(F.lit(2), size), lambda i: F.transform(
        F.sequence(F.lit(1), i - 1), lambda j: _without(_without(s, i), j))))
    return F.array_distinct(F.concat(F.array(s), once, F.when(size >= TWO_EDITS, twice).otherwise(
        F.array().cast("array<string>"))))


def _parts(s: Column, size: Column, shifts: range) -> Column:
    """Thirds of a spelling of length ``size``, as they may lie in ``s``."""
    def part(i: int, shift: int) -> Column:
        start = F.floor(size * i / 3).cast("int")
        text = F.substring(s, start + 1 + shift, F.floor(size * (i + 1) / 3).cast("int") - start)
        return F.when(start + 1 + shift > 0, F.concat_ws(" ", size, F.lit(i), text))

    return F.array_compact(F.array(*(part(i, shift) for i in range(3) for shift in shifts)))


def misspelt_hashtags(occ: DataFrame) -> DataFrame:
    """Misspelt spellings with their correction, the uses of both, and their distance.

    Spellings are compared in Unicode form NFC and lower case.  A correction has
    the same digits and at least ten times the uses.
    """
    values = unique_occurrences(occ, "value").where("value is not null").groupBy("value").agg(
        F.count(F.lit(1)).alias("uses"))
    spellings = values.groupBy(F.lower(nfc(F.col("value"))).alias("s")).agg(F.sum("uses").alias("uses")).withColumns(
        {"digits": F.regexp_replace("s", "[^0-9]", ""), "size": F.length("s")})
    s, size = F.col("s"), F.col("size")
    none = F.array().cast("array<string>")
    own = F.when(size > LONG, _parts(s, size, range(1))).otherwise(_deletions(s))
    # A candidate may be up to two characters longer or shorter, so some are listed in both ways.
    others = F.flatten(F.array(*(F.when(size + n > LONG, _parts(s, size + n, range(-2, 3))).otherwise(none)
                                 for n in range(-2, 3))))
    listed = F.array_distinct(F.concat(F.when(size <= LONG + 2, _deletions(s)).otherwise(none), others))

    rare = spellings.where(size >= FEWEST_CHARS).select("s", "uses", "digits", F.explode(own).alias("key"))
    common = spellings.where((F.col("uses") >= RATIO) & (size >= FEWEST_CHARS - 1)).select(
        s.alias("correction"), F.col("uses").alias("correction_uses"), "digits", F.explode(listed).alias("key"))
    distance = F.levenshtein("s", "correction", 2)
    near = rare.join(common, ["digits", "key"]).where(F.col("correction_uses") >= RATIO * F.col("uses")).withColumn(
        "distance", distance).where((F.col("distance") == 1) | (
            (F.col("distance") == 2) & (F.least(F.length("s"), F.length("correction")) >= TWO_EDITS)))
    best = near.groupBy("s", "uses").agg(
        F.min(F.struct("distance", (-F.col("correction_uses")).alias("less"), "correction")).alias("best"))
    return best.select(F.col("s").alias("spelling"), "uses", "best.correction",
                       (-F.col("best.less")).alias("correction_uses"), "best.distance")

