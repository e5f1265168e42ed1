"""Checks over the occurrence store: replays and spelling variants of tags."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import unique_occurrences


def store_duplicate_occurrences(hash_tag: DataFrame) -> DataFrame:
    """(post_id, pos) written more than once, their ids, and whether copies agree.

    A replay group holds a handful of rows, so listing its ids is bounded.
    Copies agree when the least and greatest (value, date, language) are
    equal with nulls equal to nulls.
    """
    row = F.struct("value", "date", "language")
    return hash_tag.groupBy("post_id", "pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.min(row).eqNullSafe(F.max(row)).alias("consistent")).where(F.col("copies") > 1)


def _variants(pairs: DataFrame, key: str) -> DataFrame:
    """Group (key, value, n) by key; keep keys with at least two distinct values."""
    grouped = pairs.groupBy(key).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("n").alias("occurrences"))
    return grouped.where(F.size("variants") >= 2)


def case_variant_hashtags(hash_tag: DataFrame) -> DataFrame:
    """Hashtags stored under several spellings that differ only by letter case.

    Counting per exact spelling first leaves one row per (folded, spelling),
    so the final grouping sees a few rows per folded string, however hot.
    """
    rows = unique_occurrences(hash_tag, "value").where(F.col("value").isNotNull())
    pairs = rows.groupBy(F.lower("value").alias("folded"), "value").agg(
        F.count(F.lit(1)).alias("n"))
    return _variants(pairs, "folded").select("folded", "variants", "occurrences")


def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(col):
    """Unicode normalization form NFC, Arrow-batched (Spark has no built-in)."""
    return F.pandas_udf(_nfc_batch, "string")(col)


def unicode_variant_hashtags(hash_tag: DataFrame) -> DataFrame:
    """Hashtags stored in several canonically equal Unicode forms.

    Normalization runs once per distinct spelling, after counting, not once
    per occurrence.
    """
    rows = unique_occurrences(hash_tag, "value").where(F.col("value").isNotNull())
    spellings = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    pairs = spellings.withColumn("nfc", nfc(F.col("value")))
    return _variants(pairs, "nfc").select("nfc", "variants", "occurrences")


# DuckDB statements stating what the store checks return.
_UNIQUE_OCC = """
WITH occ AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1)
"""

STORE_DUPLICATE_OCCURRENCES_SQL = """
SELECT post_id, pos, count(*) AS copies, list_sort(list(id)) AS ids,
       count(DISTINCT (value, date, language)) = 1 AS consistent
FROM hash_tag GROUP BY post_id, pos HAVING count(*) > 1
"""

CASE_VARIANT_HASHTAGS_SQL = _UNIQUE_OCC + """
SELECT lower(value) AS folded, list_sort(list(DISTINCT value)) AS variants, count(*) AS occurrences
FROM occ WHERE value IS NOT NULL GROUP BY 1 HAVING count(DISTINCT value) >= 2
"""

UNICODE_VARIANT_HASHTAGS_SQL = _UNIQUE_OCC + """
SELECT nfc_normalize(value) AS nfc, list_sort(list(DISTINCT value)) AS variants, count(*) AS occurrences
FROM occ WHERE value IS NOT NULL GROUP BY 1 HAVING count(DISTINCT value) >= 2
"""

SCAN_HASHTAGS_SQL = """
SELECT id, post_id, pos, value, date, language FROM hash_tag
QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1
"""
