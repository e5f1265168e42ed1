"""Post and occurrence filters.

Each filter is a plain predicate over columns, so Catalyst can combine
adjacent filters, push them into the Parquet scan where possible, and run the
same code on a stream.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import periods
from tagpulse.functions import hashtags, text
from tagpulse.sources.tables import newer_than


def filter_utf8(posts: DataFrame, mode: str = "valid") -> DataFrame:
    """Encoding gate over post text.

    ``valid`` keeps text that is present and well-formed UTF-8.  ``multibyte``
    also needs a character above U+007F, approximating a statistical charset
    guess that tends to reject plain ASCII.  Null text is always dropped.
    """
    ok = text.is_wellformed_text(F.col("text"))
    if mode == "multibyte":
        ok = ok & text.has_non_ascii(F.col("text"))
    elif mode != "valid":
        raise ValueError(f"unknown encoding gate mode {mode!r}")
    return posts.where(ok)


def filter_charset_guess(posts: DataFrame) -> DataFrame:
    """Keep posts whose text bytes a charset guess would call UTF-8.

    A statistical detector scores UTF-8 highly once the bytes hold valid
    multi-byte sequences, and scores pure ASCII low, so prose in plain ASCII
    is usually attributed to a single-byte Latin charset.  We keep text that
    is well-formed and either holds a non-ASCII character or, being ASCII,
    has no Latin letter for a single-byte guess to latch on to.  Empty and
    null text are dropped.
    """
    t = F.col("text")
    latin_letters = t.rlike("[A-Za-z]")
    return posts.where(text.is_wellformed_text(t) & (F.length(t) > 0)
                       & (text.has_non_ascii(t) | ~latin_letters))


def filter_has_hashtags(posts: DataFrame) -> DataFrame:
    """Posts with at least one hashtag entity (a null entity text still counts)."""
    return posts.where(hashtags.has_tags(F.col("hashtag_entities")))


def filter_has_geo(posts: DataFrame) -> DataFrame:
    """Posts with coordinates; a place alone does not count."""
    return posts.where(F.col("geo").isNotNull())


def filter_has_language(posts: DataFrame) -> DataFrame:
    """Posts whose language code is present; the empty code passes."""
    return posts.where(F.col("lang").isNotNull())


def filter_language(posts: DataFrame, code: str = "en") -> DataFrame:
    """Posts whose language code equals ``code`` exactly (case and region matter)."""
    return posts.where(F.col("lang") == F.lit(code))


def filter_period(occurrences: DataFrame, period: str | timedelta, as_of: datetime) -> DataFrame:
    """Rows strictly newer than ``as_of - period``; no upper bound.  On a
    day-partitioned store the day folders before the cutoff are pruned."""
    return occurrences.where(newer_than(occurrences, periods.cutoff(as_of, period)))


def accepted_posts(posts: DataFrame) -> DataFrame:
    """The ingest gate: text present and at least one hashtag entity."""
    return filter_has_hashtags(filter_utf8(posts, "valid"))


# DuckDB statements stating what the filter jobs return over the sample tables.
FILTER_UTF8_VALID_SQL = "SELECT post_id, text FROM posts WHERE text IS NOT NULL"

FILTER_UTF8_MULTIBYTE_SQL = """
SELECT post_id, text FROM posts
WHERE text IS NOT NULL AND regexp_matches(text, '[^\\x00-\\x7F]')
"""

FILTER_HAS_HASHTAGS_SQL = """
SELECT post_id, CAST(len(hashtag_entities) AS INTEGER) AS n_tags FROM posts
WHERE hashtag_entities IS NOT NULL AND len(hashtag_entities) > 0
"""

FILTER_HAS_GEO_SQL = """
SELECT post_id, geo.latitude AS latitude, geo.longitude AS longitude FROM posts
WHERE geo IS NOT NULL
"""

FILTER_HAS_LANGUAGE_SQL = "SELECT post_id, lang FROM posts WHERE lang IS NOT NULL"

FILTER_ENGLISH_SQL = "SELECT post_id, lang FROM posts WHERE lang = 'en'"

FILTER_PERIOD_DAY_SQL = """
SELECT id, post_id, pos, value, date, language FROM hash_tag
WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 DAY
"""
