"""Flatten posts into the stored shapes: per-post records and per-hashtag rows.

All functions take posts as they land (possibly with redelivered copies) and
return one row per post or per (post_id, pos).  Nothing is trimmed or
truncated: tags, language names and countries keep their full length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import hashtags, languages
from tagpulse.sources.tables import unique_posts


def post_records(posts: DataFrame, names: DataFrame) -> DataFrame:
    """One stored record per post: time, joined tags, language name, country."""
    base = posts.select(
        "post_id",
        F.col("created_at").alias("create_date"),
        hashtags.joined_tags(F.col("hashtag_entities")).alias("hash_tags"),
        "lang",
        F.col("place.country").alias("country"),
    )
    named = languages.with_language_name(base, names, "lang", "language")
    return named.select("post_id", "create_date", "hash_tags", "language", "country")


def occurrences(posts: DataFrame, names: DataFrame) -> DataFrame:
    """One row per hashtag entity: post_id, pos from 0, value, date, language.

    Case, repeats and Unicode form are kept; a null entity text gives a null
    value.  The language lookup runs before the explode, on one row per post.
    """
    base = posts.select("post_id", "created_at", "lang", "hashtag_entities")
    named = languages.with_language_name(base, names, "lang", "language")
    exploded = named.select("post_id", "created_at", "language",
                            F.posexplode("hashtag_entities").alias("pos", "entity"))
    return exploded.select("post_id", F.col("pos").cast("int").alias("pos"),
                           F.col("entity.text").alias("value"),
                           F.col("created_at").alias("date"), "language")


def messages(posts: DataFrame) -> DataFrame:
    """One row per hashtag entity with the post's full text as ``message``."""
    exploded = posts.select("post_id", "text",
                            F.posexplode("hashtag_entities").alias("pos", "entity"))
    return exploded.select("post_id", F.col("pos").cast("int").alias("pos"),
                           F.col("entity.text").alias("hashtag"),
                           F.col("text").alias("message"))


def explode_hashtags(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Occurrences of every post (no text filter), one post per post_id."""
    tagged = posts.where(hashtags.has_tags(F.col("hashtag_entities")))
    return occurrences(unique_posts(tagged, "created_at", "lang", "hashtag_entities"), names)


def explode_hashtag_messages(posts: DataFrame) -> DataFrame:
    """Search-page rows (post_id, pos, hashtag, message) for every post."""
    tagged = posts.where(hashtags.has_tags(F.col("hashtag_entities")))
    return messages(unique_posts(tagged, "text", "hashtag_entities"))


def hashtag_texts(posts: DataFrame) -> DataFrame:
    """Each post's entity texts as a list and as one ', '-joined string."""
    one = unique_posts(posts, "hashtag_entities")
    entities = F.col("hashtag_entities")
    return one.select("post_id", hashtags.tag_texts(entities).alias("tags"),
                      hashtags.joined_tags(entities).alias("joined"))


def all_post_records(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Per-post records of every post, one per post_id, with no filter."""
    return post_records(
        unique_posts(posts, "created_at", "hashtag_entities", "lang", "place"), names)


def language_display_names(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct language code on posts (null included), its name and row count."""
    counts = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))
    named = languages.with_language_name(counts, names, "lang", "name")
    return named.select("lang", "name", "posts")


# DuckDB statements stating what the flattening jobs return.
_NAMED_POSTS = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
named AS (
  SELECT p.*, coalesce(n.name, lower(p.lang)) AS language
  FROM p LEFT JOIN language_names n ON n.code = lower(p.lang))
"""

POST_RECORDS_SQL = _NAMED_POSTS + """
SELECT post_id, created_at AS create_date,
       CASE WHEN hashtag_entities IS NOT NULL
            THEN coalesce(array_to_string(list_transform(hashtag_entities, lambda e: e.text), ', '), '')
       END AS hash_tags,
       language, place.country AS country
FROM named
"""

EXPLODE_HASHTAGS_SQL = _NAMED_POSTS + """
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, hashtag_entities[i].text AS value,
       created_at AS date, language
FROM named, range(1, len(hashtag_entities) + 1) r(i)
WHERE hashtag_entities IS NOT NULL
"""

EXPLODE_HASHTAG_MESSAGES_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, hashtag_entities[i].text AS hashtag, text AS message
FROM p, range(1, len(hashtag_entities) + 1) r(i)
WHERE hashtag_entities IS NOT NULL
"""

HASHTAG_TEXTS_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
SELECT post_id, list_transform(hashtag_entities, lambda e: e.text) AS tags,
       CASE WHEN hashtag_entities IS NOT NULL
            THEN coalesce(array_to_string(list_transform(hashtag_entities, lambda e: e.text), ', '), '')
       END AS joined
FROM p
"""

LANGUAGE_DISPLAY_NAMES_SQL = """
SELECT p.lang, coalesce(n.name, lower(p.lang)) AS name, count(*) AS posts
FROM posts p LEFT JOIN language_names n ON n.code = lower(p.lang)
GROUP BY p.lang, n.name
"""
