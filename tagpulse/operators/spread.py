"""How hashtags spread: from country to country, and from the accounts that pick them up first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import text
from tagpulse.functions.ranking import top_k_per_group
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources.tables import unique_posts

PIONEERS = 10
LEAST_ACCOUNTS = 20


def hashtag_spread(posts: DataFrame) -> DataFrame:
    """Per hashtag and country: first use, posts, its place in the order of countries,
    and the seconds since the hashtag's very first use.

    A hashtag is ranked over its countries, of which there are few however
    often it was used.
    """
    placed = accepted_posts(posts).where(text.has_visible_char(F.col("place.country")))
    one = unique_posts(placed, "created_at", "hashtag_entities", "place")
    uses = one.select("created_at", F.col("place.country").alias("country"), F.explode(
        F.array_distinct("hashtag_entities.text")).alias("value")).where("value is not null")
    found = uses.groupBy("value", "country").agg(
        F.min("created_at").alias("first_used"), F.count(F.lit(1)).alias("posts"))
    order = Window.partitionBy("value").orderBy("first_used", "country")
    since = F.unix_micros("first_used") - F.first(F.unix_micros("first_used")).over(order)
    return found.select("value", F.row_number().over(order).alias("rank"), "country", "first_used",
                        (since / 1e6).alias("delay"), "posts")


def hashtag_pioneers(posts: DataFrame, pioneers: int = PIONEERS, least: int = LEAST_ACCOUNTS) -> DataFrame:
    """Accounts among the first ``pioneers`` of hashtags that at least ``least`` accounts
    adopted, with the number of these hashtags and of the accounts that came after.

    Only the first accounts of a hashtag are ranked; all others are just counted.
    """
    one = unique_posts(accepted_posts(posts), "created_at", "hashtag_entities", "user_id")
    adopted = one.select("user_id", F.struct("created_at", "post_id").alias("at"), F.explode(
        F.array_distinct("hashtag_entities.text")).alias("value")).where("value is not null").groupBy(
        "value", "user_id").agg(F.min("at").alias("at"))
    accounts = adopted.groupBy("value").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= least)
    first = top_k_per_group(adopted, ["value"], [F.col("at").asc()], pioneers)
    return first.join(accounts, "value").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hashtags"), F.sum(F.col("accounts") - F.col("rank")).alias("followers"))


_USES = """
WITH p AS (SELECT * FROM posts WHERE text IS NOT NULL AND len(hashtag_entities) > 0
           QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
u AS (SELECT DISTINCT post_id, user_id, created_at, place.country AS country,
             unnest(hashtag_entities).text AS value FROM p)
"""

HASHTAG_SPREAD_SQL = _USES + """
, c AS (SELECT value, country, min(created_at) AS first_used, count(*) AS posts FROM u
        WHERE value IS NOT NULL
          AND regexp_matches(country, '[^\\x09-\\x0D\\x1C-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]')
        GROUP BY value, country)
SELECT value, CAST(row_number() OVER w AS INTEGER) AS rank, country, first_used,
       (epoch_us(first_used) - min(epoch_us(first_used)) OVER (PARTITION BY value)) / 1e6 AS delay, posts
FROM c WINDOW w AS (PARTITION BY value ORDER BY first_used, country)
"""

HASHTAG_PIONEERS_SQL = _USES + """
, a AS (SELECT value, user_id, min((created_at, post_id)) AS used FROM u WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY used) AS rank,
             count(*) OVER (PARTITION BY value) AS accounts FROM a)
SELECT user_id, count(*) AS hashtags, CAST(sum(accounts - rank) AS BIGINT) AS followers
FROM r WHERE rank <= 10 AND accounts >= 20 GROUP BY user_id
"""
