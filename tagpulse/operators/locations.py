"""Trend locations: how many places per country are offered for trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import text
from tagpulse.sources.tables import unique_posts


def trend_locations_by_country(locations: DataFrame) -> DataFrame:
    """Locations per country string, skipping null and whitespace-only names.

    Names compare exactly: ' France' and 'France' are separate rows, and a
    name of no-break spaces only is kept (no-break spaces are not JVM
    whitespace).
    """
    usable = locations.where(text.has_visible_char(F.col("country")))
    return usable.groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def countries_without_trend_location(posts: DataFrame, locations: DataFrame) -> DataFrame:
    """Country keys of posts that no trend location has, with their post counts.

    The key is the name trimmed of whitespace and no-break spaces and
    lower-cased.  The locations side is a small dimension, so the anti-join
    is planned as a broadcast when its size estimate allows.
    """
    placed = posts.where(F.col("place.country").isNotNull())
    post_keys = unique_posts(placed, "place").select(
        "post_id", text.country_key(F.col("place.country")).alias("country_key")).where(
        F.col("country_key").isNotNull() & (F.col("country_key") != ""))
    loc_keys = locations.select(text.country_key(F.col("country")).alias("country_key")).where(
        F.col("country_key").isNotNull() & (F.col("country_key") != "")).distinct()
    missing = post_keys.join(loc_keys, "country_key", "left_anti")
    return missing.groupBy("country_key").agg(F.count(F.lit(1)).alias("posts"))


# DuckDB statements stating what the location jobs return.
_NOT_WS = ("[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]")
_EDGE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{202F}"
         "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]")

TREND_LOCATIONS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS count FROM trend_locations
WHERE country IS NOT NULL AND regexp_matches(country, '{_NOT_WS}')
GROUP BY country
"""

COUNTRIES_WITHOUT_TREND_LOCATION_SQL = f"""
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
pk AS (SELECT post_id, lower(regexp_replace(place.country, '^{_EDGE}+|{_EDGE}+$', '', 'g')) AS country_key FROM p),
lk AS (SELECT DISTINCT lower(regexp_replace(country, '^{_EDGE}+|{_EDGE}+$', '', 'g')) AS country_key
       FROM trend_locations)
SELECT country_key, count(*) AS posts FROM pk
WHERE country_key IS NOT NULL AND country_key <> ''
  AND country_key NOT IN (SELECT country_key FROM lk WHERE country_key IS NOT NULL)
GROUP BY country_key
"""
