"""Reports over landed posts: volumes, accounts, places, delays and defects.

Every report counts a redelivered post once.  Where a report needs only a
count of distinct posts per group, it aggregates on (group, post_id) first,
which a hot group (one account writes about a tenth of all posts) absorbs
with map-side partial aggregation instead of a per-group collection.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import hashtags, languages, text
from tagpulse.functions.ranking import global_positions, top_k, top_k_per_group
from tagpulse.operators.filters import accepted_posts
from tagpulse.sources.tables import unique_posts

LATE_AFTER = timedelta(hours=1)


def lag_seconds() -> Column:
    """received_at minus created_at in seconds, as a double (may be negative)."""
    return ((F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)).cast("double")


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def usable_country(col: Column) -> Column:
    return text.has_visible_char(col)


def valid_geo(geo: Column) -> Column:
    lat, lon = geo["latitude"], geo["longitude"]
    return (geo.isNotNull() & lat.isNotNull() & lon.isNotNull()
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def bad_geo(geo: Column) -> Column:
    return geo.isNotNull() & ~valid_geo(geo)


def top_posters(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most posts, with how many of them carry tags."""
    one = unique_posts(posts, "user_id", "hashtag_entities")
    counts = one.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        _flag(hashtags.has_tags(F.col("hashtag_entities"))).alias("tagged"))
    best = top_k(counts, [F.col("posts").desc(), F.col("user_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "user_id", "posts", "tagged")


def tag_uses(posts: DataFrame) -> DataFrame:
    """(post_id, user_id, value) per non-null entity text of accepted posts."""
    one = unique_posts(accepted_posts(posts), "hashtag_entities", "user_id")
    return one.select("post_id", "user_id",
                      F.explode("hashtag_entities.text").alias("value")).where(
        F.col("value").isNotNull())


def distinct_posters_per_hashtag(posts: DataFrame) -> DataFrame:
    """Per hashtag: distinct accounts, distinct posts and occurrences.

    Three nested group-bys (value, user, post) -> (value, user) -> value keep
    each step a partial aggregate, so the hottest hashtag is never held in
    one task.
    """
    per_post = tag_uses(posts).groupBy("value", "user_id", "post_id").agg(
        F.count(F.lit(1)).alias("occ"))
    per_user = per_post.groupBy("value", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("occ").alias("occ"))
    return per_user.groupBy("value").agg(
        F.count(F.lit(1)).alias("posters"), F.sum("posts").alias("posts"),
        F.sum("occ").alias("occurrences"))


def top_hashtags_by_country(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags among accepted posts of each country."""
    placed = unique_posts(accepted_posts(posts).where(usable_country(F.col("place.country"))),
                          "hashtag_entities", "place")
    uses = placed.select(F.col("place.country").alias("country"),
                         F.explode("hashtag_entities.text").alias("value")).where(
        F.col("value").isNotNull())
    counts = uses.groupBy("country", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["country"],
                             [F.col("count").desc(), F.col("value").asc()], k)
    return ranked.select("country", F.col("rank").cast("int"), "value", "count")


def geo_grid_counts(posts: DataFrame) -> DataFrame:
    """Posts per one-degree cell of valid coordinates ((0, 0) included)."""
    one = unique_posts(posts.where(valid_geo(F.col("geo"))), "geo")
    return one.groupBy(
        F.floor("geo.latitude").cast("int").alias("lat_cell"),
        F.floor("geo.longitude").cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("posts"))


def invalid_geo(posts: DataFrame) -> DataFrame:
    """Posts with coordinates present but unusable."""
    one = unique_posts(posts.where(bad_geo(F.col("geo"))), "geo")
    return one.select("post_id", F.col("geo.latitude").alias("latitude"),
                      F.col("geo.longitude").alias("longitude"))


def language_post_counts(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Posts (not occurrences) per language display name, and how many carry tags."""
    one = unique_posts(posts, "lang", "hashtag_entities")
    named = languages.with_language_name(one, names, "lang", "language")
    return named.groupBy("language").agg(
        F.count(F.lit(1)).alias("posts"),
        _flag(hashtags.has_tags(F.col("hashtag_entities"))).alias("tagged"))


def country_post_counts(posts: DataFrame) -> DataFrame:
    """Posts per usable country string (exact), and how many have coordinates."""
    one = unique_posts(posts.where(usable_country(F.col("place.country"))), "place", "geo")
    return one.groupBy(F.col("place.country").alias("country")).agg(
        F.count(F.lit(1)).alias("posts"), _flag(F.col("geo").isNotNull()).alias("geo_posts"))


def post_volume_by_hour(posts: DataFrame) -> DataFrame:
    """Posts per UTC hour of creation, with tagged, geo-tagged and late counts."""
    one = unique_posts(posts, "created_at", "received_at", "hashtag_entities", "geo")
    late = F.col("received_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR")
    return one.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        _flag(hashtags.has_tags(F.col("hashtag_entities"))).alias("tagged"),
        _flag(F.col("geo").isNotNull()).alias("with_geo"),
        _flag(late).alias("late"))


def late_posts(posts: DataFrame, threshold: timedelta = LATE_AFTER) -> DataFrame:
    """Posts that landed more than ``threshold`` after creation."""
    lag = lag_seconds()
    one = unique_posts(posts.where(lag > F.lit(threshold.total_seconds())),
                       "created_at", "received_at")
    return one.select(
        "post_id", "created_at", "received_at", lag.alias("lag_seconds"))


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """post_ids delivered more than once, with copy count and delivery span."""
    return posts.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received")).where(F.col("copies") > 1)


# Exact quantiles as integer fractions: p50 = ceil(n/2)-th, p99 = ceil(99n/100)-th.
LAG_QUANTILES = {"p50": (50, 100), "p99": (99, 100)}


def ingest_lag_by_day(posts: DataFrame) -> DataFrame:
    """Landing delay per UTC day of arrival: count, min, max, mean, p50, p99.

    pq is the ceil(q n)-th smallest lag of the day.  The lags are sorted
    across the cluster and numbered (``global_positions``), so a busy day is
    split over many tasks rather than collected into one.
    """
    rows = unique_posts(posts, "created_at", "received_at").select(
        "post_id", F.to_date("received_at").alias("day"), lag_seconds().alias("lag"))
    stats = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"), F.avg("lag").alias("mean_lag"))
    placed = global_positions(rows, [F.col("day").asc(), F.col("lag").asc(),
                                     F.col("post_id").asc()])
    starts = placed.groupBy("day").agg(F.min("position").alias("start"),
                                       F.count(F.lit(1)).alias("n"))
    targets = starts.select("day", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"),
                 (F.col("start") + F.floor((F.col("n") * num + (den - 1)) / den) - 1)
                 .cast("long").alias("target"))
        for name, (num, den) in LAG_QUANTILES.items()])).alias("t")).select(
        "day", F.col("t.q").alias("q"), F.col("t.target").alias("target"))
    picked = placed.select("position", "lag").join(
        targets, F.col("position") == F.col("target")).select("day", "q", "lag")
    wide = picked.groupBy("day").pivot("q", list(LAG_QUANTILES)).agg(F.first("lag"))
    return stats.join(wide, "day").select(
        "day", "posts", "min_lag", "max_lag", F.col("mean_lag").cast("double"),
        F.col("p50").cast("double"), F.col("p99").cast("double"))


def posts_quality_summary(posts: DataFrame, as_of: datetime) -> DataFrame:
    """One row per defect metric of the landed posts.

    Copies of a post are identical, so each defect is flagged on the landed
    rows and only post_id and the flags are shuffled to group the copies; a
    single global aggregate then counts every metric, and the row is
    unpivoted into (metric, value).
    """
    ents = F.col("hashtag_entities")
    place = F.col("place")
    metrics: dict[str, Column] = {
        "null_text": F.col("text").isNull(),
        "blank_text": text.is_blank(F.col("text")),
        "null_lang": F.col("lang").isNull(),
        "null_entities": ents.isNull(),
        "empty_entities": ents.isNotNull() & (F.size(ents) == 0),
        "null_entity_text": F.coalesce(F.exists(ents, lambda e: e["text"].isNull()), F.lit(False)),
        "no_place": place.isNull(),
        "unusable_country": place.isNotNull() & ~usable_country(place["country"]),
        "with_geo": F.col("geo").isNotNull(),
        "bad_geo": bad_geo(F.col("geo")),
        "future": F.col("created_at") > F.lit(as_of),
        "late": F.col("received_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR"),
    }
    flagged = posts.select("post_id", *[c.alias(name) for name, c in metrics.items()])
    per_post = flagged.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(name).alias(name) for name in metrics])
    totals = per_post.agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("post_ids"),
        *[_flag(F.col(name)).alias(name) for name in metrics])
    names = ["rows", "post_ids", *metrics]
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("value"))
        for n in names])).alias("m"))
    return stacked.select("m.metric", "m.value")


def overlong_values(posts: DataFrame, names: DataFrame, tag_limit: int = 100,
                    name_limit: int = 25) -> DataFrame:
    """Values longer than the store's old column sizes, in code points, uncut."""
    one = unique_posts(posts, "lang", "hashtag_entities", "place")
    tags = one.select("post_id", F.posexplode("hashtag_entities").alias("pos", "e")).select(
        "post_id", F.lit("hashtag").alias("field"), F.col("pos").cast("int").alias("pos"),
        F.col("e.text").alias("value")).where(F.length("value") > tag_limit)
    named = languages.with_language_name(one.select("post_id", "lang"), names, "lang", "language")
    langs = named.select("post_id", F.lit("language").alias("field"),
                         F.lit(None).cast("int").alias("pos"),
                         F.col("language").alias("value")).where(F.length("value") > name_limit)
    countries = one.select("post_id", F.lit("country").alias("field"),
                           F.lit(None).cast("int").alias("pos"),
                           F.col("place.country").alias("value")).where(
        F.length("value") > name_limit)
    return tags.unionByName(langs).unionByName(countries).withColumn(
        "length", F.length("value").cast("int"))


# DuckDB statements stating what the post reports return over the sample tables.
_ONE_POST = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
"""

# JVM whitespace spelled out for RE2: a string is usable when it has a character
# outside this class.
JVM_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]")


def _usable(column: str) -> str:
    return f"regexp_matches({column}, '[^{JVM_WHITESPACE_CLASS[1:-1]}]')"


TOP_POSTERS_SQL = _ONE_POST + """
, g AS (SELECT user_id, count(*) AS posts,
               count(*) FILTER (WHERE len(hashtag_entities) > 0) AS tagged
        FROM p GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts, tagged
FROM g ORDER BY posts DESC, user_id LIMIT 10
"""

DISTINCT_POSTERS_PER_HASHTAG_SQL = _ONE_POST + """
, u AS (SELECT post_id, user_id, unnest(list_transform(hashtag_entities, lambda e: e.text)) AS value
        FROM p WHERE text IS NOT NULL AND len(hashtag_entities) > 0)
SELECT value, count(DISTINCT user_id) AS posters, count(DISTINCT post_id) AS posts, count(*) AS occurrences
FROM u WHERE value IS NOT NULL GROUP BY value
"""

TOP_HASHTAGS_BY_COUNTRY_SQL = _ONE_POST + """
, u AS (SELECT place.country AS country, unnest(list_transform(hashtag_entities, lambda e: e.text)) AS value
        FROM p WHERE text IS NOT NULL AND len(hashtag_entities) > 0
          AND place.country IS NOT NULL AND """ + _usable("place.country") + """),
g AS (SELECT country, value, count(*) AS count FROM u WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY count DESC, value) AS rank FROM g)
SELECT country, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 10
"""

GEO_GRID_COUNTS_SQL = _ONE_POST + """
SELECT CAST(floor(geo.latitude) AS INTEGER) AS lat_cell, CAST(floor(geo.longitude) AS INTEGER) AS lon_cell,
       count(*) AS posts
FROM p
WHERE geo IS NOT NULL AND geo.latitude BETWEEN -90 AND 90 AND geo.longitude BETWEEN -180 AND 180
GROUP BY 1, 2
"""

INVALID_GEO_SQL = _ONE_POST + """
SELECT post_id, geo.latitude AS latitude, geo.longitude AS longitude FROM p
WHERE geo IS NOT NULL AND (geo.latitude IS NULL OR geo.longitude IS NULL
   OR geo.latitude NOT BETWEEN -90 AND 90 OR geo.longitude NOT BETWEEN -180 AND 180)
"""

LANGUAGE_POST_COUNTS_SQL = _ONE_POST + """
SELECT coalesce(n.name, lower(p.lang)) AS language, count(*) AS posts,
       count(*) FILTER (WHERE len(p.hashtag_entities) > 0) AS tagged
FROM p LEFT JOIN language_names n ON n.code = lower(p.lang)
GROUP BY 1
"""

COUNTRY_POST_COUNTS_SQL = _ONE_POST + """
SELECT place.country AS country, count(*) AS posts, count(*) FILTER (WHERE geo IS NOT NULL) AS geo_posts
FROM p WHERE place.country IS NOT NULL AND """ + _usable("place.country") + """
GROUP BY 1
"""

POST_VOLUME_BY_HOUR_SQL = _ONE_POST + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS posts,
       count(*) FILTER (WHERE len(hashtag_entities) > 0) AS tagged,
       count(*) FILTER (WHERE geo IS NOT NULL) AS with_geo,
       count(*) FILTER (WHERE received_at > created_at + INTERVAL 1 HOUR) AS late
FROM p GROUP BY 1
"""

LATE_POSTS_SQL = _ONE_POST + """
SELECT post_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag_seconds
FROM p WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 3600
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT post_id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM posts GROUP BY post_id HAVING count(*) > 1
"""

INGEST_LAG_BY_DAY_SQL = _ONE_POST + """
, l AS (SELECT post_id, CAST(received_at AS DATE) AS day,
               (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY lag, post_id) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, count(*) AS posts, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag,
       max(lag) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       max(lag) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY day
"""

POSTS_QUALITY_SUMMARY_SQL = _ONE_POST + """
, m AS (
  SELECT
    (SELECT count(*) FROM posts) AS rows,
    count(*) AS post_ids,
    count(*) FILTER (WHERE text IS NULL) AS null_text,
    count(*) FILTER (WHERE text IS NOT NULL AND NOT """ + _usable("text") + """) AS blank_text,
    count(*) FILTER (WHERE lang IS NULL) AS null_lang,
    count(*) FILTER (WHERE hashtag_entities IS NULL) AS null_entities,
    count(*) FILTER (WHERE len(hashtag_entities) = 0) AS empty_entities,
    count(*) FILTER (WHERE list_bool_or(list_transform(hashtag_entities, lambda e: e.text IS NULL))) AS null_entity_text,
    count(*) FILTER (WHERE place IS NULL) AS no_place,
    count(*) FILTER (WHERE place IS NOT NULL AND (place.country IS NULL
                     OR NOT """ + _usable("place.country") + """)) AS unusable_country,
    count(*) FILTER (WHERE geo IS NOT NULL) AS with_geo,
    count(*) FILTER (WHERE geo IS NOT NULL AND (geo.latitude IS NULL OR geo.longitude IS NULL
                     OR geo.latitude NOT BETWEEN -90 AND 90
                     OR geo.longitude NOT BETWEEN -180 AND 180)) AS bad_geo,
    count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS future,
    count(*) FILTER (WHERE received_at > created_at + INTERVAL 1 HOUR) AS late
  FROM p)
SELECT metric, CAST(value AS BIGINT) AS value FROM m
UNPIVOT (value FOR metric IN (rows, post_ids, null_text, blank_text, null_lang, null_entities,
  empty_entities, null_entity_text, no_place, unusable_country, with_geo, bad_geo, future, late))
"""

OVERLONG_VALUES_SQL = _ONE_POST + """
SELECT post_id, 'hashtag' AS field, CAST(i - 1 AS INTEGER) AS pos, hashtag_entities[i].text AS value,
       CAST(length(hashtag_entities[i].text) AS INTEGER) AS length
FROM p, range(1, len(hashtag_entities) + 1) r(i)
WHERE hashtag_entities IS NOT NULL AND length(hashtag_entities[i].text) > 100
UNION ALL
SELECT post_id, 'language', NULL, coalesce(n.name, lower(p.lang)),
       CAST(length(coalesce(n.name, lower(p.lang))) AS INTEGER)
FROM p LEFT JOIN language_names n ON n.code = lower(p.lang)
WHERE length(coalesce(n.name, lower(p.lang))) > 25
UNION ALL
SELECT post_id, 'country', NULL, place.country, CAST(length(place.country) AS INTEGER)
FROM p WHERE length(place.country) > 25
"""


# A '#' followed by letters, digits, marks or underscores (any script) forms a
# hashtag word in the text.
TEXT_TAG = r"(?U)#([\w\p{M}]+)"


def hashtag_text_mismatches(posts: DataFrame) -> DataFrame:
    """Posts whose '#word' tokens in the text and hashtag entities disagree.

    Both sides are compared case-folded as sets.  text_only lists words
    tagged in the text without an entity; entity_only lists entities with
    no '#word' in the text (such as tags cut from a truncated text).  Posts
    without text or without either kind of tag are left out.
    """
    one = unique_posts(posts.where(F.col("text").isNotNull()), "text", "hashtag_entities")
    in_text = F.array_distinct(F.transform(
        F.regexp_extract_all(F.col("text"), F.lit(TEXT_TAG), F.lit(1)), lambda t: F.lower(t)))
    in_entities = F.array_distinct(F.filter(F.transform(
        F.coalesce(F.col("hashtag_entities"), F.array().cast("array<struct<text:string>>")),
        lambda e: F.lower(e["text"])), lambda t: t.isNotNull()))
    pairs = one.select("post_id", in_text.alias("t"), in_entities.alias("e"))
    diff = pairs.select("post_id", F.array_sort(F.array_except("t", "e")).alias("text_only"),
                        F.array_sort(F.array_except("e", "t")).alias("entity_only"))
    return diff.where((F.size("text_only") > 0) | (F.size("entity_only") > 0))
