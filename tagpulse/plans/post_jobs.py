"""Jobs over landed posts, trend locations and the store's replay checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import hashtags
from tagpulse.operators import (filters, flatten, language_guess, locations, map_cells, sketches,
                                spread, store)
from tagpulse.operators import posts as post_ops
from tagpulse.plans.clock import REPORT_AS_OF
from tagpulse.sources import tables


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_posts(spark, root)


def _names(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_language_names(spark, root)


def filter_utf8_valid(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose text is present and well-formed UTF-8: post_id, text."""
    return filters.filter_utf8(_posts(spark, root), "valid").select("post_id", "text")


def filter_utf8_multibyte(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed posts that also hold a non-ASCII character: post_id, text."""
    return filters.filter_utf8(_posts(spark, root), "multibyte").select("post_id", "text")


def charset_guess_filter(spark: SparkSession, root: str) -> DataFrame:
    """Posts a charset guess would call UTF-8 (see ``filters.filter_charset_guess``)."""
    return filters.filter_charset_guess(_posts(spark, root)).select("post_id", "text")


def filter_has_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Posts with at least one hashtag entity, with their entity count."""
    kept = filters.filter_has_hashtags(_posts(spark, root))
    return kept.select("post_id", hashtags.tag_count(F.col("hashtag_entities")).alias("n_tags"))


def filter_has_geo(spark: SparkSession, root: str) -> DataFrame:
    """Posts with coordinates (a place alone does not count), as stored."""
    kept = filters.filter_has_geo(_posts(spark, root))
    return kept.select("post_id", F.col("geo.latitude").alias("latitude"),
                       F.col("geo.longitude").alias("longitude"))


def filter_has_language(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose language code is present (the empty code passes)."""
    return filters.filter_has_language(_posts(spark, root)).select("post_id", "lang")


def filter_english(spark: SparkSession, root: str, code: str = "en") -> DataFrame:
    """Posts whose language code equals ``code`` exactly."""
    return filters.filter_language(_posts(spark, root), code).select("post_id", "lang")


def hashtag_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each post's entity texts as a list and as one ', '-joined string."""
    return flatten.hashtag_texts(_posts(spark, root))


def language_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Every language code on posts with its display name and row count."""
    return flatten.language_display_names(_posts(spark, root), _names(spark, root))


def post_records(spark: SparkSession, root: str) -> DataFrame:
    """The per-post record of every post: time, joined tags, language, country."""
    return flatten.all_post_records(_posts(spark, root), _names(spark, root))


def explode_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag entity of every post, with time and language name."""
    return flatten.explode_hashtags(_posts(spark, root), _names(spark, root))


def explode_hashtag_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag entity of every post, with the full text."""
    return flatten.explode_hashtag_messages(_posts(spark, root))


def top_posters(spark: SparkSession, root: str) -> DataFrame:
    """The 10 accounts with most posts, and how many of those carry tags."""
    return post_ops.top_posters(_posts(spark, root))


def distinct_posters_per_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag: distinct accounts, distinct posts, occurrences."""
    return post_ops.distinct_posters_per_hashtag(_posts(spark, root))


def top_hashtags_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most frequent hashtags of each country's posts."""
    return post_ops.top_hashtags_by_country(_posts(spark, root))


def geo_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per one-degree cell of valid coordinates, for a map."""
    return post_ops.geo_grid_counts(_posts(spark, root))


def invalid_geo(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose coordinates are present but unusable."""
    return post_ops.invalid_geo(_posts(spark, root))


def language_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts (not occurrences) per language name, and how many carry tags."""
    return post_ops.language_post_counts(_posts(spark, root), _names(spark, root))


def country_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per usable country string, and how many carry coordinates."""
    return post_ops.country_post_counts(_posts(spark, root))


def post_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Posts per UTC hour of creation, with tagged, geo-tagged and late counts."""
    return post_ops.post_volume_by_hour(_posts(spark, root))


def late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that landed more than an hour after creation, with their delay."""
    return post_ops.late_posts(_posts(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Posts delivered more than once, with copy count and delivery span."""
    return post_ops.duplicate_deliveries(_posts(spark, root))


def ingest_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay per UTC day of arrival: count, min, max, mean, p50, p99."""
    return post_ops.ingest_lag_by_day(_posts(spark, root))


def posts_quality_summary(spark: SparkSession, root: str,
                          as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """One row per defect metric of the landed posts, for a quality report."""
    """One row per defect metric of the landed posts, for a quality report."""
    return post_ops.posts_quality_summary(_posts(spark, root), as_of)


def overlong_values(spark: SparkSession, root: str) -> DataFrame:
    """Tags, language names and countries longer than the old column sizes."""
    return post_ops.overlong_values(_posts(spark, root), _names(spark, root))


def trend_locations_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Trend locations per country, skipping unusable country names."""
    return locations.trend_locations_by_country(tables.read_trend_locations(spark, root))


def countries_without_trend_location(spark: SparkSession, root: str) -> DataFrame:
    """Countries posts come from that have no trend location."""
    return locations.countries_without_trend_location(
        _posts(spark, root), tables.read_trend_locations(spark, root))


def store_duplicate_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Store keys written more than once, their ids and whether they agree."""
    return store.store_duplicate_occurrences(tables.read_hash_tag(spark, root))


def case_variant_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags stored under spellings that differ only by case."""
    return store.case_variant_hashtags(tables.read_hash_tag(spark, root))


def unicode_variant_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags stored in several canonically equal Unicode forms."""
    return store.unicode_variant_hashtags(tables.read_hash_tag(spark, root))


def approx_distinct_posters_per_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per hashtag (HyperLogLog)."""
    return sketches.approx_distinct_posters_per_hashtag(_posts(spark, root))


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated landing-delay quantiles per UTC day (quantile sketch)."""
    return sketches.approx_ingest_lag_quantiles(_posts(spark, root))


def guess_missing_language(spark: SparkSession, root: str) -> DataFrame:
    """A guessed language code for posts without a usable one."""
    return language_guess.guess_missing_language(_posts(spark, root), _names(spark, root))


def hashtag_text_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose '#word' tokens and hashtag entities disagree."""
    return post_ops.hashtag_text_mismatches(_posts(spark, root))


def adaptive_map_cells(spark: SparkSession, root: str) -> DataFrame:
    """Post counts on a map with finer cells where posts are dense."""
    return map_cells.adaptive_map_cells(tables.read_posts(spark, root))


def hashtag_spread(spark: SparkSession, root: str) -> DataFrame:
    """Where each hashtag was used first, and when it reached further countries."""
    return spread.hashtag_spread(tables.read_posts(spark, root))


def hashtag_pioneers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that pick up hashtags before many others."""
    return spread.hashtag_pioneers(tables.read_posts(spark, root))
