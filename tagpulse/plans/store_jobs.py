"""Jobs over the stored occurrence table ``hash_tag``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import bursts, filters, graph, latency, misspellings, sketches, trends
from tagpulse.plans.clock import REPORT_AS_OF
from tagpulse.sources import tables


def scan_hashtags(spark: SparkSession, root: str, view: str = "tags") -> DataFrame:
    """The occurrence store without replayed rows, registered as view ``view``."""
    df = tables.scan_hashtags(tables.read_hash_tag(spark, root))
    df.createOrReplaceTempView(view)
    return df


def filter_period(spark: SparkSession, root: str, period: str = "day",
                  as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Stored rows newer than ``as_of - period`` (replays kept)."""
    return filters.filter_period(tables.read_hash_tag(spark, root), period, as_of)


def top_hashtags(spark: SparkSession, root: str, period: str = "day",
                 as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The 10 most frequent hashtags after ``as_of - period``."""
    return trends.top_hashtags(tables.read_hash_tag(spark, root), period, as_of)


def top_languages(spark: SparkSession, root: str, period: str = "all_time",
                  as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The 10 languages with most hashtag occurrences after ``as_of - period``."""
    return trends.top_languages(tables.read_hash_tag(spark, root), period, as_of)


def recent_hashtags(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                    lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """The 50 newest occurrences within ``lookback`` of ``as_of``."""
    return trends.recent_hashtags(tables.read_hash_tag(spark, root), as_of, lookback)


def period_report(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Top 10 hashtags and languages for the hour, day and 300-day periods."""
    return trends.period_report(tables.read_hash_tag(spark, root), as_of)


def daily_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most frequent hashtags of each UTC day."""
    return trends.daily_top_hashtags(tables.read_hash_tag(spark, root))


def top_hashtags_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most frequent hashtags within each stored language."""
    return trends.top_hashtags_by_language(tables.read_hash_tag(spark, root))


def hashtag_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every hashtag per UTC hour, for trend charts."""
    return trends.hashtag_counts_by_hour(tables.read_hash_tag(spark, root))


def rising_hashtags(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Hashtags whose last-hour volume most exceeds their rate the day before."""
    return trends.rising_hashtags(tables.read_hash_tag(spark, root), as_of)


def language_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each language's share of the day's hashtag occurrences."""
    return trends.language_share_by_day(tables.read_hash_tag(spark, root))


def hashtag_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """First and last use of each hashtag, with its volume and active days."""
    return trends.hashtag_lifespan(tables.read_hash_tag(spark, root))


def batch_period_reports(spark: SparkSession, root: str) -> DataFrame:
    """The period report of every stored report request, at its own time."""
    return trends.request_reports(tables.read_hash_tag(spark, root),
                                  tables.read_report_requests(spark, root))


def approx_distinct_hashtags_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hashtags per UTC day (HyperLogLog)."""
    return sketches.approx_distinct_hashtags_per_day(tables.read_hash_tag(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Estimated top 10 hashtags of the store (mergeable summaries)."""
    return sketches.approx_top_hashtags(tables.read_hash_tag(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Posts per pair of different hashtags used together."""
    return graph.cooccurrence(tables.read_hash_tag(spark, root))


def hashtag_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags grouped into components of repeated co-occurrence."""
    return graph.clusters(tables.read_hash_tag(spark, root))


def hashtag_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of hashtags in the repeated co-occurrence graph."""
    return graph.hashtag_rank(tables.read_hash_tag(spark, root))


def report_request_latency(spark: SparkSession, root: str) -> DataFrame:
    """What each stored report request covered, and how late its newest occurrence was stored."""
    return latency.request_latency(
        tables.read_report_requests(spark, root), tables.read_hash_tag(spark, root),
        tables.read_table(spark, root, "store_batches"))


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each hashtag was used far more often than usual."""
    return bursts.hashtag_bursts(tables.read_hash_tag(spark, root))


def misspelt_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Rare hashtags that are probably misspellings of common ones, with the correction."""
    return misspellings.misspelt_hashtags(tables.read_hash_tag(spark, root))
