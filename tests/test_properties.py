"""Results do not depend on how the input is partitioned or shuffled, and
flattening emits one row per entity."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagpulse.operators import flatten, posts as post_ops, trends
from tagpulse.plans.clock import REPORT_AS_OF
from tagpulse.sources import tables


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_ignore_partitioning(spark, odd):
    hash_tag = tables.read_hash_tag(spark, odd)
    posts = tables.read_posts(spark, odd)
    baseline = (collect(trends.period_report(hash_tag, REPORT_AS_OF)),
                collect(post_ops.distinct_posters_per_hashtag(posts)),
                collect(trends.daily_top_hashtags(hash_tag)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, shuffle in ((1, "1"), (13, "3"), (5, "17")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            h = hash_tag.repartition(parts, F.rand(seed=parts))
            p = posts.repartition(parts, F.rand(seed=parts))
            again = (collect(trends.period_report(h, REPORT_AS_OF)),
                     collect(post_ops.distinct_posters_per_hashtag(p)),
                     collect(trends.daily_top_hashtags(h)))
            assert again == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_explode_row_count_is_sum_of_sizes(spark, odd):
    posts = tables.read_posts(spark, odd)
    names = tables.read_language_names(spark, odd)
    one = tables.unique_posts(posts, "hashtag_entities")
    expected = one.agg(F.sum(F.coalesce(F.size("hashtag_entities"), F.lit(0)))).first()[0]
    assert flatten.explode_hashtags(posts, names).count() == expected
