"""Plan properties that matter at scale: pushed filters, pruned columns,
bounded top-k, no Python in JVM-expressible paths, no cartesian products."""

from __future__ import annotations

from tagpulse.plans import post_jobs, store_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_period_cutoff_reaches_the_scan(spark, sf001):
    text = formatted(store_jobs.top_hashtags(spark, sf001, period="hour"))
    assert "GreaterThan(date," in text
    assert "TakeOrderedAndProject" in text
    assert "language" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_filters_prune_columns(spark, sf001):
    text = formatted(post_jobs.filter_english(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in text
    assert "ReadSchema: struct<post_id:bigint,lang:string>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = physical(store_jobs.top_hashtags_by_language(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_partitions_are_pruned(spark):
    import tempfile

    from fixtures import AS_OF, names_df, posts_df
    from tagpulse.operators import filters, trends
    from tagpulse.plans.ingest import ingest_posts
    from tagpulse.sources.store import occurrence_table

    out = tempfile.mkdtemp(prefix="tagpulse-prune-")
    ingest_posts(posts_df(spark), names_df(spark), out)
    store = occurrence_table(spark, out).read()
    for df in (filters.filter_period(store, "hour", AS_OF), trends.top_hashtags(store, "hour", AS_OF)):
        text = formatted(df)
        assert "PartitionFilters: [isnotnull(day" in text and "(day#" in text
    assert sorted(r.value for r in trends.top_hashtags(store, "day", AS_OF).collect()) == sorted(
        ["data", "spark", "Spark", "edge", "future", "nolang", "データ"])
