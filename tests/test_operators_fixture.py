"""Operators on the hand-built posts: filters, flattening, rankings, feed, search."""

from __future__ import annotations

from datetime import timedelta

import pytest

from fixtures import AS_OF, names_df, posts_df, ts
from tagpulse import schemas
from tagpulse.operators import filters, flatten, locations, trends
from tagpulse.operators.filters import accepted_posts


def ids(df):
    return sorted(r.post_id for r in df.select("post_id").collect())


def test_filters(spark):
    posts = posts_df(spark)
    assert ids(filters.filter_utf8(posts, "valid")) == list(range(1, 12))
    assert ids(filters.filter_utf8(posts, "multibyte")) == [1, 3, 4, 5, 6, 9, 10, 11]
    assert ids(filters.filter_has_hashtags(posts)) == [1, 2, 3, 4, 5, 6, 9, 10, 11]
    assert ids(filters.filter_has_geo(posts)) == [1, 3]
    assert ids(filters.filter_has_language(posts)) == list(range(1, 11))
    assert ids(filters.filter_language(posts)) == [1, 2, 7, 8]
    with pytest.raises(ValueError):
        filters.filter_utf8(posts, "guess")


def test_encoding_gate_drops_invalid_bytes(spark):
    bad = spark.sql("SELECT 1L AS post_id, CAST(X'FF' AS STRING) AS text "
                    "UNION ALL SELECT 2L, CAST(NULL AS STRING) UNION ALL SELECT 3L, 'ok'")
    assert ids(filters.filter_utf8(bad, "valid")) == [3]
    assert ids(filters.filter_utf8(bad, "multibyte")) == []


def test_post_record_and_occurrences(spark):
    posts, names = posts_df(spark), names_df(spark)
    rec = {r.post_id: r for r in flatten.post_records(posts, names).collect()}
    assert rec[1].hash_tags == "spark, Spark, spark"
    assert rec[1].language == "English" and rec[1].country == "France"
    assert rec[8].hash_tags is None and rec[7].hash_tags == ""
    assert rec[11].language is None
    occ = flatten.occurrences(accepted_posts(posts), names)
    assert occ.count() == 12
    assert sorted((r.pos, r.value) for r in occ.where("post_id = 1").collect()) == [
        (0, "spark"), (1, "Spark"), (2, "spark")]


def _occ(spark):
    return flatten.occurrences(accepted_posts(posts_df(spark)), names_df(spark))


def counts(df):
    return [(r.value, r["count"]) for r in df.orderBy("rank").collect()]


def test_top_hashtags_periods(spark):
    occ = _occ(spark)
    assert counts(trends.top_hashtags(occ, "hour", AS_OF)) == [
        ("data", 3), ("spark", 2), ("Spark", 1), ("future", 1), ("nolang", 1), ("データ", 1)]
    assert counts(trends.top_hashtags(occ, "day", AS_OF)) == [
        ("data", 3), ("spark", 2), ("Spark", 1), ("edge", 1), ("future", 1), ("nolang", 1),
        ("データ", 1)]
    assert counts(trends.top_hashtags(occ, "all_time", AS_OF)) == [
        ("data", 3), ("spark", 2), ("Spark", 1), ("edge", 1), ("future", 1), ("nolang", 1),
        ("old", 1), ("データ", 1)]
    with pytest.raises(ValueError):
        trends.top_hashtags(occ, "week", AS_OF)


def test_top_languages_counts_occurrences_and_null_group(spark):
    occ = _occ(spark)
    assert counts(trends.top_languages(occ, "hour", AS_OF)) == [
        ("English", 4), ("Japanese", 2), ("French", 1), ("Undetermined", 1), (None, 0)]
    assert counts(trends.top_languages(occ, "all_time", AS_OF)) == [
        ("English", 4), ("French", 2), ("Japanese", 2), ("Spanish", 1), ("Undetermined", 1),
        (None, 0)]


def test_period_report_shares(spark):
    rep = trends.period_report(_occ(spark), AS_OF)
    first = {(r.period, r.section): r for r in rep.where("rank = 1").collect()}
    assert first[("hour", "hashtag")].value == "data"
    assert first[("hour", "hashtag")].share == pytest.approx(3 / 9)
    assert first[("hour", "language")].share == pytest.approx(4 / 8)


def test_recent_hashtags(spark):
    rows = trends.recent_hashtags(_occ(spark), AS_OF, timedelta(seconds=1)).orderBy("rank").collect()
    assert [(r.post_id, r.pos) for r in rows] == [(10, 0), (1, 0), (1, 1), (1, 2)]
    empty = trends.recent_hashtags(_occ(spark), ts("2025-01-01 00:00:00"))
    assert empty.count() == 0


def test_trend_locations_by_country(spark):
    # Made-up location names with blank and padded countries.
    names = ["France", "France", " France", "Japan", "", " ", "\t", None, " "]
    locs = spark.createDataFrame([(i, "x", c, "FR", "Town", 1) for i, c in enumerate(names)],
                                 schemas.TREND_LOCATIONS)
    got = {r.country: r["count"] for r in locations.trend_locations_by_country(locs).collect()}
    assert got == {"France": 2, " France": 1, "Japan": 1, " ": 1}


def test_hashtag_text_mismatches(spark):
    # Made-up posts: tags in the text that differ from the entities.
    rows = [(1, "2024-01-01 00:00:00", "#Spark rocks #data", "en", [{"text": "spark"}, {"text": "data"}], None, None),
            (2, "2024-01-01 00:00:00", "#Spark and #café", "en", [{"text": "spark"}], None, None),
            (3, "2024-01-01 00:00:00", "no tags here", "en", [{"text": "hidden"}], None, None),
            (4, "2024-01-01 00:00:00", None, "en", [{"text": "x"}], None, None)]
    from tagpulse.operators.posts import hashtag_text_mismatches

    got = {r.post_id: (r.text_only, r.entity_only)
           for r in hashtag_text_mismatches(posts_df(spark, rows)).collect()}
    assert got == {2: (["café"], []), 3: ([], ["hidden"])}


def test_charset_guess_rule(spark):
    # Made-up texts: prose in plain ASCII, accented prose, digits only, empty and null.
    rows = spark.createDataFrame(
        [(1, "plain ascii prose"), (2, "café crème"), (3, "12345 !!"), (4, ""), (5, None),
         (6, "日本語のテキスト"), (7, "emoji only 🔥")], "post_id long, text string")
    assert ids(filters.filter_charset_guess(rows)) == [2, 3, 6, 7]


def test_single_period_report_accepts_a_timedelta(spark):
    from datetime import timedelta as td

    occ = _occ(spark)
    named = sorted(tuple(r) for r in trends.single_period_report(occ, "hour", AS_OF).collect())
    custom = sorted(tuple(r) for r in trends.single_period_report(occ, td(hours=1), AS_OF).collect())
    assert named == custom and named
