"""Hashtag and language rankings over the occurrence store.

Every function takes stored occurrences (``hash_tag`` or what ingest wrote)
and removes replayed rows first: a row repeating an earlier (post_id, pos)
counts once.  Reports of a trailing period read only the rows of that period.  Counts use ``count(column)``, so a null group exists but counts
0.  Ties break on the value in code-point order with nulls last.  Per-group
top-k runs through ``top_k_per_group`` (partial limit before the shuffle), and
global top-k through ``orderBy().limit()``; neither gathers a group in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import periods
from tagpulse.functions.ranking import top_k, top_k_per_group
from tagpulse.sources.tables import first_rows_since, unique_occurrences

SECTIONS = {"hashtag": "value", "language": "language"}


def _by_count(count_col: str = "count", value_col: str = "value") -> list[Column]:
    return [F.col(count_col).desc(), F.col(value_col).asc_nulls_last()]


def top_values(occ: DataFrame, column: str, period: str | timedelta, as_of: datetime,
               k: int = 10) -> DataFrame:
    """Top ``k`` groups of ``column`` after the cutoff: rank, value, count."""
    recent = first_rows_since(occ, periods.cutoff(as_of, period), "date", column)
    counts = recent.groupBy(F.col(column).alias("value")).agg(
        F.count(column).alias("count"))
    return top_k(counts, _by_count(), k).select(
        F.col("rank").cast("int"), "value", "count")


def top_hashtags(occ: DataFrame, period: str | timedelta, as_of: datetime, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags after the cutoff."""
    return top_values(occ, "value", period, as_of, k)


def top_languages(occ: DataFrame, period: str | timedelta, as_of: datetime, k: int = 10) -> DataFrame:
    """The ``k`` languages with most hashtag occurrences (not posts) after the cutoff."""
    return top_values(occ, "language", period, as_of, k)


def recent_hashtags(occ: DataFrame, as_of: datetime,
                    lookback: timedelta = timedelta(seconds=1), k: int = 50) -> DataFrame:
    """Newest occurrences within ``lookback`` of ``as_of``, newest first, at most ``k``."""
    recent = first_rows_since(occ, periods.cutoff(as_of, lookback), "value", "date", "language")
    order = [F.col("date").desc(), F.col("post_id").desc(), F.col("pos").asc()]
    return top_k(recent, order, k).select(
        F.col("rank").cast("int"), "post_id", "pos", "value", "date", "language")


def _sectioned(occ: DataFrame) -> DataFrame:
    """Each occurrence once per report section, keyed by its grouping value."""
    keys = F.array(*[F.struct(F.lit(s).alias("section"), F.col(c).alias("key"))
                     for s, c in SECTIONS.items()])
    return occ.select("date", F.explode(keys).alias("s")).select(
        "date", F.col("s.section").alias("section"), F.col("s.key").alias("value"))


def with_share(ranked: DataFrame, group_cols: list[str]) -> DataFrame:
    """share = count / total count of the kept rows of the group, null on 0."""
    total = F.sum("count").over(Window.partitionBy(*group_cols))
    return ranked.withColumn(
        "share", F.when(total == 0, F.lit(None)).otherwise(F.col("count") / total)
        .cast("double"))


def _period_label(period: str | timedelta) -> str:
    return period if isinstance(period, str) else f"{int(period.total_seconds())}s"


def period_report(occ: DataFrame, as_of: datetime,
                  period_names: tuple[str | timedelta, ...] = ("hour", "day", "all_time"),
                  k: int = 10) -> DataFrame:
    """Top ``k`` hashtags and languages for each period, with rank and share.

    One scan serves all periods: rows are filtered to the widest period, each
    (section, value) group gets one conditional count per period, and the
    groups are then unpivoted and ranked per (period, section).  The share is
    of the total count of the rows shown.
    """
    cut = {_period_label(p): periods.cutoff(as_of, p) for p in period_names}
    widest = min(cut.values())
    rows = first_rows_since(occ, widest, "date", "value", "language")
    sec = _sectioned(rows)
    aggs = []
    for p, c in cut.items():
        inside = F.col("date") > F.lit(c)
        aggs.append(F.count(F.when(inside, F.col("value"))).alias(f"c_{p}"))
        aggs.append(F.max(inside).alias(f"in_{p}"))
    grouped = sec.groupBy("section", "value").agg(*aggs)
    stacked = grouped.select("section", "value", F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"c_{p}").alias("count"),
                 F.col(f"in_{p}").alias("present"))
        for p in cut])).alias("p"))
    per_period = stacked.where(F.col("p.present")).select(
        F.col("p.period").alias("period"), "section", "value", F.col("p.count").alias("count"))
    ranked = top_k_per_group(per_period, ["period", "section"], _by_count(), k)
    return with_share(ranked, ["period", "section"]).select(
        "period", "section", F.col("rank").cast("int"), "value", "count", "share")


def single_period_report(occ: DataFrame, period: str | timedelta, as_of: datetime,
                         k: int = 10) -> DataFrame:
    """The report of one period (a name or any timedelta): section, rank,
    value, count, share."""
    return period_report(occ, as_of, (period,), k).drop("period")


def daily_top_hashtags(occ: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags of each UTC day."""
    rows = unique_occurrences(occ, "date", "value").where(F.col("value").isNotNull())
    counts = rows.groupBy(F.to_date("date").alias("day"), "value").agg(
        F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["day"], _by_count(), k)
    return ranked.select("day", F.col("rank").cast("int"), "value", "count")


def top_hashtags_by_language(occ: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags within each stored language (null included)."""
    rows = unique_occurrences(occ, "language", "value").where(F.col("value").isNotNull())
    counts = rows.groupBy("language", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["language"], _by_count(), k)
    return ranked.select("language", F.col("rank").cast("int"), "value", "count")


def hashtag_counts_by_hour(occ: DataFrame) -> DataFrame:
    """Occurrences of every hashtag per UTC hour of its post's creation time."""
    rows = unique_occurrences(occ, "date", "value").where(F.col("value").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "date").alias("hour"), "value").agg(
        F.count(F.lit(1)).alias("count"))


def rising_hashtags(occ: DataFrame, as_of: datetime, min_recent: int = 5,
                    k: int = 20) -> DataFrame:
    """Hashtags whose last-hour volume most exceeds their hourly rate the day before.

    recent counts (as_of - 1 h, as_of]; base counts (as_of - 25 h, as_of - 1 h];
    score = recent / ((base + 1) / 24).
    """
    end = periods.utc(as_of)
    hour_ago = end - timedelta(hours=1)
    start = end - timedelta(hours=25)
    d = F.col("date")
    rows = first_rows_since(occ, start, "date", "value").where(
        (d <= F.lit(end)) & F.col("value").isNotNull())
    counts = rows.groupBy("value").agg(
        F.count(F.when(d > F.lit(hour_ago), 1)).alias("recent"),
        F.count(F.when(d <= F.lit(hour_ago), 1)).alias("base"))
    scored = counts.where(F.col("recent") >= min_recent).withColumn(
        "score", F.col("recent") / ((F.col("base") + 1) / F.lit(24.0)))
    best = top_k(scored, [F.col("score").desc(), F.col("value").asc()], k)
    return best.select(F.col("rank").cast("int"), "value", "recent", "base", "score")


def language_share_by_day(occ: DataFrame) -> DataFrame:
    """Each stored language's share of the day's occurrences (null language included)."""
    rows = unique_occurrences(occ, "date", "language")
    counts = rows.groupBy(F.to_date("date").alias("day"), "language").agg(
        F.count(F.lit(1)).alias("occurrences"))
    day_total = F.sum("occurrences").over(Window.partitionBy("day"))
    return counts.withColumn("share", (F.col("occurrences") / day_total).cast("double"))


def hashtag_lifespan(occ: DataFrame) -> DataFrame:
    """First and last use of each hashtag, its occurrences, posts and active days.

    Distinct posts and days come from a pre-aggregation on (value, post_id,
    day), so a hot hashtag is combined map-side before any shuffle by value.
    """
    rows = unique_occurrences(occ, "date", "value").where(F.col("value").isNotNull())
    per_post_day = rows.groupBy("value", "post_id", F.to_date("date").alias("day")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.count(F.lit(1)).alias("n"))
    per_post = per_post_day.groupBy("value", "post_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    per_day = per_post_day.groupBy("value", "day").agg(F.lit(1).alias("one"))
    days = per_day.groupBy("value").agg(F.count(F.lit(1)).alias("days"))
    totals = per_post.groupBy("value").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts"))
    return totals.join(days, "value").select(
        "value", "first_seen", "last_seen", "occurrences", "posts", "days")


# DuckDB statements stating what the ranking jobs return over the sample tables
# (clock 2024-01-31 00:00:00 UTC).
_UNIQUE_OCC = """
WITH occ AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1)
"""

TOP_HASHTAGS_LAST_DAY_SQL = _UNIQUE_OCC + """
, g AS (SELECT value, count(value) AS count FROM occ
        WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 DAY GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, count
FROM g ORDER BY count DESC, value ASC NULLS LAST LIMIT 10
"""

TOP_LANGUAGES_ALL_TIME_SQL = _UNIQUE_OCC + """
, g AS (SELECT language AS value, count(language) AS count FROM occ
        WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 300 DAY GROUP BY language)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, count
FROM g ORDER BY count DESC, value ASC NULLS LAST LIMIT 10
"""

RECENT_HASHTAGS_LAST_DAY_SQL = _UNIQUE_OCC + """
SELECT CAST(row_number() OVER (ORDER BY date DESC, post_id DESC, pos ASC) AS INTEGER) AS rank,
       post_id, pos, value, date, language
FROM occ WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 DAY
ORDER BY date DESC, post_id DESC, pos ASC LIMIT 50
"""

PERIOD_REPORT_SQL = _UNIQUE_OCC + """
, periods(period, cutoff) AS (VALUES
    ('hour', TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR),
    ('day', TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 DAY),
    ('all_time', TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 300 DAY)),
g AS (
  SELECT period, 'hashtag' AS section, value, count(value) AS count
  FROM occ JOIN periods ON occ.date > periods.cutoff GROUP BY period, value
  UNION ALL
  SELECT period, 'language' AS section, language AS value, count(language) AS count
  FROM occ JOIN periods ON occ.date > periods.cutoff GROUP BY period, language),
r AS (
  SELECT *, row_number() OVER (PARTITION BY period, section ORDER BY count DESC, value ASC NULLS LAST) AS rank
  FROM g)
SELECT period, section, CAST(rank AS INTEGER) AS rank, value, count,
       CASE WHEN sum(count) OVER (PARTITION BY period, section) = 0 THEN NULL
            ELSE count / sum(count) OVER (PARTITION BY period, section) END AS share
FROM r WHERE rank <= 10
"""

DAILY_TOP_HASHTAGS_SQL = _UNIQUE_OCC + """
, g AS (SELECT CAST(date AS DATE) AS day, value, count(*) AS count FROM occ
        WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, value) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 10
"""

TOP_HASHTAGS_BY_LANGUAGE_SQL = _UNIQUE_OCC + """
, g AS (SELECT language, value, count(*) AS count FROM occ WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY count DESC, value) AS rank FROM g)
SELECT language, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 10
"""

HASHTAG_COUNTS_BY_HOUR_SQL = _UNIQUE_OCC + """
SELECT date_trunc('hour', date) AS hour, value, count(*) AS count
FROM occ WHERE value IS NOT NULL GROUP BY 1, 2
"""

RISING_HASHTAGS_SQL = _UNIQUE_OCC + """
, g AS (
  SELECT value,
         count(*) FILTER (WHERE date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR) AS recent,
         count(*) FILTER (WHERE date <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR) AS base
  FROM occ
  WHERE value IS NOT NULL
    AND date > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 25 HOUR
    AND date <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY value),
s AS (SELECT value, recent, base, recent / ((base + 1) / 24.0) AS score FROM g WHERE recent >= 5)
SELECT CAST(row_number() OVER (ORDER BY score DESC, value) AS INTEGER) AS rank, value, recent, base,
       CAST(score AS DOUBLE) AS score
FROM s ORDER BY score DESC, value LIMIT 20
"""

LANGUAGE_SHARE_BY_DAY_SQL = _UNIQUE_OCC + """
, g AS (SELECT CAST(date AS DATE) AS day, language, count(*) AS occurrences FROM occ GROUP BY 1, 2)
SELECT day, language, occurrences,
       occurrences / sum(occurrences) OVER (PARTITION BY day) AS share
FROM g
"""

HASHTAG_LIFESPAN_SQL = _UNIQUE_OCC + """
SELECT value, min(date) AS first_seen, max(date) AS last_seen, count(*) AS occurrences,
       count(DISTINCT post_id) AS posts, count(DISTINCT CAST(date AS DATE)) AS days
FROM occ WHERE value IS NOT NULL GROUP BY value
"""


def request_cutoffs(requests: DataFrame) -> DataFrame:
    """request_id and cutoff per report request.

    Options 0, 1 and 2 subtract an hour, a day or 300 days from asked_at;
    any other option puts the cutoff at asked_at; a null option gives no
    report.
    """
    opt = F.col("period_option")
    cut = F.col("asked_at")
    for option, name in periods.PERIOD_OPTIONS.items():
        seconds = int(periods.PERIODS[name].total_seconds())
        cut = F.when(opt == option, F.col("asked_at") - F.make_dt_interval(
            secs=F.lit(seconds))).otherwise(cut)
    return requests.where(opt.isNotNull()).select("request_id", cut.alias("cutoff"))


def numbered_minutes(occ: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per minute of either table, its sorted ``cutoffs`` and how many are ``earlier``.

    Sums run within each day; only the days' totals are summed in one task.
    """
    minute = F.date_trunc("minute", "cutoff").alias("minute")
    held = cutoffs.groupBy(minute).agg(F.sort_array(F.collect_set("cutoff")).alias("cutoffs"))
    seen = occ.select(F.date_trunc("minute", "date").alias("minute")).distinct()
    rows = seen.join(held, "minute", "full").select(
        "minute", F.to_date("minute").alias("day"),
        F.coalesce("cutoffs", F.array().cast("array<timestamp>")).alias("cutoffs"))

    def before(window) -> Column:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    days = rows.groupBy("day").agg(F.sum(F.size("cutoffs")).alias("n")).select("day", F.coalesce(
        F.sum("n").over(before(Window.orderBy("day"))), F.lit(0)).alias("in_days"))
    in_day = F.coalesce(F.sum(F.size("cutoffs")).over(
        before(Window.partitionBy("day").orderBy("minute"))), F.lit(0))
    return rows.withColumn("in_day", in_day).join(days, "day").select(
        "minute", "cutoffs", (F.col("in_day") + F.col("in_days")).alias("earlier"))


def aligned_blocks(low: Column, high: Column) -> Column:
    """The aligned power-of-two blocks (level, block) that make up the range [low, high)."""
    def at(level: Column) -> Column:
        first = -F.call_function("shiftright", -low, level)  # rounded up
        end = F.call_function("shiftright", high, level)
        return F.filter(F.array(
            F.when((first < end) & (first % 2 == 1), F.struct(level.alias("level"), first.alias("block"))),
            F.when((first < end) & (end % 2 == 1), F.struct(level.alias("level"), (end - 1).alias("block")))),
            lambda b: b.isNotNull())

    return F.flatten(F.transform(F.sequence(F.lit(0), F.ceil(F.log2(high - low)).cast("int")), at))


def request_reports(occ: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """The period report of every request, each at its own clock.

    The distinct cutoffs are numbered by time.  A value's count changes only
    where it occurs between two cutoffs, so it is stored once for each range of
    cutoffs with the same count.  Ranges are split into aligned power-of-two
    blocks, and each block keeps its ``k`` best values.  A cutoff then ranks the
    values of the few blocks that contain it.  No request meets all values.
    """
    cuts = request_cutoffs(requests).where("cutoff is not null").distinct()
    rows = unique_occurrences(occ, "date", "value", "language")
    minutes = numbered_minutes(occ, cuts)
    # The number of cutoffs before an occurrence is the end of the range that counts it.
    placed = rows.withColumn("minute", F.date_trunc("minute", "date")).join(minutes, "minute")
    upto = F.col("earlier") + F.size(F.filter("cutoffs", lambda c: c < F.col("date")))
    counted = placed.select(F.explode(F.array(*(
        F.struct(F.lit(s).alias("section"), F.col(c).alias("value")) for s, c in SECTIONS.items()
    ))).alias("s"), upto.alias("high")).where("high > 0").groupBy("s.section", "s.value", "high").agg(
        F.count("s.value").alias("n"))
    later = Window.partitionBy("section", "value").orderBy(F.col("high").desc())
    ranges = counted.select("section", "value", "high", F.lead("high", 1, 0).over(later).alias("low"),
                            F.sum("n").over(later).alias("count"))
    blocks = ranges.select("section", "value", "count", F.inline(aligned_blocks(F.col("low"), F.col("high"))))
    best = top_k_per_group(blocks, ["section", "level", "block"], _by_count(), k).drop("rank")

    numbered = minutes.select("earlier", F.posexplode("cutoffs").alias("at", "cutoff")).select(
        "cutoff", (F.col("earlier") + F.col("at")).alias("number"))
    levels = F.sequence(F.lit(0), F.lit(cuts.count().bit_length()))
    within = numbered.select("cutoff", "number", F.explode(levels).alias("level")).withColumn(
        "block", F.call_function("shiftright", F.col("number"), F.col("level")))
    found = within.join(best, ["level", "block"])
    ranked = top_k_per_group(found, ["cutoff", "section"], _by_count(), k)
    return cuts.join(with_share(ranked, ["cutoff", "section"]), "cutoff").select(
        "request_id", "section", F.col("rank").cast("int"), "value", "count", "share")


BATCH_PERIOD_REPORTS_SQL = _UNIQUE_OCC + """
, req AS (
  SELECT request_id,
         CASE period_option WHEN 0 THEN asked_at - INTERVAL 1 HOUR
                            WHEN 1 THEN asked_at - INTERVAL 1 DAY
                            WHEN 2 THEN asked_at - INTERVAL 300 DAY
                            ELSE asked_at END AS cutoff
  FROM report_requests WHERE period_option IS NOT NULL),
g AS (
  SELECT request_id, 'hashtag' AS section, value, count(value) AS count
  FROM occ JOIN req ON occ.date > req.cutoff GROUP BY request_id, value
  UNION ALL
  SELECT request_id, 'language' AS section, language AS value, count(language) AS count
  FROM occ JOIN req ON occ.date > req.cutoff GROUP BY request_id, language),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, section ORDER BY count DESC, value ASC NULLS LAST) AS rank
  FROM g)
SELECT request_id, section, CAST(rank AS INTEGER) AS rank, value, count,
       CASE WHEN sum(count) OVER (PARTITION BY request_id, section) = 0 THEN NULL
            ELSE count / sum(count) OVER (PARTITION BY request_id, section) END AS share
FROM r WHERE rank <= 10
"""
