"""Small hand-built tables with edge cases: cutoff boundaries, nulls, case,
repeats, ties, future rows and replays.  The posts are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from tagpulse import schemas

AS_OF = datetime(2024, 1, 31, 12, 0, 0, tzinfo=timezone.utc)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ent(*tags):
    return None if tags == (None,) else [{"text": t} for t in tags]


# post_id, created_at, text, lang, tags, country, geo
POSTS = [
    (1, "2024-01-31 12:00:00", "spark café", "en", ent("spark", "Spark", "spark"), "France", (48.8, 2.3)),
    (2, "2024-01-31 11:59:59", "plain spark", "en", ent("data"), None, None),
    (3, "2024-01-31 11:30:00", "データ", "ja", ent("データ", "data"), "Japan", (35.6, 139.7)),
    (4, "2024-01-31 11:00:00", "mañana", "es", ent("edge"), None, None),
    (5, "2024-01-30 12:00:00", "été", "fr", ent("old"), "France", None),
    (6, "2023-04-06 12:00:00", "früh", "de", ent("ancient"), None, None),
    (7, "2024-01-31 11:45:00", "no tags spark", "en", [], None, None),
    (8, "2024-01-31 11:45:00", "null tags", "en", None, None, None),
    (9, "2024-01-31 11:50:00", "¿?", "und", ent("data"), None, None),
    (10, "2024-01-31 12:00:05", "à venir", "fr", ent("future"), None, None),
    (11, "2024-01-31 11:55:00", "ñ", None, ent("nolang"), None, None),
]

LANGUAGE_NAMES = [("en", "English"), ("ja", "Japanese"), ("es", "Spanish"), ("fr", "French"),
                  ("de", "German"), ("und", "Undetermined"), ("in", "Indonesian"),
                  ("id", "Indonesian"), ("iw", "Hebrew"), ("he", "Hebrew")]


def posts_df(spark, rows=POSTS, copies=()):
    data = []
    for pid, created, text, lang, tags, country, geo in rows:
        place = None if country is None else {"country": country}
        g = None if geo is None else {"latitude": geo[0], "longitude": geo[1]}
        row = (pid, ts(created), text, lang, tags, place, g, 100 + pid % 3, ts(created))
        data.append(row)
        if pid in copies:
            data.append(row)
    return spark.createDataFrame(data, schemas.POSTS)


def names_df(spark):
    return spark.createDataFrame(LANGUAGE_NAMES, schemas.LANGUAGE_NAMES)
