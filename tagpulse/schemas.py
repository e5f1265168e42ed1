"""Declared schemas of every table tagpulse reads or writes.

Sources always read with these schemas instead of inferring them, so a
malformed file fails loudly rather than silently changing column types.
"""

from pyspark.sql import types as T

ENTITY = T.StructType([T.StructField("text", T.StringType())])

# Landed post records, as the ingest stream reads them.
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("hashtag_entities", T.ArrayType(ENTITY)),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("geo", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("user_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# Stored hashtag occurrences (one row per entity of an accepted post).
HASH_TAG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("language", T.StringType()),
])

# Occurrences as ingest writes them: natural key (post_id, pos), no surrogate id.
OCCURRENCES = T.StructType([f for f in HASH_TAG.fields if f.name != "id"])

# Per-post records as ingest writes them.
POST_RECORDS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("create_date", T.TimestampType()),
    T.StructField("hash_tags", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("country", T.StringType()),
])

POST_PAYLOADS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

TREND_LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("parent_id", T.LongType()),
])

LANGUAGE_NAMES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("period_option", T.IntegerType()),
])

STORE_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("last_id", T.LongType()),
])

TABLES = {
    "posts": POSTS,
    "hash_tag": HASH_TAG,
    "post_payloads": POST_PAYLOADS,
    "trend_locations": TREND_LOCATIONS,
    "language_names": LANGUAGE_NAMES,
    "search_requests": SEARCH_REQUESTS,
    "report_requests": REPORT_REQUESTS,
    "store_batches": STORE_BATCHES,
}
