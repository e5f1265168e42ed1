"""Decode raw feed records into posts, with a quarantine for bad records.

Each record is classified before it is parsed: its bytes must be valid
UTF-8 (invalid bytes are never replaced), then it must be a JSON object.
Keep-alive records (empty or whitespace) and delete/limit notices are
skipped; a status is an object with a numeric ``id`` and a ``created_at``
string.  Everything else is quarantined with its record_id and the reason.
The classification is a chain of column expressions, so it runs unchanged
on a stream of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The members of a status message that become post columns, and the post that a notice deletes.
STATUS_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType())])))])),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("coordinates", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
])

# Feed time stamps look like 'Wed Jan 31 11:30:00 +0000 2024'; the weekday is
# dropped before parsing.
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

QUARANTINED = ("bad_utf8", "bad_json", "other")


def classify(records: DataFrame) -> DataFrame:
    """Attach ``kind`` (before repeat detection) and the parsed status to each record."""
    s = F.col("payload").cast("string")
    valid = F.is_valid_utf8(s)
    # Inside an array, text that strays after the object is a syntax error or a second element.
    tree = F.when(valid, F.try_parse_json(F.concat(F.lit("["), s, F.lit("]"))))
    alone = tree.isNotNull() & F.try_variant_get(tree, "$[1]", "variant").isNull()
    keys = F.when(alone, F.json_object_keys(s))
    created_at = F.schema_of_variant(F.try_variant_get(tree, "$[0].created_at", "variant"))
    parsed = F.when(valid & keys.isNotNull(), F.from_json(s, STATUS_SCHEMA))
    is_status = parsed["id"].isNotNull() & (created_at == "STRING")
    kind = (F.when(~valid, "bad_utf8")
            .when(~s.rlike(r"\S"), "keep_alive")
            .when(keys.isNull(), "bad_json")
            .when(F.array_contains(keys, "delete"), "delete")
            .when(F.array_contains(keys, "limit"), "limit")
            .when(is_status, "status")
            .otherwise("other"))
    return records.select("record_id", "received_at", "payload", kind.alias("kind"), parsed.alias("status"))


def with_repeats(classified: DataFrame) -> DataFrame:
    """Mark statuses whose id appeared in an earlier record as ``repeat``.

    The first delivery of each status id is a partial aggregate over status
    records only, so records without an id never share one group.
    """
    statuses = classified.where(F.col("kind") == "status").withColumn("sid", F.col("status.id"))
    first = statuses.groupBy("sid").agg(F.min("record_id").alias("first_record"))
    marked = statuses.join(first, "sid").withColumn(
        "kind", F.when(F.col("record_id") > F.col("first_record"), F.lit("repeat"))
        .otherwise(F.col("kind"))).select(*classified.columns)
    return classified.where(F.col("kind") != "status").unionByName(marked)


def feed_message_kinds(payloads: DataFrame) -> DataFrame:
    """Records per UTC hour of delivery and kind."""
    kinds = with_repeats(classify(payloads))
    return kinds.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "kind").agg(
        F.count(F.lit(1)).alias("records"))


def _post_columns(status: Column) -> list[Column]:
    created = F.try_to_timestamp(F.substring(status["created_at"], 5, 1 << 20),
                                 F.lit(FEED_TIME_FORMAT))
    coords = status["coordinates"]["coordinates"]
    return [
        status["id"].alias("post_id"),
        created.alias("created_at"),
        status["text"].alias("text"),
        status["lang"].alias("lang"),
        F.transform(status["entities"]["hashtags"], lambda h: h["text"]).alias("hashtags"),
        status["place"]["country"].alias("country"),
        F.try_element_at(coords, F.lit(2)).alias("latitude"),
        F.try_element_at(coords, F.lit(1)).alias("longitude"),
        status["user"]["id"].alias("user_id"),
    ]


def decode_statuses(payloads: DataFrame) -> DataFrame:
    """One post row per distinct status id, from its earliest delivery."""
    return first_statuses(classify(payloads), "received_at", "record_id")


def first_statuses(classified: DataFrame, *order: str) -> DataFrame:
    """One post row per distinct status id, from the record that comes first in ``order``."""
    statuses = classified.where(F.col("kind") == "status")
    first = statuses.groupBy(F.col("status.id").alias("post_id")).agg(
        F.min_by(F.struct("received_at", "status"), F.struct(*order)).alias("d"))
    cols = _post_columns(F.col("d.status"))
    return first.select(*cols, F.col("d.received_at").alias("received_at"))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Records that are neither statuses nor skipped notices, with the reason
    and the raw bytes as delivered."""
    return quarantined(classify(payloads))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind").isin(*QUARANTINED)).select(
        "record_id", "received_at", F.col("kind").alias("reason"), "payload")


def decode_status_stream(records: DataFrame) -> DataFrame:
    """``decode_statuses`` for a stream of raw records.

    Classification is stateless; repeated deliveries are dropped with
    checkpointed state keyed by the status id, so the first delivery of a
    status in arrival order is kept.
    """
    statuses = classify(records).where(F.col("kind") == "status")
    posts = statuses.select(*_post_columns(F.col("status")), "received_at")
    return posts.dropDuplicates(["post_id"])
