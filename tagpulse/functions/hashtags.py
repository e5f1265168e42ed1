"""Hashtag entity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_texts(entities: Column) -> Column:
    """Entity texts in order (nulls, case, repeats kept); null for a null array."""
    return F.transform(entities, lambda e: e["text"])


def joined_tags(entities: Column) -> Column:
    """Non-null entity texts joined by ', '; null for a null array, '' when none."""
    return F.array_join(tag_texts(entities), ", ")


def has_tags(entities: Column) -> Column:
    """The entity array is present and has at least one element."""
    return entities.isNotNull() & (F.size(entities) > 0)


def tag_count(entities: Column) -> Column:
    """Number of entities, 0 for a null array."""
    return F.when(entities.isNull(), F.lit(0)).otherwise(F.size(entities)).cast("int")
