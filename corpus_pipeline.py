"""Prepare the documents of a corpus for training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.llm.mixture import mixed
from tagpulse.llm.personal_data import masked
from tagpulse.llm.quality import good_documents
from tagpulse.llm.segmentation import segmented
from tagpulse.llm.simhash import one_per_group
from tagpulse.llm.tables import documents, stored

STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_per_group),
    ("personal data", masked),
    ("source mixture", mixed),
    ("segmentation", segmented),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents table; each reads what the one before it wrote."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
