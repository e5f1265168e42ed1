"""Intermediate tables shared by the corpus operators.

Operators that pass over their rows more than once write what they need to a
new folder under the session's checkpoint folder.  That cuts lineage, survives
the loss of executors, and fixes the row keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import work_dir

ROW_KEY = "__row"
#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def large(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that grows with the corpus, and so never passes through the driver.

    Spark estimates a table at the size of its compressed file, which may be many
    times less than what a broadcast takes.
    """
    return df.hint("merge")


def keyed(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a unique row key, so that repeated rows stay apart in joins."""
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), name)


def documents(spark, root: str, *columns: str) -> DataFrame:
    """The documents table, or some of its columns."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select(*columns) if columns else docs
