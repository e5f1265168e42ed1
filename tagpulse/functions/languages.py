"""Language codes to English display names through the shipped code table.

The code table (``language_names``: lower-case ``code`` -> ``name``, legacy
aliases included) is a small dimension.  The lookup is a left join on the
lower-cased code, which Catalyst plans as a broadcast hash join when the
table's size estimate is under the broadcast threshold and as a sort-merge
join otherwise; no size is assumed.  Unknown codes pass through lower-cased,
and a null code gives a null name.  The same expression works on streams
(stream-static join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_language_name(df: DataFrame, names: DataFrame, lang_col: str = "lang",
                       out_col: str = "language") -> DataFrame:
    key = "_lang_key"
    dim = names.select(F.col("code").alias("_lang_code"), F.col("name").alias("_lang_name"))
    joined = (df.withColumn(key, F.lower(F.col(lang_col)))
              .join(dim, F.col(key) == F.col("_lang_code"), "left"))
    return (joined.withColumn(out_col, F.coalesce(F.col("_lang_name"), F.col(key)))
            .drop(key, "_lang_code", "_lang_name"))
