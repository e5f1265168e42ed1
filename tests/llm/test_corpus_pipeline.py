"""The corpus pipeline from documents to pieces, on a small table with odd rows."""

import random

from corpus_pipeline import STAGES, run


def test_all_stages(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("aeinrstdlo", k=rng.randrange(2, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60, 200))), "en", "ab"[i % 2], 0)
            for i in range(120)]
    rows += [(200, rows[3][1], "en", "a", 1), (201, None, None, None, None), (202, "", "en", "b", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = run(spark, str(tmp_path))
    ids = {r.doc_id for r in found.collect()}
    assert 60 < len(ids) <= 120 and not ids & {200, 201, 202}
    assert found.where("not decodes").count() == 0
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
