"""One store for all jobs: each works on what the others wrote, and readers see whole batches only."""

from __future__ import annotations

import glob
from datetime import date

import pytest

from fixtures import names_df, posts_df
from tagpulse.operators import flatten
from tagpulse.plans.ingest import (OCC_COLUMNS, accepted_unique_posts, backfill_day, compact,
                                   ingest_posts, merge_posts)
from tagpulse.sources.store import occurrence_table, stream_batch


def rows(df):
    return sorted((tuple(r) for r in df.select(*OCC_COLUMNS).collect()), key=str)


@pytest.fixture
def posts(spark):
    return posts_df(spark, copies=(2,))


def in_batch(spark, posts, out):
    ingest_posts(posts, names_df(spark), out)


@pytest.mark.parametrize("write", [in_batch])
def test_maintenance_of_any_store(spark, posts, tmp_path, write):
    names, store = names_df(spark), occurrence_table(spark, str(tmp_path))
    write(spark, posts.where("post_id not in (1, 4)"), str(tmp_path))
    merge_posts(store, posts.where("post_id <> 4"), names)
    want = rows(flatten.occurrences(accepted_unique_posts(posts.where("post_id <> 4")), names))
    assert rows(store.read()) == want
    merge_posts(store, posts.where("post_id <> 4"), names)
    assert rows(store.read()) == want

    # The backfilled day gains one post and loses another; other days stay.
    backfill_day(posts.where("post_id <> 2"), names, store, date(2024, 1, 31))
    want = rows(flatten.occurrences(accepted_unique_posts(posts.where("post_id <> 2")), names))
    assert rows(store.read()) == want
    compact(store)
    assert rows(store.read()) == want
    latest = max(store.commits())
    assert {d.split("day=")[1]: len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(
        f"{store.path}/batch_id={latest}/day=*")} == {r[3].date().isoformat(): 1 for r in want}


def test_stream_goes_on_after_compaction(spark, posts, tmp_path):
    names, store = names_df(spark), occurrence_table(spark, str(tmp_path))
    occ = flatten.occurrences(accepted_unique_posts(posts), names)
    store.add(occ.where("post_id < 3"), stream_batch(0))
    compact(store)
    store.add(occ.where("post_id >= 3"), stream_batch(1))
    store.add(occ.where("post_id >= 3"), stream_batch(1))  # repeated after a failure
    assert rows(store.read()) == rows(occ)


def test_uncommitted_batch_is_invisible(spark, posts, tmp_path):
    store = occurrence_table(spark, str(tmp_path))
    assert store.read().count() == 0
    occ = flatten.occurrences(accepted_unique_posts(posts), names_df(spark))
    store.add(occ.where("post_id = 1"))
    occ.selectExpr("*", "to_date(date) day").write.partitionBy("day").parquet(f"{store.path}/batch_id=2")
    assert rows(store.read()) == rows(occ.where("post_id = 1"))
    store.add(occ.where("post_id = 2"))  # takes the place of the broken batch
    assert rows(store.read()) == rows(occ.where("post_id in (1, 2)"))
