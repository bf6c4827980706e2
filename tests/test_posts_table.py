"""The posts table keeps every post when its set-up changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from genrepulse import schemas
from genrepulse.operators.counts import genre_trend
from genrepulse.sources.posts import BucketedPostsTable, read_posts_table, start_post_ingest


def posts(spark, ids):
    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, 1, 5, t, t, "en", False, "text", None) for i in ids], schemas.POSTS)


def test_another_number_of_buckets_keeps_all_posts(spark, scratch):
    BucketedPostsTable(spark, scratch, buckets=8).merge(posts(spark, range(400)), 0)
    table = BucketedPostsTable(spark, scratch, buckets=16)
    table.merge(posts(spark, range(400, 403)), 1)
    assert sorted(r.post_id for r in table.read().collect()) == list(range(403))
    table.merge(posts(spark, [5, 500]), 2)
    assert table.read().count() == 404


def test_a_new_checkpoint_adds_new_files(spark, scratch):
    for run, ids in enumerate([(1, 2), (3, 4)]):
        posts(spark, ids).write.parquet(f"{scratch}/landing/{run}")
        start_post_ingest(
            spark, f"{scratch}/landing/{run}", f"{scratch}/posts", f"{scratch}/checkpoint-{run}"
        ).awaitTermination()
    assert sorted(r.post_id for r in read_posts_table(spark, f"{scratch}/posts").collect()) == [1, 2, 3, 4]


def test_trend_compares_with_the_calendar_day_before(spark):
    days = [("rock", 1, 4), ("rock", 2, 6), ("rock", 20, 7), ("pop", 3, 5)]
    daily = spark.createDataFrame([(g, dt.date(2026, 3, d), n) for g, d, n in days], "genre string, day date, count long")
    found = {(r.genre, r.day.day): (r.previous, r.change, r.moving_avg) for r in genre_trend(daily).collect()}
    assert found == {("rock", 1): (0, 4, 4.0), ("rock", 2): (4, 2, 5.0), ("rock", 20): (0, 7, 1.0), ("pop", 3): (0, 5, 5 / 3)}


def test_a_layered_table_writes_only_what_a_merge_brings(spark, scratch):
    opened = lambda: BucketedPostsTable(spark, scratch, buckets=2, layered=True)
    assert opened().merge(posts(spark, range(50)), 0)
    later = posts(spark, [7, 50]).withColumn("fetch_id", F.lit(2).cast("bigint"))
    assert opened().merge(later, 1) and not opened().merge(later, 1)
    assert spark.read.parquet(f"{scratch}/data/1").count() == 2
    assert sorted((r.post_id, r.fetch_id) for r in opened().read().collect()) == [
        (i, 2 if i in (7, 50) else 1) for i in range(51)
    ]
