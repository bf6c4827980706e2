"""The running service: stopped, started again, and read by others."""

from __future__ import annotations

import datetime as dt

import pytest

from genrepulse import schemas
from genrepulse.plans.serving import current_genre_ranking, live_genre_ranking, start_live_ranking
from genrepulse.store.versioned import read_published

from . import fixtures


def land(spark, scratch, name, lines):
    at = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame([(1, at, line) for line in lines], schemas.FEED_LINES)
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")


@pytest.fixture
def data_dir(spark, scratch):
    fixtures.genre_terms(spark).write.parquet(f"{scratch}/genre_terms.parquet")
    fixtures.catalog_rows(spark).write.parquet(f"{scratch}/genres.parquet")
    held = [("ROCK", 50), ("folk", 2), ("soul", None)]
    spark.createDataFrame(held, schemas.COUNTS).write.parquet(f"{scratch}/popular_genres.parquet")
    return scratch


def test_ranking_after_stops_and_restarts(spark, data_dir):
    # Made-up lines, landing while the service runs and while it doesn't.
    parts = [["rock jazz rock"], ["jazz", "jazz Rock"], ["none"], ["pop"]]
    work, landed = f"{data_dir}/work", f"{data_dir}/landed"
    land(spark, data_dir, "landed", parts[0])
    for part in parts[1:3]:
        query = start_live_ranking(spark, data_dir, work, landed)
        query.processAllAvailable()
        land(spark, data_dir, "landed", part)
        query.processAllAvailable()
        query.stop()
    land(spark, data_dir, "landed", parts[3])
    ranking = live_genre_ranking(spark, data_dir, work, landed)
    rows = [tuple(r) for r in ranking.orderBy("rank").collect()]
    assert rows == [
        (1, "ROCK", 3, "About Rock"),
        (2, "jazz", 3, "About Jazz"),
        (3, "folk", 2, "No data found"),
        (4, "pop", 1, "About Pop"),
        (5, "soul", None, "No data found"),
    ]
    other = spark.newSession()
    assert [tuple(r) for r in current_genre_ranking(other, data_dir, work).orderBy("rank").collect()] == rows
    published = read_published(other, f"{work}/ranking", "ranking", ranking.schema)
    assert [tuple(r) for r in published.orderBy("rank").collect()] == rows
    at_once = live_genre_ranking(spark, data_dir, landed=landed)
    assert [tuple(r) for r in at_once.orderBy("rank").collect()] == rows
