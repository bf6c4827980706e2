"""Counts by day: what is kept, what goes, and who may still read it."""

from __future__ import annotations

import datetime as dt
import os

from genrepulse import schemas
from genrepulse.plans.history import STORED, CountsByDay
from genrepulse.store.history import pinned, published_versions
from genrepulse.store.versioned import read_published

from . import fixtures

DAY = dt.date(2026, 3, 1)


def opened(spark, root):
    return CountsByDay(spark, root, spark.createDataFrame([("ROCK", 50), ("Folk", None)], schemas.COUNTS))


def run(store, after, *texts):
    day = DAY + dt.timedelta(after)
    at = dt.datetime.combine(day, dt.time(12))
    lines = store.spark.createDataFrame([(1, at, text) for text in texts], schemas.FEED_LINES)
    return store.run(day, lines, fixtures.genre_terms(store.spark))


def week(store):
    shown = {}
    for r in store.week().collect():
        shown.setdefault((r.day - DAY).days, {})[r.genre] = r["count"]
    return shown


def test_each_day_shows_the_newest_counts_of_its_end(spark, scratch):
    before, first = {"ROCK": 50, "Folk": None}, {"ROCK": 2, "Folk": None}
    third = {"ROCK": 3, "Folk": None, "jazz": 1}
    assert week(opened(spark, scratch)) == {}
    assert run(opened(spark, scratch), 0, "rock rock", "nothing")
    assert run(opened(spark, scratch), 2, "Rock", "jazz")  # a new process goes on
    expected = {**dict.fromkeys(range(-4, 0), before), 0: first, 1: first, 2: third}
    assert week(opened(spark, scratch)) == expected
    assert not run(opened(spark, scratch), 2, "Rock") and not run(opened(spark, scratch), 0, "Rock")
    assert week(opened(spark, scratch)) == expected


def test_old_versions_go_when_their_last_reader_is_done(spark, scratch):
    store = opened(spark, scratch)
    run(store, 0, "rock")
    with pinned(spark, scratch) as versions:
        reading = read_published(spark, scratch, "counts", STORED, versions[-1])
        run(store, 9, "rock")
        run(store, 16, "rock")  # no day shows the first run any more
        assert versions[-1] not in published_versions(spark, scratch)
        assert {(r.genre, r["count"]) for r in reading.collect()} == {("ROCK", 1), ("Folk", None)}
    run(store, 17, "rock")
    kept = published_versions(spark, scratch)
    assert len(kept) == 3 and store.left_over() == []
    assert sorted(int(name) for name in os.listdir(f"{scratch}/data")) == kept
    assert [week(store)[day]["ROCK"] for day in range(11, 18)] == [2, 2, 2, 2, 2, 3, 4]


def test_versions_of_an_earlier_process_are_listed_not_removed(spark, scratch):
    run(opened(spark, scratch), 0, "rock")
    later = opened(spark, scratch)
    run(later, 20, "rock")
    run(later, 40, "rock")
    assert later.left_over() == [0, (DAY - dt.date(1970, 1, 1)).days]
