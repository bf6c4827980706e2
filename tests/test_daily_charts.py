"""Daily charts on made-up posts that are delivered again with another text."""

from __future__ import annotations

import datetime as dt

import pytest

from genrepulse import schemas
from genrepulse.plans import daily
from genrepulse.plans.daily import DailyCharts

from . import fixtures

DAY = dt.date(2026, 3, 1)


def received(spark, day, texts):
    at = dt.datetime.combine(DAY, dt.time(9)) + dt.timedelta(day)
    rows = [(i, 10 + day, 1, at, at, "en", False, text, None) for i, text in texts]
    return DAY + dt.timedelta(day), spark.createDataFrame(rows, schemas.POSTS)


def test_a_new_delivery_takes_back_what_the_old_one_counted(spark, scratch):
    runs = [
        received(spark, 0, [(1, "music rock rock"), (2, "music jazz"), (2, "music jazz")]),
        received(spark, 1, [(1, "music pop"), (3, "music rock")]),
        received(spark, 3, [(2, "nothing to count"), (3, "music rock")]),
    ]
    opened = lambda: DailyCharts(spark, scratch, fixtures.genre_terms(spark), buckets=2)
    for run in runs:
        assert opened().run(*run)
        assert not opened().run(*run)
    assert not opened().run(*runs[0])
    found = sorted((r.run_day.day, r["rank"], r.genre, r["count"]) for r in opened().charts().collect())
    assert found == [(1, 1, "rock", 2), (1, 2, "jazz", 1), (2, 1, "jazz", 1), (2, 2, "pop", 1), (2, 3, "rock", 1), (4, 1, "pop", 1), (4, 2, "rock", 1)]
    assert {tuple(r) for r in opened().counts().collect()} == {("pop", 1), ("rock", 1)}


def test_a_run_that_failed_is_finished_by_the_same_day(spark, scratch, monkeypatch):
    runs = [received(spark, k, [(1, text)]) for k, text in enumerate(["music rock", "music jazz", "music pop"])]
    charts = lambda: DailyCharts(spark, scratch, fixtures.genre_terms(spark), buckets=2)
    charts().run(*runs[0])

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:  # stops after the counts, before the posts
        patch.setattr(daily.BucketedPostsTable, "merge", fail)
        with pytest.raises(OSError):
            charts().run(*runs[1])
    with pytest.raises(ValueError, match="2026-03-02"):
        charts().run(*runs[2])
    assert charts().run(*runs[1]) and charts().run(*runs[2])
    assert {tuple(r) for r in charts().counts().collect()} == {("pop", 1)}
