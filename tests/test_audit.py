"""Audit reports on small rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from genrepulse import schemas
from genrepulse.operators import audit

NOON = dt.datetime(2026, 3, 1, 12)


def post(post_id: int, fetch_id: int, created_at: dt.datetime = NOON, fetched_at: dt.datetime = NOON):
    return (post_id, fetch_id, 1, created_at, fetched_at, "en", False, "text", None)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_fetch_audit(spark):
    fetches = [
        (1, NOON, "q", 2, "ok", 3),
        (2, NOON, "q", 2, "ok", 2),
        (3, NOON, "q", 2, "failed", None),
    ]
    # Fetch 1 delivers three posts, one of them twice; fetch 2 delivers one.
    posts = [post(10, 1), post(11, 1), post(11, 1), post(12, 1), post(10, 2)]
    got = audit.fetch_audit(
        spark.createDataFrame(fetches, schemas.FETCH_LOG), spark.createDataFrame(posts, schemas.POSTS)
    )
    assert rows(got) == [
        (1, "ok", 2, 3, 4, 3, 1, True, False),
        (2, "ok", 2, 2, 1, 1, 0, False, True),
        (3, "failed", 2, None, 0, 0, 0, False, None),
    ]


def test_late_posts(spark):
    day, second, moment = dt.timedelta(days=1), dt.timedelta(seconds=1), dt.timedelta(milliseconds=400)
    posts = [
        post(1, 1, NOON, NOON + day),
        post(2, 1, NOON, NOON + day + moment),
        post(3, 1, NOON, NOON + day + second),
        post(4, 1, NOON + moment, NOON),
        post(5, 1, NOON + 2 * second + moment, NOON),
        post(6, 1, NOON, NOON),
    ]
    got = audit.late_posts(spark.createDataFrame(posts, schemas.POSTS)).select("post_id", "lag_seconds", "kind")
    assert rows(got) == [(3, 86_401, "late"), (4, 0, "future"), (5, -2, "future")]


def test_count_update_replays(spark):
    later = NOON + dt.timedelta(minutes=1)
    updates = [
        # Delivered once, no copies: not reported.
        ("q", 0, "rock", 1, NOON),
        ("q", 0, "jazz", 1, NOON),
        # Delivered twice with the same totals.
        ("q", 1, "rock", 2, NOON),
        ("q", 1, "rock", 2, later),
        # Delivered once, one row copied twice.
        ("q", 2, "rock", 3, NOON),
        ("q", 2, "rock", 3, NOON),
        ("q", 2, "rock", 3, NOON),
        ("q", 2, "jazz", 4, NOON),
        # Delivered twice with different totals of a word.
        ("r", 1, "rock", 5, NOON),
        ("r", 1, "rock", 6, later),
    ]
    got = audit.count_update_replays(spark.createDataFrame(updates, schemas.COUNT_UPDATES))
    assert rows(got) == [("q", 1, 2, 2, 0, False), ("q", 2, 4, 1, 2, False), ("r", 1, 2, 2, 0, True)]


def test_store_diff(spark):
    stored = spark.createDataFrame([("Rock", 2), ("jazz", 1), ("folk", None), ("pop", 4)], schemas.COUNTS)
    computed = spark.createDataFrame([("rock", 2), ("jazz", 3), ("folk", 1), ("soul", 5)], schemas.COUNTS)
    got = {r["genre"]: (r["stored"], r["computed"], r["status"]) for r in audit.store_diff(stored, computed).collect()}
    assert got == {
        "Rock": (2, 2, "same"),
        "jazz": (1, 3, "changed"),
        "folk": (None, 1, "changed"),
        "pop": (4, None, "stale"),
        "soul": (None, 5, "new"),
    }
