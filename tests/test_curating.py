"""Replayed lines, template accounts and redirects, on made-up rows."""

from __future__ import annotations

import datetime as dt

from genrepulse import schemas
from genrepulse.operators.automation import automated_accounts, human_counts, mentions_by_opening
from genrepulse.operators.redirects import find_redirects
from genrepulse.operators.replays import counts_without_replays

from . import fixtures

AT = dt.datetime(2026, 3, 1, 9)


def minutes(n):
    return AT + dt.timedelta(minutes=n)


def lines(spark, *rows):
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_a_line_counts_once_for_all_its_copies_and_replays(spark):
    received = lines(
        spark,
        (1, AT, "rock jazz"), (1, AT, "rock jazz"),  # a copy
        (1, minutes(10), "rock jazz"), (1, minutes(20), "rock jazz"),  # a replay, and its replay
        (1, minutes(31), "rock jazz"),  # the same words, but new
        (2, minutes(10), "rock jazz"),  # another connection
        (1, minutes(10), "rock  jazz"),  # another line
        (3, None, "pop"), (3, AT, None), (3, AT, ""), (3, AT, "nothing"),
    )
    found = counts_without_replays(received, fixtures.genre_terms(spark)).collect()
    assert {(r.genre, r.counted, r["count"]) for r in found} == {("rock", 7, 4), ("jazz", 7, 4), ("pop", 1, 1)}
    assert counts_without_replays(received.limit(0), fixtures.genre_terms(spark)).isEmpty()


def test_redirects_find_the_page_behind_each_spelling(spark):
    catalog = spark.createDataFrame(
        [("R&B", "x"), ("Hip-Hop", "x"), ("HipHop!!", "x"), ("Rock", None), ("100%25", "x"), ("Électro", "x"), ("&&", "x")], schemas.GENRES
    )
    meant = {
        "R%26B": "R&B", "r&amp;b": "R&B", "R%26amp%3BB": "R&B", "R&amp;amp;B": None,  # one level each
        " hip hop ": "Hip-Hop", "ＲＯＣＫ": "Rock", "rock%zz": None, "rock%FF": None, "elec%74ro": "Électro",
        "10025": "100%25", "!!": None, "": None, "1' OR '1'='1": None, "%72ock": "Rock",
    }
    keys = [*meant, "ROCK", "électro", None]  # the last three need no redirect
    rows = [(i, AT, key, 1) for i, key in enumerate(keys)]
    requests = spark.createDataFrame([*rows, *rows, (99, AT, "R%26B", 2)], schemas.GENRE_REQUESTS)
    found = {r.genre: (r.requests, r.target) for r in find_redirects(requests, catalog).collect()}
    assert found == {key: (2 if key == "R%26B" else 1, target) for key, target in meant.items()}


def test_accounts_that_repeat_an_opening_are_left_out(spark):
    def post(author, text):
        return (author, text)

    template = [post(1, f"listen to music\nnow  rock {i}") for i in range(10)] + [post(1, f"{i} jazz") for i in range(10)]
    varied = [post(2, "listen to music\nnow  rock")] * 9 + [post(2, f"{i} jazz") for i in range(11)]
    few = [post(3, "pop")] * 19
    nobody = [post(None, "pop")] * 30
    posts = spark.createDataFrame(template + varied + few + nobody, "author_id long, text string")
    mentions = mentions_by_opening(posts, fixtures.genre_terms(spark))
    automated = automated_accounts(mentions)
    assert [tuple(r) for r in automated.collect()] == [(1, 20, ["listen", "to", "music", "now", ""], 10)]
    counts = {tuple(r) for r in human_counts(mentions, automated).collect()}
    assert counts == {("rock", 9, 10), ("jazz", 11, 10), ("pop", 49, 0)}
