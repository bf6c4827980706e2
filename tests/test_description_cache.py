"""The cache replay against a walk through the log, request by request."""

from __future__ import annotations

import datetime as dt
import random

from genrepulse import schemas
from genrepulse.operators.catalog import valid_catalog
from genrepulse.operators.description_cache import replay_description_cache
from genrepulse.plans import cataloging
from genrepulse.sources import tables

# Made-up catalog: one key without text, one with blanks only.
CATALOG = [("Rock", "Loud."), ("Pop", ""), ("Jazz", " "), ("Soul", None)]


def walk(requests, catalog, lifetime=30):
    """{request_id: source}"""
    described = {genre.lower() for genre, text in catalog if text}
    stored, answers = {}, {}
    for request_id, at, genre, *_ in sorted(set(requests), key=lambda r: (r[1], r[0])):
        if genre in stored and at - stored[genre] < dt.timedelta(seconds=lifetime):
            answers[request_id] = "cache"
            continue
        answers[request_id] = "database"
        if genre is not None and genre.lower() in described:
            stored[genre] = at
    return answers


def test_replay_equals_a_walk_through_the_log(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1, 23, 59)
    steps = [0, 1, 5, 29.999999, 30, 30.000001, 31, 60, 95]
    requests, at = [], start
    for k in range(3000):  # one key is asked for without a pause
        at += dt.timedelta(seconds=rng.choice(steps[:4] if k % 500 else steps))
        requests.append((k, at, "rock", 1))
    for genre in ["Rock", "ROCK", "pop", "Jazz", "soul", "unknown", None, ""]:
        at = start
        for k in range(60):
            at += dt.timedelta(seconds=rng.choice(steps))
            requests.append((len(requests), at, genre, 2))
    rng.shuffle(requests)
    log = spark.createDataFrame(requests + requests[:50], schemas.GENRE_REQUESTS)
    replay = replay_description_cache(log, spark.createDataFrame(CATALOG, schemas.GENRES))
    rows = replay.collect()
    assert len(rows) == len(requests)
    assert {r.request_id: r.source for r in rows} == walk(requests, CATALOG)
    assert {r.request_id: r.genre for r in rows} == {r[0]: r[2] for r in requests}
    assert replay_description_cache(log.limit(0), spark.createDataFrame(CATALOG, schemas.GENRES)).isEmpty()


def test_replay_of_the_logged_requests(spark, data_root):
    folder = f"{data_root}/odd"
    requests = [tuple(r) for r in tables.genre_requests(spark, folder).collect()]
    catalog = [tuple(r) for r in valid_catalog(tables.genres(spark, folder)).select("genre", "description").collect()]
    replay = cataloging.description_cache_replay(spark, folder)
    assert {r.request_id: r.source for r in replay.collect()} == walk(requests, catalog)
