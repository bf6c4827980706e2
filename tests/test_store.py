from __future__ import annotations

import datetime as dt

import pytest

from genrepulse import schemas


def as_dict(df):
    return {r["genre"]: r["count"] for r in df.collect()}


def _updates(spark, rows):
    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(q, b, w, v, t0 + dt.timedelta(minutes=m)) for q, b, w, v, m in rows], schemas.COUNT_UPDATES
    )


def test_jdbc_statements_carry_no_values():
    from genrepulse.store.jdbc import JdbcCountsTable

    table = JdbcCountsTable(url="jdbc:example", target="popular_genres", execute=lambda statements: None)
    merge, record = table.statements()
    assert "popular_genres_staging" in merge and "LOWER(t.genre) = LOWER(s.genre)" in merge
    assert record.startswith("INSERT INTO popular_genres_applied")
    assert "'" not in merge + record
