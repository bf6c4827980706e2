"""The flagship plan keeps the shape that makes it scale."""

from __future__ import annotations

import os

from genrepulse.plans import counting


def test_flagship_plan_shape(spark, data_root, capsys):
    df = counting.top_genres_described(spark, os.path.join(data_root, "sf0.001"))
    df.explain()
    plan = capsys.readouterr().out
    # Column pruning: the wide annotations column is never read.
    assert "ReadSchema: struct<post_id:bigint,fetch_id:bigint,fetched_at:timestamp_ntz,lang:string," in plan
    assert "annotations" not in plan
    # Repeated deliveries collapse map-side before the one post_id shuffle.
    assert "WindowGroupLimit" in plan
    # Vocabulary and catalog are broadcast; the ranking is a top-k.
    assert plan.count("BroadcastHashJoin") >= 2
    assert "TakeOrderedAndProject" in plan
    # No Python on the row path.
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan
