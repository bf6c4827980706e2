"""Tables that may not be copied to every executor are joined by a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables


def test_exploded_rows_are_not_broadcast(spark):
    scratch = ScratchTables(spark, "joined", copied=False)
    sets = scratch.write(spark.range(100).select("id", F.array(F.lit(1), F.lit(2)).alias("values")))
    exploded = sets.select("id", F.explode("values").alias("key"))
    per_key = exploded.groupBy("key").agg(F.count(F.lit(1)).alias("others"))
    joined = exploded.join(per_key, "key")
    assert joined.count() == 200
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
