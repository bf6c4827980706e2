"""Replay a request log against a cache whose entries expire.

An entry is stored by a request that finds a description in the catalog, and
answers requests for the same spelling until its lifetime is over; then the next
request stores it anew.  Which requests store an entry depends on the one before,
but not on a walk through the whole log:

- a request with no other one for its key in the lifetime before it is sure to
  find no entry, so it starts a chain;
- from a stored entry, the next one is the first request a lifetime later.

Times are cut into slots of one lifetime, so both are found from neighbouring
slots alone.  The chains are then followed by joins that double the step each
time.  A key that is asked for all the time is spread over its slots like many
small keys, and a chain of n entries takes about log n joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrepulse.functions.time import wall_clock_as_utc
from genrepulse.operators.joins import bounded_broadcast

LIFETIME_SECONDS = 30


def _in_slots(times: DataFrame, lifetime: int, offsets: list[int]) -> DataFrame:
    """``times`` with the ``slot`` of each, repeated for slots at these ``offsets``."""
    slot = F.floor(F.col("at") / lifetime).cast("bigint")
    shift = F.explode(F.array(*[F.lit(n).cast("bigint") for n in offsets])).alias("shift")
    return times.select("key", "at", shift).withColumn("slot", slot + F.col("shift"))


def chain_starts(times: DataFrame, lifetime: int) -> DataFrame:
    """Rows of ``times`` (``key``, ``at``, all different) with none in the lifetime before."""
    before = F.lag("at").over(Window.partitionBy("key", "slot").orderBy("at"))
    near = _in_slots(times, lifetime, [0, 1]).withColumn("before", before)
    lone = F.col("before").isNull() | (F.col("at") - F.col("before") >= lifetime)
    return near.where((F.col("shift") == 0) & lone).select("key", "at")


def next_stores(times: DataFrame, lifetime: int) -> DataFrame:
    """``(key, at, next)``: the first time a lifetime or more after each.

    Times more than two slots ahead are left out: they start chains of their own.
    """
    asked = _in_slots(times, lifetime, [0]).select("key", "slot", "at", (F.col("at") + lifetime).alias("value"))
    ahead = _in_slots(times, lifetime, [-1, -2]).select("key", "slot", F.lit(None).cast("bigint").alias("at"), F.col("at").alias("value"))
    # From the latest down; at equal values the time itself comes before the question.
    latest_first = Window.partitionBy("key", "slot").orderBy(F.desc("value"), F.col("at").asc_nulls_first())
    candidate = F.when(F.col("at").isNull(), F.col("value"))
    return (
        asked.unionByName(ahead)
        .withColumn("next", F.min(candidate).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("at").isNotNull() & F.col("next").isNotNull())
        .select("key", "at", "next")
    )


def stored_entries(times: DataFrame, lifetime: int) -> DataFrame:
    """The rows of ``times`` (``key``, ``at``, all different) that store an entry."""
    stored = chain_starts(times, lifetime).checkpoint()
    steps = next_stores(times, lifetime)
    steps = steps.join(stored.withColumnRenamed("at", "next"), ["key", "next"], "left_anti").checkpoint()
    while not steps.isEmpty():
        reached = stored.join(steps, ["key", "at"]).select("key", F.col("next").alias("at"))
        stored = stored.union(reached).distinct().checkpoint()
        onward = steps.select("key", F.col("at").alias("next"), F.col("next").alias("further"))
        steps = steps.join(onward, ["key", "next"]).select("key", "at", F.col("further").alias("next")).checkpoint()
    return stored


def replay_description_cache(
    requests: DataFrame, catalog: DataFrame, lifetime_seconds: int = LIFETIME_SECONDS
) -> DataFrame:
    """``(request_id, genre, source)``: whether ``cache`` or ``database`` answers.

    Each request counts once.  Entries are kept by the genre exactly as spelled,
    while the catalog is looked up ignoring case.  Only a description that is
    neither null nor empty is stored, so requests for unknown keys always reach
    the database.
    """
    described = catalog.where(F.col("description") != "").select(F.lower("genre").alias("described")).distinct()
    once = (
        requests.select("request_id", "genre", F.unix_micros(wall_clock_as_utc(F.col("requested_at"))).alias("at"))
        .dropDuplicates(["request_id"])
        .join(bounded_broadcast(described), F.lower("genre") == F.col("described"), "left")
        .checkpoint()
    )
    # The first request of an instant stores the entry, and the others find it.
    times = (
        once.where(F.col("described").isNotNull())
        .groupBy(F.col("genre").alias("key"), "at")
        .agg(F.min("request_id").alias("request_id"))
        .checkpoint()
    )
    storing = stored_entries(times.select("key", "at"), lifetime_seconds * 1_000_000).join(times, ["key", "at"])
    answered = once.join(storing.select("request_id", F.lit(True).alias("stores")), "request_id", "left")
    from_cache = F.col("described").isNotNull() & F.col("stores").isNull()
    return answered.select("request_id", "genre", F.when(from_cache, "cache").otherwise("database").alias("source"))
