"""Approximate statistics in one bounded-memory pass.

Distinct counts use Spark's HyperLogLog++ aggregate, quantiles its
Greenwald-Khanna summary and heavy hitters its frequent-items sketch, all of
them mergeable partial aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Heavy hitters: report words above SUPPORT of all words; the sketch tracks up
# to COUNTERS words.
HEAVY_HITTER_SUPPORT = 0.001
HEAVY_HITTER_COUNTERS = 100_000


def approx_distinct(df: DataFrame, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row with the estimated number of distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(f"distinct_{column}s"))


def approx_posts_per_genre(accepted: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(genre, posts)``: estimated distinct posts per genre."""
    return accepted.groupBy("genre").agg(
        F.approx_count_distinct("post_id", rsd).cast("bigint").alias("posts")
    )


def approx_length_quantiles(
    posts: DataFrame,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``(quantile, length)``: approximate quantiles of text length in
    characters over posts with text; each length occurs in the data."""
    lengths = posts.filter(F.col("text").isNotNull()).select(
        F.length("text").cast("bigint").alias("length")
    )
    summary = lengths.agg(
        F.percentile_approx("length", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("length"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.length").cast("bigint").alias("length")
    )


def approx_top_words(
    words: DataFrame,
    support: float = HEAVY_HITTER_SUPPORT,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """``(word, views)``: heavy hitters with estimated counts.

    Words are reported when their estimate reaches three quarters of
    ``support``.  With an estimate off by less than a quarter of it, every word
    with at least ``support`` of all words is reported and none below half of
    it.  No more than 2 / ``support`` words can reach half the support, so
    asking the sketch for that many leaves none out.
    """
    most = min(counters, math.ceil(2 / support))
    summary = words.agg(
        F.expr(f"approx_top_k(word, {most}, {counters})").alias("top"), F.count("word").alias("total")
    )
    return (
        summary.select(F.explode("top").alias("top"), "total")
        .where(F.col("top.count") >= F.lit(0.75 * support) * F.col("total"))
        .select(F.col("top.item").alias("word"), F.col("top.count").cast("bigint").alias("views"))
    )
