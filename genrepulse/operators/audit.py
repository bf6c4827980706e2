"""Data-quality reports over fetches, posts, count-sink rows and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.functions.text import strip_non_word_edges
from genrepulse.operators.joins import bounded_broadcast
from genrepulse.operators.tokens import vocabulary

LATE_AFTER_SECONDS = 86_400


def fetch_audit(fetch_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per fetch: delivered rows and distinct posts against the cap and the
    count the service reported.

    Posts are aggregated per fetch first (partial aggregation), then joined
    to the fetch log; fetches with no rows get zeros.
    """
    delivered = posts.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("post_id").alias("posts")
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    n_posts = F.coalesce(F.col("posts"), F.lit(0)).cast("bigint")
    return fetch_log.join(delivered, "fetch_id", "left").select(
        "fetch_id",
        "status",
        "max_results",
        "reported_count",
        rows.alias("rows"),
        n_posts.alias("posts"),
        (rows - n_posts).alias("copies"),
        (n_posts > F.col("max_results")).alias("over_cap"),
        F.when(F.col("reported_count").isNotNull(), F.col("reported_count") != n_posts).alias(
            "mismatch"
        ),
    )


def search_precision(posts: DataFrame, condition) -> DataFrame:
    """``(fetch_id, posts, matching, precision)``: per fetch, the distinct posts
    it delivered and how many of them pass ``condition`` on their own row, to
    check the remote search against the clauses it was asked for.

    Copies of a delivery are folded first; ``max`` of the per-row flag makes
    a post count as matching when any of its copies in the fetch matches.
    """
    per_post = posts.groupBy("fetch_id", "post_id").agg(
        F.max(F.coalesce(condition, F.lit(False)).cast("int")).alias("_matches")
    )
    return per_post.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_matches").cast("bigint").alias("matching")
    ).withColumn("precision", F.col("matching") / F.col("posts"))


def late_posts(posts: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Posts created after they were fetched (``future``) or fetched more than
    ``late_after_seconds`` after creation (``late``)."""
    # Integral division of the microsecond difference truncates toward zero.
    lag_seconds = F.expr("timestampdiff(MICROSECOND, created_at, fetched_at) div 1000000")
    kind = F.when(F.col("created_at") > F.col("fetched_at"), F.lit("future")).when(
        F.col("lag_seconds") > late_after_seconds, F.lit("late")
    )
    return (
        posts.select("post_id", "created_at", "fetched_at", lag_seconds.alias("lag_seconds"))
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
    )


def count_update_replays(updates: DataFrame) -> DataFrame:
    """Micro-batches a count sink received more than once, or with copied rows.

    Per ``(query_id, batch_id)``: ``rows``, ``deliveries`` (distinct
    ``emitted_at``), ``copies`` (rows minus distinct rows) and
    ``conflicting`` (a word with two different views).  Every step is a
    keyed aggregate; no batch is gathered into one list.
    """
    pair = ["query_id", "batch_id"]
    distinct_rows = updates.groupBy(*pair, "word", "views", "emitted_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_word = distinct_rows.groupBy(*pair, "word").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("views").alias("views_values"),
    )
    per_pair = per_word.groupBy(*pair).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.max("views_values") > 1).alias("conflicting"),
    )
    deliveries = (
        updates.select(*pair, "emitted_at")
        .distinct()
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    return (
        per_pair.join(deliveries, pair, "inner")
        .select(
            *pair,
            "rows",
            "deliveries",
            (F.col("rows") - F.col("distinct_rows")).alias("copies"),
            "conflicting",
        )
        .filter((F.col("deliveries") > 1) | (F.col("copies") > 0))
    )


def search_without_mentions(searched: DataFrame, accepted: DataFrame) -> DataFrame:
    """``(post_id, text)`` of searched posts with no accepted word."""
    counted = accepted.select("post_id").distinct()
    return searched.join(counted, "post_id", "left_anti").select("post_id", "text")


def unmatched_spellings(words: DataFrame, genre_terms: DataFrame) -> DataFrame:
    """``(token, genre, occurrences)``: rejected tokens that still look like a
    vocabulary word once edge punctuation is stripped and case folded.

    Words are counted first, so the spelling checks run once per distinct
    token, against two small, size-checked views of the vocabulary.
    """
    vocab = vocabulary(genre_terms)
    exact = bounded_broadcast(vocab.select("word"))
    folded = bounded_broadcast(
        vocab.groupBy(F.lower(F.col("word")).alias("_folded")).agg(F.min("genre").alias("genre"))
    )
    counted = words.groupBy(F.col("word").alias("token")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    rejected = counted.join(exact, counted["token"] == exact["word"], "left_anti")
    return rejected.join(
        folded, F.lower(strip_non_word_edges(F.col("token"))) == F.col("_folded"), "inner"
    ).select("token", "genre", "occurrences")


def store_diff(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """``(genre, stored, computed, status)``: stored counts reconciled with
    recomputed ones, keys matched ignoring case.

    ``same``: both present and equal; ``changed``: both keys exist but the
    counts differ or the stored count is null; ``new``: computed only;
    ``stale``: stored only.
    """
    s = stored.select(
        F.lower(F.col("genre")).alias("_k"), F.col("genre").alias("_s_genre"), F.col("count").alias("stored")
    )
    c = computed.select(
        F.lower(F.col("genre")).alias("_k"), F.col("genre").alias("_c_genre"), F.col("count").alias("computed")
    )
    joined = s.join(c, "_k", "full_outer")
    status = (
        F.when(F.col("_c_genre").isNull(), F.lit("stale"))
        .when(F.col("_s_genre").isNull(), F.lit("new"))
        .when(F.col("stored") == F.col("computed"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col("_s_genre"), F.col("_c_genre")).alias("genre"),
        "stored",
        "computed",
        status.alias("status"),
    )
