"""The genre catalog: validation, lookups, listings and the start page.

Catalog keys are unique ignoring case, so every lookup matches the
lower-cased key.  The catalog is a dimension table: it is broadcast after a
size check, and lookups against it never shuffle the (large) probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrepulse.functions.display import NO_DATA, description_fallback
from genrepulse.operators.joins import bounded_broadcast
from genrepulse.operators.ranking import TOP_K, ranked, ranked_genres
from genrepulse.operators.tokens import vocabulary

# Column limits of the catalog and counts tables.
MAX_KEY_LENGTH = 30
MAX_DESCRIPTION_LENGTH = 5000

REASON_NULL_KEY = "null_key"
REASON_KEY_TOO_LONG = "key_too_long"
REASON_DESCRIPTION_TOO_LONG = "description_too_long"
REASON_DUPLICATE_KEY = "duplicate_key"


def validate_catalog(
    genres: DataFrame,
    max_key_length: int = MAX_KEY_LENGTH,
    max_description_length: int = MAX_DESCRIPTION_LENGTH,
) -> DataFrame:
    """``(genre, description, accepted, reason)``, one row per input row.

    The first reason that applies wins: ``null_key``, ``key_too_long``,
    ``description_too_long``, ``duplicate_key`` (another row's key is equal
    after lower-casing; every row of such a group is rejected).  Lengths
    count characters; keys are not trimmed.
    """
    same_key = Window.partitionBy(F.lower(F.col("genre")))
    dup = F.when(F.col("genre").isNotNull(), F.count(F.lit(1)).over(same_key) > 1)
    reason = (
        F.when(F.col("genre").isNull(), F.lit(REASON_NULL_KEY))
        .when(F.length("genre") > max_key_length, F.lit(REASON_KEY_TOO_LONG))
        .when(
            F.coalesce(F.length("description"), F.lit(0)) > max_description_length,
            F.lit(REASON_DESCRIPTION_TOO_LONG),
        )
        .when(dup, F.lit(REASON_DUPLICATE_KEY))
    )
    return genres.select("genre", "description", reason.alias("reason")).select(
        "genre", "description", F.col("reason").isNull().alias("accepted"), "reason"
    )


def valid_catalog(genres: DataFrame) -> DataFrame:
    """``(genre, description)`` of the rows :func:`validate_catalog` accepts."""
    return validate_catalog(genres).filter("accepted").select("genre", "description")


def _keyed(catalog: DataFrame) -> DataFrame:
    """The catalog with its lower-cased key ``_key``, size-checked for broadcast."""
    return bounded_broadcast(
        catalog.select(
            F.lower(F.col("genre")).alias("_key"),
            F.col("genre").alias("_catalog_genre"),
            F.col("description").alias("_description"),
        )
    )


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``(genre)``: every key as stored, in no stated order."""
    return catalog.select("genre")


def catalog_listing(catalog: DataFrame, sep: str = ", ") -> DataFrame:
    """``(listing)``: all keys in code-point order joined by ``sep``; an empty
    catalog gives the empty string.  One row by design, for display."""
    return catalog.agg(
        F.coalesce(F.array_join(F.array_sort(F.collect_list("genre")), sep), F.lit("")).alias(
            "listing"
        )
    )


def describe_genre(catalog: DataFrame, key: str | None = "rock", default: str = NO_DATA) -> DataFrame:
    """``(description)``: one row, the description of ``key`` ignoring case.

    The key is compared as data, never spliced into SQL text, so quotes in
    it have no meaning.  A miss, a null key, or a null or empty description
    gives ``default``.
    """
    matched = catalog.filter(F.lower(F.col("genre")) == F.lower(F.lit(key).cast("string")))
    return matched.agg(F.max("description").alias("_d")).select(
        description_fallback(F.col("_d"), default).alias("description")
    )


def describe(df: DataFrame, catalog: DataFrame, column: str = "genre", default: str = NO_DATA) -> DataFrame:
    """``df`` plus ``description``: the catalog description of ``column``
    ignoring case, or ``default``.  Every row of ``df`` stays."""
    keyed = _keyed(catalog)
    return (
        df.join(keyed, F.lower(F.col(column)) == F.col("_key"), "left")
        .withColumn("description", description_fallback(F.col("_description"), default))
        .drop("_key", "_catalog_genre", "_description")
    )


def describe_ranking(ranking: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(rank, genre, count, description)`` for ranked rows."""
    return describe(ranking, catalog).select("rank", "genre", "count", "description")


def describe_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(request_id, genre, description)``: one answer per request row, the
    key echoed as requested."""
    return describe(requests.select("request_id", "genre"), catalog).select(
        "request_id", "genre", "description"
    )


def description_table(catalog: DataFrame, default: str = NO_DATA) -> DataFrame:
    """``(genre, shown)``: every key with its description or ``default``."""
    return catalog.select("genre", description_fallback(F.col("description"), default).alias("shown"))


def overview_report(counts: DataFrame, catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(section, position, genre, count)``: the start page as one table.

    Section ``top`` holds the ranking, section ``all`` every catalog key in
    code-point order with a null count.
    """
    top = ranked_genres(counts, k).select(
        F.lit("top").alias("section"), F.col("rank").alias("position"), "genre", "count"
    )
    order = Window.orderBy(F.col("genre").asc())
    every = catalog.select(
        F.lit("all").alias("section"),
        F.row_number().over(order).cast("bigint").alias("position"),
        "genre",
        F.lit(None).cast("bigint").alias("count"),
    )
    return top.unionByName(every)


def catalog_gaps(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre, count)``: counted genres no catalog key equals ignoring case."""
    keyed = _keyed(catalog)
    return counts.join(keyed, F.lower(F.col("genre")) == F.col("_key"), "left_anti").select(
        "genre", "count"
    )


def vocabulary_check(genre_terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(word, genre, issue)``: vocabulary entries that can never be counted
    or that lead nowhere.

    ``has_space``: the word holds U+0020, so no single-space piece equals it.
    ``edge_space``: it starts or ends with white space.  ``no_catalog``: its
    resolved genre equals no catalog key ignoring case.  ``same_lower``:
    another word with the same lower-cased form resolves to another genre.
    """
    vocab = vocabulary(genre_terms)
    keyed = _keyed(catalog)
    same_lower = Window.partitionBy(F.lower(F.col("word")))
    flagged = (
        vocab.join(keyed, F.lower(F.col("genre")) == F.col("_key"), "left")
        .withColumn("_genres", F.size(F.collect_set("genre").over(same_lower)))
        .select(
            "word",
            "genre",
            F.array(
                F.when(F.col("word").contains(" "), F.lit("has_space")),
                F.when(F.col("word").rlike(r"^\p{IsWhite_Space}|\p{IsWhite_Space}$"), F.lit("edge_space")),
                F.when(F.col("_key").isNull(), F.lit("no_catalog")),
                F.when(F.col("_genres") > 1, F.lit("same_lower")),
            ).alias("_issues"),
        )
    )
    return flagged.select("word", "genre", F.explode("_issues").alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def request_key_stats(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre, requests, clients, found)`` per requested key as spelled.

    Requests are aggregated first, so the catalog lookup runs once per
    distinct key rather than once per request.
    """
    per_key = requests.groupBy("genre").agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("client_id").alias("clients"),
    )
    keyed = _keyed(catalog)
    return per_key.join(keyed, F.lower(F.col("genre")) == F.col("_key"), "left").select(
        "genre", "requests", "clients", F.col("_key").isNotNull().alias("found")
    )


def top_requested_genres(requests: DataFrame, catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(rank, genre, requests)``: the ``k`` catalog keys requested most.

    Copies of a request share its id and key, so distinct ids are counted per
    key as spelled (a partial aggregate absorbs a hot key), then the spellings
    are folded onto the catalog key.
    """
    per_spelling = requests.groupBy("genre").agg(F.countDistinct("request_id").alias("n"))
    keyed = _keyed(catalog)
    per_key = (
        per_spelling.join(keyed, F.lower(F.col("genre")) == F.col("_key"), "inner")
        .groupBy(F.col("_catalog_genre").alias("genre"))
        .agg(F.sum("n").cast("bigint").alias("requests"))
    )
    return ranked(per_key, k, "requests", "genre")


def requests_per_day(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre, day, count)``: distinct requests per catalog key and day of
    request; copied log rows share a request id and count once."""
    keyed = _keyed(catalog)
    return (
        requests.join(keyed, F.lower(F.col("genre")) == F.col("_key"), "inner")
        .groupBy(F.col("_catalog_genre").alias("genre"), F.to_date("requested_at").alias("day"))
        .agg(F.countDistinct("request_id").alias("count"))
    )
