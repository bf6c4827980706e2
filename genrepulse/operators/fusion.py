"""Words glued across post boundaries in the line stream.

Posts reached the stream without a delimiter, so the last word of one post
and the first word of the next arrive as one token (``jazzweekend``).  When
one side of such a token is a vocabulary spelling, a genre mention is lost.
A token is reported when it splits into a vocabulary spelling and a rest
that occurs elsewhere in the stream as a token of its own.

Every candidate split is an equi-join: each distinct token yields its
prefixes and suffixes up to the longest vocabulary spelling (a bounded
number per token), joined to the size-checked vocabulary, then the rests are
joined to the distinct tokens.  No token is compared with every spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.operators.joins import bounded_broadcast
from genrepulse.operators.tokens import vocabulary


def fused_words(
    word_counts: DataFrame,
    genre_terms: DataFrame,
) -> DataFrame:
    """``(token, first_part, second_part, genre, occurrences, rest_alone)``
    from ``word_counts`` ``(word, views)``: tokens that are a vocabulary
    spelling glued to another token of the stream, on either side.

    ``rest_alone`` counts how often the other part occurs alone.  An ordinary
    word that happens to hold a spelling has a rare rest beside many
    occurrences of its own; glued words have it the other way round."""
    vocab = vocabulary(genre_terms).filter(F.length("word") > 0)
    longest = vocab.agg(F.max(F.length("word"))).first()[0] or 0
    spellings = bounded_broadcast(vocab.withColumnRenamed("word", "_spelling"))
    tokens = word_counts.select(F.col("word").alias("token"), F.col("views").alias("occurrences")).filter(
        F.length("token") > 1
    )
    n = F.length("token")
    cut = F.explode(F.sequence(F.lit(1), F.least(n - 1, F.lit(longest)))).alias("_cut")
    cuts = tokens.select("token", "occurrences", cut)
    # the spelling first, then the rest
    head = cuts.select(
        "token", "occurrences",
        F.expr("substring(token, 1, _cut)").alias("first_part"),
        F.expr("substring(token, _cut + 1)").alias("second_part"),
    ).join(spellings, F.col("first_part") == F.col("_spelling"), "inner").withColumn("_rest", F.col("second_part"))
    # the rest first, then the spelling
    tail = cuts.select(
        "token", "occurrences",
        F.expr("substring(token, 1, length(token) - _cut)").alias("first_part"),
        F.expr("substring(token, length(token) - _cut + 1)").alias("second_part"),
    ).join(spellings, F.col("second_part") == F.col("_spelling"), "inner").withColumn("_rest", F.col("first_part"))
    standalone = word_counts.select(F.col("word").alias("_rest"), F.col("views").alias("rest_alone"))
    return (
        head.unionByName(tail)
        .join(standalone, "_rest")
        .select("token", "first_part", "second_part", "genre", "occurrences", "rest_alone")
        .distinct()
    )
