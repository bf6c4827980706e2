"""Words that are typical of a genre, to extend the counting vocabulary.

The search service's own annotations say which posts are about a genre.  A word
is scored by how much more often than by chance it stands in them: the
log-likelihood ratio of the four cells "with or without the word" by "with or
without the genre".  The other three cells follow from three totals, so only
pairs of word and genre that occur are ever counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrepulse.functions.text import split_lines, split_words
from genrepulse.operators.joins import bounded_broadcast

SUGGESTIONS = 10


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """``o * ln(o / e)`` of one cell, 0 if it is empty."""
    o = observed.cast("double")
    return F.when(observed > 0, o * F.ln(o * total / (row.cast("double") * column))).otherwise(0.0)


def association_score(both: Column, word: Column, entity: Column, total: Column) -> Column:
    """Log-likelihood ratio of a word and an entity from their numbers of posts."""
    return 2 * (
        _cell(both, word, entity, total)
        + _cell(word - both, word, total - entity, total)
        + _cell(entity - both, total - word, entity, total)
        + _cell(total - word - entity + both, total - word, total - entity, total)
    )


def typical_words(labelled: DataFrame, genre_terms: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``(entity, rank, word, posts, score)``: per label the ``k`` most typical new words.

    ``labelled`` has one row per post (``text``, ``label``).  A word counts once
    per post, must be more frequent in the label's posts than in all, and must not
    be in the vocabulary.  Give a table that is cheap to read twice.
    """
    words = F.array_distinct(F.flatten(F.transform(split_lines(F.col("text")), lambda line: split_words(line))))
    together = (
        labelled.select(F.col("label").alias("entity"), F.explode(words).alias("word"))
        .groupBy("entity", "word")
        .agg(F.count(F.lit(1)).alias("posts"))
        .checkpoint()
    )
    per_word = together.groupBy("word").agg(F.sum("posts").alias("word_posts"))
    per_entity = labelled.groupBy(F.col("label").alias("entity")).agg(F.count(F.lit(1)).alias("entity_posts")).checkpoint()
    total = F.lit(per_entity.agg(F.sum("entity_posts")).first()[0] or 0)

    both, word, entity = F.col("posts"), F.col("word_posts"), F.col("entity_posts")
    best = Window.partitionBy("entity").orderBy(F.desc("score"), "word")
    return (
        together.join(per_word, "word")
        .join(bounded_broadcast(per_entity), "entity")
        .where(both * total > word * entity)
        .join(bounded_broadcast(genre_terms.select("word").where("word IS NOT NULL")), "word", "left_anti")
        .withColumn("score", F.round(association_score(both, word, entity, total), 6))
        .withColumn("rank", F.row_number().over(best).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("entity", "rank", "word", "posts", "score")
    )
