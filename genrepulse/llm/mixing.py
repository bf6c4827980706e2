"""Mix sources to target weights, measured in words.

Every source gets a budget of words.  Its documents are put in a hash-random
order and taken from the front until the budget is spent, exactly: whole
passes over the source first, then one more pass that ends inside a document.

The order is cut into ranges of the hash, and running sums are kept per range
and then within it, so that a source holding a third of the corpus is spread
over as many tasks as it fills.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import WORD_PATTERN, as_record, corpus_table, named, unpack

#: Rows that one range of the hash order holds on average.
RANGE_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to rows of (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn.
    Together they get ``share`` times the size of all; none gets more than
    ``max_epochs`` times its own size, and what it can't use goes to the
    others by weight.

    A source is full once the words per unit of weight pass its limit per
    weight.  Walking the sources by that limit, each row knows the level that
    the sources from it on would share; the level of the first source that is
    not full is the one that holds.
    """
    if max_epochs < share:
        raise ValueError("the sources can't supply that share: raise max_epochs")
    turn = F.expr("row_number() OVER (ORDER BY source ASC NULLS LAST) - 1") % len(weights)
    weighted = sources.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"),
    )
    levels = weighted.select(
        "*",
        (F.col("most") / F.col("weight")).alias("full_at"),
        F.expr(
            f"(sum(source_size) OVER () * {float(share)}D"
            " - coalesce(sum(most) OVER (ORDER BY most / weight, source"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D))"
            " / sum(weight) OVER (ORDER BY most / weight, source"
            " ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        ).alias("level"),
    )
    holds = F.expr("max(CASE WHEN full_at > level THEN level END) OVER ()")
    return levels.select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("weight") * holds, F.col("most"))).alias("target"),
    )


def mix_sources(
    df: DataFrame,
    source: str,
    size: Column,
    key: list[str],
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """``df`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes of a row, repeats included:
    a multiple of its size, but for the one row per source inside which the
    budget ends.  The sum over a source is its target, rounded down.  ``key``
    names the columns whose hash orders the rows; rows equal in them keep one
    order by their size.  Null sources form one source.  Rows of size 0 are
    never taken.  An empty input gives an empty result.
    """
    origin = F.coalesce(F.concat(F.lit("="), named(source).cast("string")), F.lit("null"))
    order = F.xxhash64(F.lit(seed), *[named(c) for c in key])
    ranges = max(1, math.ceil(df.count() / RANGE_ROWS))
    range_of = F.floor((order / F.lit(2.0**64) + 0.5) * ranges).cast("int")
    keyed = df.select(
        as_record(df),
        origin.alias("origin"),
        order.alias("order"),
        range_of.alias("range"),
        size.cast("long").alias("size"),
    )

    range_sums = df.groupBy(
        origin.alias("origin"), named(source).alias("source"), range_of.alias("range")
    ).agg(F.sum(size.cast("long")).alias("range_size"))
    totals = range_sums.groupBy("origin", "source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals.drop("origin"), weights, share, max_epochs).select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")).alias("origin"),
        "source_size",
        "target",
    )
    starts = range_sums.select(
        "origin",
        "range",
        F.expr("sum(range_size) OVER (PARTITION BY origin ORDER BY range) - range_size").alias("start"),
    ).join(targets, "origin")

    before = F.expr(
        "start + sum(size) OVER (PARTITION BY origin, range ORDER BY order, size"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - size"
    )
    placed = keyed.join(starts, ["origin", "range"]).select("*", before.alias("before"))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor("target") - passes * F.col("source_size")
    last = F.least("size", F.greatest(rest - F.col("before"), F.lit(0)))
    return unpack(
        placed,
        df.columns,
        {
            "size": F.col("size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "taken": (passes * F.col("size") + last).cast("long"),
        },
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mixed_copies(mixed: DataFrame, text: str, whole: bool = False) -> DataFrame:
    """One row for each time that :func:`mix_sources` takes a row.

    The copy inside which a source's budget ends keeps the words up to there.
    With ``whole`` no text is cut: that copy is kept or left out, whichever
    comes nearer the budget.  Columns are those of ``mixed``; ``taken`` becomes
    the words that the budget has for the copy.
    """
    size, taken = F.col("size"), F.col("taken")
    copies = mixed.where(taken > 0).select(
        as_record(mixed), size, taken, F.explode(F.sequence(F.lit(1), F.ceil(taken / size))).alias("copy")
    )
    words = F.least(size, taken - (F.col("copy") - 1) * size)
    full = F.col("record").getField(text)
    return unpack(
        copies.where(2 * words >= size) if whole else copies,
        mixed.columns,
        {text: full if whole else F.when(words < size, first_words(full, words)).otherwise(full), "taken": words},
    ).select(*[named(c) for c in mixed.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half epochs takes."""
    documents = corpus_table(spark, data_dir, "documents")
    mixed = mix_sources(documents, "source", word_count(F.col("text")), key=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
