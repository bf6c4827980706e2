"""Audit how far the sources of a language differ in the words they use.

Every source of a language has a smoothed frequency for each of the language's
common terms.  Two sources diverge by the sum over all terms of
``(p - q)^2 / (p + q)``, in integers.

Sources agree on most terms: rare terms have small counts, and many have none.
Counts lie at the leaves of segment trees over term numbers, one tree for each
source, and trees are hash-consed: equal subtrees are one node, in one tree or
in several.  Two trees are compared by walking them together from their roots.
A pair of nodes that turns up again is not walked again, only counted, so what a
comparison costs depends on the different counts, not on the terms.

Terms are dealt to blocks by their hash.  A task builds and compares the trees of
one block, and the values of a pair of sources add up over the blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, corpus_table, named

#: Terms are kept if so many documents of the language have them.
LEAST_DOCUMENTS = 10
#: Frequencies are counted in parts of this number.
SCALE = 1_000_000_000
#: Counts (terms times sources) in a block, which one task holds.
BLOCK_COUNTS = 1 << 18
#: The common terms are broadcast if they take no more; else they are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_LOW = (1 << 32) - 1

# ASCII letters in lower case; other ASCII characters separate terms.
_TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and non-ASCII characters."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _count_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Occurrences and documents of every term of a batch, by language and source."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    found = []
    for text in batch["text"]:
        words = terms(text)
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    group, groups = pd.factorize(pd.MultiIndex.from_frame(batch[["lang", "source"]]))
    document = np.repeat(np.arange(len(found)), list(map(len, found)))
    term = np.concatenate(found)

    pairs, n = np.unique(document << 32 | term, return_counts=True)
    keys, at = np.unique(group[pairs >> 32] << 32 | pairs & _LOW, return_inverse=True)
    vocabulary = np.array([word.decode() for word in numbers] + [""], object)
    return pd.DataFrame(
        {
            "lang": groups.get_level_values(0)[keys >> 32],
            "source": groups.get_level_values(1)[keys >> 32],
            "term": vocabulary[keys & _LOW],
            "n": np.bincount(at, n, len(keys)).astype(np.int64),
            "docs": np.bincount(at, minlength=len(keys)),
        }
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)`` of each part of ``docs`` (``lang``, ``source``, ``text``)."""

    def count_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from (_count_batch(batch) for batch in batches if len(batch))

    return docs.mapInPandas(count_parts, "lang string, source string, term string, n long, docs long")


class CountTrees:
    """Hash-consed segment trees over the rows of a table of counts."""

    def __init__(self, counts: np.ndarray) -> None:
        width = 1 << (counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)  # no count: costs nothing
        padded[:, : counts.shape[1]] = counts
        #: Counts of the leaf nodes, by node number.
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape).astype(np.int64)
        #: Children of the inner nodes, by node number, from the roots down.
        self.levels: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            children, above = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            self.levels.insert(0, children)
            nodes = above.reshape(len(counts), -1).astype(np.int64)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of leaves that rows ``a`` and ``b`` have at one place, and how often."""
        pairs, times = np.array([self.roots[a] << 32 | self.roots[b]]), np.array([1])
        for children in self.levels:
            one, other = children[pairs >> 32], children[pairs & _LOW]
            below = np.concatenate((one >> 32 << 32 | other >> 32, (one & _LOW) << 32 | other & _LOW))
            pairs, at = np.unique(below, return_inverse=True)
            seen = np.zeros(len(pairs), np.int64)
            np.add.at(seen, at, np.concatenate((times, times)))
            times = seen
        return pairs >> 32, pairs & _LOW, times


def _compare_block(counts: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
    """Values of all pairs of sources over the terms of one block."""
    sizes = sizes.sort_values("source", ignore_index=True)
    number, found = pd.factorize(counts["term"])
    table = np.zeros((len(sizes), max(1, len(found))), np.int64)
    table[sizes["source"].searchsorted(counts["source"]), number] = counts["n"]
    if not len(found):
        table -= 1
    # Terms of like counts side by side give equal subtrees.
    trees = CountTrees(table[:, np.argsort(-table.sum(axis=0), kind="stable")])
    exact = trees.leaves.astype(object)
    shares = [
        np.where(trees.leaves < 0, 1, 1 + SCALE * (exact + 2) // max(1, n + 2 * v)).astype(np.int64)
        for n, v in zip(sizes["n"].tolist(), sizes["terms"].tolist())
    ]
    rows = []
    for a in range(len(sizes)):
        for b in range(a + 1, len(sizes)):
            left, right, times = trees.leaf_pairs(a, b)
            p, q = shares[a][left], shares[b][right]
            value = int(((p - q) ** 2 // (p + q) * times).sum())
            rows.append((sizes["lang"][0], sizes["source"][a], sizes["source"][b], value))
    return pd.DataFrame(rows, columns=["lang", "source", "item", "value"])


def _share(n: str, size: str) -> Column:
    return F.expr(f"1 + CAST({n} + 2 AS DECIMAL(20, 0)) * {SCALE} DIV ({size} + 2 * terms)")


def source_divergence(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = 10,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how sources differ, and by which terms.

    In part ``pair`` the items are the other sources of the language, the most
    different first.  In part ``term`` they are the ``top_terms`` terms that the
    source uses more than its language does.  Ties go by item in UTF-8 order.
    A term is kept if ``least_documents`` documents of the language have it;
    counted ``n`` times among ``N`` kept occurrences of ``V`` terms it has
    frequency ``1 + floor(SCALE * (n + 2) / (N + 2 * V))``.

    Null languages and sources count as the empty string.  A source without
    kept terms is compared like any other, and with no kept terms in a language
    every value is 0.  Repeated rows count each time.  The list of sources per
    language has to be small enough for a report on all pairs of them.
    """
    own = docs.select(
        F.coalesce(named(lang), F.lit("")).alias("lang"),
        F.coalesce(named(source), F.lit("")).alias("source"),
        named(text).alias("text"),
    )
    scratch = ScratchTables(docs.sparkSession, "divergence")
    counted = scratch.write(count_terms(own))
    # Most terms are rare and go here, before counts of single sources are joined.
    common = scratch.write(
        counted.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
        .where(F.col("docs") >= least_documents)
        .drop("docs")
    )
    held = common.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    kept = scratch.write(
        counted.join(F.broadcast(common) if held <= BROADCAST_BYTES else common, ["lang", "term"])
        .groupBy("lang", "source", "term", "lang_n")
        .agg(F.sum("n").alias("n"))
    )
    scratch.drop(counted)

    groups = own.select("lang", "source").distinct()
    of_lang = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_size"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = scratch.write(
        groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
    )

    # One block per so many counts; every source is listed in each block of its language.
    most = sizes.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("n")).agg(F.max("n")).first()[0]
    blocks = 1 + (most or 0) // BLOCK_COUNTS
    dealt = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "n")
    every = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
    listed = sizes.select("lang", every, "source", "n", "terms")
    values = (
        dealt.groupBy("lang", "block")
        .cogroup(listed.groupBy("lang", "block"))
        .applyInPandas(_compare_block, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    both_ways = F.expr("inline(array(struct(source, item), struct(item AS source, source AS item)))")
    pairs = values.select("lang", both_ways, "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    p, q = F.col("p"), F.col("q")
    typical = (
        kept.join(sizes.withColumnRenamed("n", "size"), ["lang", "source"])
        .select("lang", "source", "term", _share("n", "size").alias("p"), _share("lang_n", "lang_size").alias("q"))
        .where(p > q)
        .select(
            "lang",
            "source",
            F.lit("term").alias("part"),
            F.col("term").alias("item"),
            F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"),
        )
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ from each other and from their language."""
    return source_divergence(corpus_table(spark, data_dir, "documents"))
