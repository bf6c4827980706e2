"""Near-duplicate documents by MinHash signatures and a Hamming join.

A document is the set of its word shingles.  Its signature holds 40 MinHash
values of 16 bits; two sets of similarity s differ in a share of about 1 - s
of the values.  The join cuts signatures into 8 chunks of 5 values.  Two
signatures that differ in at most 15 values have a chunk with at most one
differing value (pigeonhole), so they share one of the keys made by leaving
out each value of each chunk in turn.  All pairs within that distance meet.
Pairs of similarity 0.8 further apart meet unless every chunk holds two or
more differences, which happens to about 1 in 40,000.

Equal sets are folded into one first.  In a bucket of sets with one key, the
first pass only compares each set with the few that meet most others, so a
group of copies costs a few comparisons per copy.  The second pass looks at the
pairs of a bucket that the links so far leave in different components.  Bounds on
what two sets can have in common, which never rule out a link, leave few of them.
Every link is confirmed on the full shingle sets, and no pair is given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, as_record, corpus_table, named
from genrepulse.llm.components import connected_components

CHUNKS, CHUNK_VALUES = 8, 5
VALUES = CHUNKS * CHUNK_VALUES
#: Four values are packed into a long.
LONGS = VALUES // 4

#: Buckets and :data:`MOST_DIFFERENT` find all pairs from this similarity on.
LEAST_PERCENT = 80

#: Sets per bucket that all others are compared with first.
HUBS = 3

#: A shingle is rare if at most so many of the sets in question have it.
RARE = 8

#: Pairs that differ in more of the 640 bits are not compared in full: at a
#: similarity of 0.8, fewer than one in a hundred million does.
MOST_DIFFERENT = 200

#: Bits of a set's outline, see :func:`outline`.
OUTLINE_BITS = 512
#: Columns that hold an outline, 64 bits each.
OUTLINE = [f"outline_{k}" for k in range(OUTLINE_BITS // 64)]

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, VALUES, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_AT_ONCE = 2048
_WORDS_KEPT = 500_000


class _WordHashes(dict):
    """64-bit hashes of words, kept for words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are split at ASCII white space after lower-casing A-Z.  A text of
    fewer words than a shingle is one shingle; one without words has none.
    """
    tokens = text.encode("utf-8", "replace").lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens))], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    count = len(tokens) - words + 1
    rolled = np.zeros(count, np.uint64)
    for k in range(words):
        rolled = (rolled ^ each[k : k + count]) * _MIX
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of 16 bits, four to a long."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        block = shingles[start : start + _SHINGLES_AT_ONCE]
        np.minimum(least, (_FACTORS[:, None] * block + _OFFSETS[:, None]).min(axis=1), out=least)
    return ((least * _MIX) >> np.uint64(48)).astype("<u2").view("<i8")


def outline(shingles: np.ndarray) -> np.ndarray:
    """For each of ``OUTLINE_BITS`` bits, whether an odd number of shingles falls on it.

    A shingle that two sets share flips the same bit in both, so their outlines
    differ in no more bits than the sets differ in shingles.
    """
    fallen = np.bincount((shingles % np.uint64(OUTLINE_BITS)).astype(np.int64), minlength=OUTLINE_BITS)
    return np.packbits((fallen & 1).astype(np.uint8)).view("<i8")


def _fingerprints(words: int):
    @F.pandas_udf("n long, set_id binary, signature array<long>")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            rows = []
            for shingles in map(shingle_set, texts, repeat(words), repeat(hashes)):
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles)))
            yield pd.DataFrame(rows, columns=["n", "set_id", "signature"])

    return fingerprint


def _shingle_arrays(words: int):
    @F.pandas_udf("shingles array<long>, " + ", ".join(f"{name} long" for name in OUTLINE))
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            sets = [shingle_set(text, words, hashes) for text in texts]
            outlines = np.array([outline(s) for s in sets], np.int64).reshape(-1, len(OUTLINE))
            yield pd.DataFrame(
                {"shingles": [s.view(np.int64) for s in sets], **dict(zip(OUTLINE, outlines.T, strict=True))}
            )

    return shingles


def _value(signature_column: Column, index: int) -> Column:
    """One value of a signature."""
    packed = signature_column[index // 4]
    return F.shiftrightunsigned(packed, 16 * (index % 4)).bitwiseAND(0xFFFF)


def _bucket_keys(signature_column: Column) -> Column:
    """One key for each value left out: the other values of its chunk."""
    return F.array(
        *[
            F.xxhash64(
                F.lit(left_out),
                *[
                    _value(signature_column, k)
                    for k in range(left_out // CHUNK_VALUES * CHUNK_VALUES, (left_out // CHUNK_VALUES + 1) * CHUNK_VALUES)
                    if k != left_out
                ],
            )
            for left_out in range(VALUES)
        ]
    )


def _distance(one: Column, other: Column) -> Column:
    """Number of bits in which two signatures differ; about half of a differing value's."""
    return reduce(Column.__add__, [F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(LONGS)])


def _sizes_allow(one: Column, other: Column, percent: int) -> Column:
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` of every row.

    Two documents are linked if the intersection of their shingle sets holds
    at least ``percent`` hundredths of their union; less than
    :data:`LEAST_PERCENT` is refused.  ``component_id`` is the
    smallest id that links lead to, the row's own included, and ``kept`` marks
    the document of that id.  Documents without words are linked with nothing.
    Rows without an id take part; they are dropped if a linked row has an id,
    and kept if none has.  Rows that repeat an id are judged by their own text.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}: pairs less similar than that may never meet")
    scratch = ScratchTables(docs.sparkSession, "near-duplicates", copied=False)
    prints = scratch.write(
        docs.select(
            named(id).alias("id"), F.xxhash64(named(text)).alias("text_hash"), _fingerprints(words)(named(text)).alias("p")
        ).select("id", "text_hash", "p.*")
    )
    # `rank` stands for a set in joins; `sample` finds one text that has it.
    sets = scratch.write(
        prints.where("n > 0")
        .groupBy("set_id")
        .agg(
            F.min("id").alias("first_id"),
            F.min(F.struct("id", "text_hash")).alias("sample"),
            F.first("n").alias("n"),
            F.first("signature").alias("signature"),
        )
        .withColumn("rank", F.xxhash64("set_id"))
    )

    keyed = sets.select("rank", F.explode(_bucket_keys(F.col("signature"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("others")).where("others > 1")
    members = scratch.write(keyed.join(sizes, "key"))
    # A text that others were copied from meets more sets than its copies do,
    # which may be too far from each other to be linked directly.
    meetings = members.groupBy("rank").agg(F.sum("others").alias("meetings"))
    met = members.select("key", "rank").join(meetings, "rank")
    most_met = Window.partitionBy("key").orderBy(F.desc("meetings"), "rank")
    hubs = met.withColumn("place", F.row_number().over(most_met)).where(F.col("place") <= HUBS)

    # Full sets of all that share a bucket, from one text for each.
    samples = sets.join(meetings.select("rank"), "rank").select(
        "rank", F.col("sample.id").alias("sample_id"), F.col("sample.text_hash").alias("sample_hash")
    ).hint("merge")
    texts = docs.select(named(id).alias("id"), named(text).alias("text"))
    full = scratch.write(
        texts.join(samples, F.col("id").eqNullSafe(F.col("sample_id")) & (F.xxhash64("text") == F.col("sample_hash")))
        .groupBy("rank")
        .agg(F.first("text").alias("text"))
        .select("rank", _shingle_arrays(words)("text").alias("s"))
        .select("rank", "s.*")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of ranks whose full sets are similar enough."""
        common = F.size(F.array_intersect("one", "other"))
        return scratch.write(
            pairs.join(full.select(F.col("rank").alias("a"), F.col("shingles").alias("one")), "a")
            .join(full.select(F.col("rank").alias("b"), F.col("shingles").alias("other")), "b")
            .where(100 * common >= percent * (F.size("one") + F.size("other") - common))
            .select("a", "b")
        )

    def with_sets(pairs: DataFrame) -> DataFrame:
        side = lambda name: sets.select(
            F.col("rank").alias(name), F.col("n").alias(f"n_{name}"), F.col("signature").alias(f"signature_{name}")
        )
        return pairs.join(side("a"), "a").join(side("b"), "b")

    allowed = _sizes_allow(F.col("n_a"), F.col("n_b"), percent) & (
        _distance(F.col("signature_a"), F.col("signature_b")) <= MOST_DIFFERENT
    )
    with_hubs = (
        members.join(hubs.select("key", F.col("rank").alias("hub")), "key")
        .where("rank != hub")
        .select(F.least("rank", "hub").alias("a"), F.greatest("rank", "hub").alias("b"))
        .distinct()
    )
    near_hubs = scratch.write(with_sets(with_hubs).where(allowed).select("a", "b"))
    links = confirmed(near_hubs)
    components = connected_components(links, scratch)

    # What is left: pairs of a bucket whose sets are in different components.
    placed = members.join(components.withColumnRenamed("node", "rank"), "rank", "left").select(
        "key", "rank", F.coalesce("component", "rank").alias("component")
    )
    undecided = (
        placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    )
    open_members = scratch.write(placed.join(undecided.select("key").hint("merge"), "key"))
    # Texts edited in different places have most shingles of their origin in
    # common, but their other shingles are rare.  Two sets can share at most
    # their frequent shingles and those rare ones that they do share.
    holders = (
        full.join(open_members.select("rank").distinct(), "rank")
        .select("rank", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("sets"))
        .where(F.col("sets") <= RARE)
        .hint("merge")
    )
    rare = scratch.write(
        full.join(open_members.select("rank", "component").distinct(), "rank")
        .select("rank", "component", F.explode("shingles").alias("shingle"))
        .join(holders, "shingle")
    )
    counts = rare.groupBy("rank").agg(F.count(F.lit(1)).alias("rare"))
    open_sets = scratch.write(
        open_members.select("rank", "component").distinct().join(sets.select("rank", "n", "signature"), "rank")
        .join(full.select("rank", *OUTLINE), "rank")
        .join(counts, "rank", "left")
        .withColumn("frequent", F.col("n") - F.coalesce("rare", F.lit(0)))
        .drop("rare")
    )

    def pairs_of(rows: DataFrame, key: str, condition: Column) -> DataFrame:
        one, other = rows.alias("one"), rows.alias("other").hint("merge")
        return one.join(
            other,
            (F.col(f"one.{key}") == F.col(f"other.{key}"))
            & (F.col("one.rank") < F.col("other.rank"))
            & (F.col("one.component") != F.col("other.component"))
            & condition,
        ).select(F.col("one.rank").alias("a"), F.col("other.rank").alias("b"))

    def possible(common: Column, one: str, other: str) -> Column:
        return 100 * common >= percent * (F.col(one) + F.col(other) - common)

    # Sets of n and m shingles that are similar enough differ in at most
    # (n + m) * (100 - percent) / (100 + percent) of them.
    different = reduce(
        Column.__add__, [F.bit_count(F.col(f"one.{k}").bitwiseXOR(F.col(f"other.{k}"))) for k in OUTLINE]
    )
    outlines_allow = (100 + percent) * different <= (100 - percent) * (F.col("one.n") + F.col("other.n"))
    # A pair without a common rare shingle: only sets with few rare ones.
    lone = open_sets.where(possible(F.col("frequent"), "n", "frequent"))
    without_rare = pairs_of(
        open_members.drop("component").join(lone.drop("signature"), "rank"),
        "key",
        possible(F.least("one.frequent", "other.frequent"), "one.n", "other.n") & outlines_allow,
    ).distinct()
    without_rare = with_sets(without_rare).where(allowed).select("a", "b")
    # A pair with some: at most RARE sets meet in a shingle.
    with_rare = pairs_of(rare.where("sets > 1"), "shingle", F.lit(True)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    side = lambda name: open_sets.select(
        F.col("rank").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n", "frequent", "signature")]
    )
    with_rare = (
        with_rare.join(side("a"), "a")
        .join(side("b"), "b")
        .where(possible(F.least("frequent_a", "frequent_b") + F.col("shared"), "n_a", "n_b") & allowed)
        .select("a", "b")
    )
    apart = without_rare.union(with_rare).distinct().join(near_hubs, ["a", "b"], "left_anti")
    components = connected_components(links.union(confirmed(scratch.write(apart))), scratch)

    grouped = sets.join(components.withColumnRenamed("node", "rank"), "rank", "left").select(
        "set_id", "first_id", F.coalesce("component", "rank").alias("component")
    )
    first_ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id")).hint("merge")
    found = prints.join(grouped.join(first_ids, "component").select("set_id", "component_id"), "set_id", "left")
    component_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, component_id.isNull()).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one row of each group that :func:`near_duplicates` finds.

    It is the row of the smallest id; of rows that repeat this id, one.  In a
    group without any id, one row of each text stays.
    """
    found = near_duplicates(docs, id, text, words, percent).where("kept")
    group = F.when(F.col("component_id").isNull(), F.col("text_hash"))
    chosen = found.groupBy(F.col(id).alias("id"), group.alias("group")).agg(F.min("text_hash").alias("text_hash")).hint("merge")
    keyed = docs.select(as_record(docs), named(id).alias("row_id"), F.xxhash64(named(text)).alias("row_hash"))
    repeats = Window.partitionBy("row_id", "row_hash").orderBy(F.xxhash64("record"))
    return (
        keyed.join(
            chosen, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left_semi"
        )
        .withColumn("repeat", F.row_number().over(repeats))
        .where("repeat = 1")
        .select("record.*")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), words=4).drop("text_hash")
