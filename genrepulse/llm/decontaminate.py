"""Find benchmark passages in a corpus with a positional inverted index.

The index is partitioned by document: it holds, for every document, the benchmark
terms that occur there and their positions.  A passage is looked up from its
rarest terms: every window of an item picks the words that the whole corpus has
least often, so many that two of them are left after any change that a match
allows.  A posting at position p of a word at position q of an item puts the
item's start at p - q; where two rare words put it at the same place, the
passage is compared there word by word.

A document's postings meet in the task that holds them, so only matches cross
the network.  The corpus is never broadcast or gathered.  The benchmark is
broadcast in parts of about ``PART_CHARS`` characters, and each part has its own
index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from genrepulse.llm.common import ScratchTables, as_record, corpus_table, named, unpack

#: Characters of benchmark text handled at a time; every task holds them.
PART_CHARS = 16 << 20
#: Possible places of items that a task holds at a time.
PLACES_AT_ONCE = 4 << 20

MATCHES = "array<struct<item: string, start: int, end: int, item_start: int, exact: boolean>>"

# Letters A-Z become lower case; ASCII characters other than letters and
# digits become spaces; bytes of other characters stay.
_WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in (ord(chr(c).lower()) if c < 128 else c for c in range(256))
)


def phrase_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def _term_ids(text: str | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    words = phrase_words(text)
    return np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words))


def _runs(equal: np.ndarray) -> np.ndarray:
    """(start, end) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).view(np.int8)))
    return edges.reshape(-1, 2)


class _Part:
    """A part of the benchmark: its items as arrays of term numbers from 1."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        self.ids = ids
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.items = [
            np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in phrase_words(t)], np.int32)
            for t in texts
        ]

    def rare_words(self, counts: np.ndarray, near: int) -> list[tuple[int, int, int, int]]:
        """(term, item, position, words needed) of the rarest words of all windows.

        Words that the corpus doesn't have come last: a proximity match can do
        without them.  However a match of ``near`` words in place differs from
        its window, the words needed are among those that stand there.
        """
        counts = np.where(counts == 0, np.iinfo(np.int64).max, counts)
        found = []
        for number, item in enumerate(self.items):
            width = min(self.window, len(item))
            if not width:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(counts[item], width)
            in_place = min(near, width)
            needed = min(2, in_place)
            picked = width - in_place + needed
            rarest = np.argsort(windows, axis=1, kind="stable")[:, :picked] + np.arange(len(windows))[:, None]
            found += [(int(item[at]), number, int(at), needed) for at in np.unique(rarest)]
        return found

    def compare(self, document: np.ndarray, number: int, start: int, near: int) -> list[tuple]:
        """Matches of an item laid on a document from ``start`` (maybe negative)."""
        item = self.items[number]
        first, last = max(0, -start), min(len(item), len(document) - start)
        width = min(self.window, len(item))
        if last - first < width:
            return []
        equal = document[start + first : start + last] == item[first:last]
        if np.count_nonzero(equal) < min(near, width):
            return []
        exact = [(a, b, True) for a, b in _runs(equal) if b - a >= width]
        in_place = np.convolve(equal, np.ones(width, np.int32), "valid")
        loose = [(a, b + width - 1, False) for a, b in _runs(in_place >= min(near, width))]
        loose = [x for x in loose if not any(a <= x[0] and x[1] <= b for a, b, _ in exact)]
        return [(self.ids[number], start + first + a, start + first + b, first + a, kind) for a, b, kind in exact + loose]


def _store_index(docs: DataFrame, shared: Broadcast, scratch: ScratchTables) -> DataFrame:
    """The postings of each document: its terms, how often each occurs, and where."""

    def list_postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value.vocabulary
        for batch in batches:
            rows = []
            for doc, value in zip(batch["doc"], batch["text"]):
                ids = _term_ids(value, vocabulary)
                at = np.flatnonzero(ids).astype(np.int32)
                order = np.argsort(ids[at], kind="stable")
                terms, times = np.unique(ids[at], return_counts=True)
                if len(at):
                    rows.append((doc, len(ids), terms, times.astype(np.int32), at[order]))
            yield pd.DataFrame(rows, columns=["doc", "n_words", "terms", "times", "positions"])

    return scratch.write(
        docs.mapInPandas(
            list_postings, "doc long, n_words int, terms array<int>, times array<int>, positions array<int>"
        )
    )


def _count_terms(index: DataFrame, terms: int) -> np.ndarray:
    """Occurrences of every term of a part in the corpus, by term number."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms + 1, np.int64)
        for batch in batches:
            for found, times in zip(batch["terms"], batch["times"]):
                total[found] += times
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": used, "n": total[used]})

    counted = index.select("terms", "times").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(terms + 1, np.int64)
    for row in counted.toLocalIterator():  # at most one row for each term of the part
        counts[row.term] = row.n
    return counts


class _Lookups:
    """The rare words of a part's items, by term."""

    def __init__(self, rare: list[tuple[int, int, int, int]], terms: int) -> None:
        table = np.array(sorted(rare), np.int64).reshape(-1, 4)
        self.term, self.item, self.position, self.needed = table.T
        #: Lookups of each term, and where the first of them stands.
        self.times = np.bincount(self.term, minlength=terms + 1)
        self.first = np.cumsum(self.times) - self.times

    def _halves(self) -> tuple[_Lookups, _Lookups]:
        """The lookups of the lower and those of the higher item numbers."""
        rare = np.stack((self.term, self.item, self.position, self.needed), axis=1)
        low = self.item < (self.item.min() + self.item.max() + 1) // 2
        return tuple(_Lookups(rare[own].tolist(), len(self.times) - 1) for own in (low, ~low))

    def places(self, terms: np.ndarray, positions: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, start) where as many rare words as needed put an item of the part.

        ``terms`` has the term at each of the ``positions``.  Where places of all
        items would be too many at a time, half of the items are taken after the other.
        """
        here = self.times[terms]
        ends = np.cumsum(here)
        if not len(ends) or not ends[-1]:
            return
        if ends[-1] > PLACES_AT_ONCE and self.item.min() < self.item.max():
            for half in self._halves():
                yield from half.places(terms, positions)
            return
        found = np.repeat(self.first[terms] - ends + here, here) + np.arange(ends[-1])
        start = np.repeat(positions, here) - self.position[found]
        keys, at, n = np.unique(self.item[found] << 32 | start + (1 << 31), return_index=True, return_counts=True)
        passed = keys[n >= self.needed[found[at]]]
        yield from zip((passed >> 32).tolist(), ((passed & 0xFFFFFFFF) - (1 << 31)).tolist())


def _match_documents(index: DataFrame, shared: Broadcast, lookups: Broadcast, near: int) -> DataFrame:
    """``(doc, matches)`` of the documents that have any."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rare = shared.value, lookups.value
        for batch in batches:
            rows = []
            for doc, n_words, terms, times, positions in batch.itertuples(index=False):
                ids = np.zeros(n_words, np.int32)
                held = np.repeat(terms, times)
                matches = []
                for item, start in rare.places(held, positions):
                    if not matches and not ids.any():
                        ids[positions] = held
                    matches += part.compare(ids, item, start, near)
                if matches:
                    rows.append((doc, matches))
            yield pd.DataFrame(rows, columns=["doc", "matches"])

    return index.mapInPandas(match, f"doc long, matches {MATCHES}")


@F.pandas_udf(LongType())
def phrase_word_count(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(phrase_words(text)))


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    near: int = 8,
) -> DataFrame:
    """``docs`` with ``matches``: the passages of ``items`` in each document.

    An exact match is a stretch of at least ``window`` words that document and
    item have in common; an item of fewer words matches as a whole.  A match
    with ``exact`` false is a proximity match: in each window of the stretch at
    least ``near`` words stand at their distance from each other while others
    differ.  ``start`` and ``end`` count words of the document, ``item_start``
    those of the item.  Texts that are null or have no words
    match nothing, as document and as item.  Repeated documents get equal
    matches; repeated items are each reported.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "passages")
    doc = F.xxhash64(named(id), named(text))
    keyed = docs.select(doc.alias("doc"), named(text).alias("text"))

    own = items.select(named(item_id).cast("string").alias("id"), named(item_text).alias("text")).where("text IS NOT NULL")
    parts = math.ceil((own.agg(F.sum(F.length("text"))).first()[0] or 0) / PART_CHARS)
    found = spark.createDataFrame([], f"doc long, matches {MATCHES}")
    for number in range(parts):
        rows = own.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == number).orderBy("id", "text").collect()
        part = _Part([r.id for r in rows], [r.text for r in rows], window)
        shared = spark.sparkContext.broadcast(part)
        index = _store_index(keyed, shared, scratch)
        rare = part.rare_words(_count_terms(index, len(part.vocabulary)), near)
        lookups = spark.sparkContext.broadcast(_Lookups(rare, len(part.vocabulary)))
        # Equal documents have equal matches, one row of which is enough.
        here = scratch.write(_match_documents(index, shared, lookups, near).dropDuplicates(["doc"]))
        scratch.drop(index)
        found = found.union(here)
    in_order = F.array_sort(
        F.flatten(F.collect_list("matches")),
        lambda a, b: F.when(_order(a) < _order(b), -1).when(_order(a) > _order(b), 1).otherwise(0),
    )
    matches = found.groupBy("doc").agg(in_order.alias("matches"))
    joined = docs.select(as_record(docs), doc.alias("doc")).join(matches, "doc", "left")
    return unpack(joined, docs.columns, {"matches": F.coalesce("matches", F.array().cast(MATCHES))})


def _order(match: Column) -> Column:
    return F.struct(match["start"], match["end"], F.coalesce(match["item"], F.lit("")))


def exact_matches(matches: Column) -> Column:
    return F.filter(matches, lambda m: m["exact"])


def matched_words(matches: Column) -> Column:
    """Number of document words inside any of the matches."""
    inside = F.flatten(F.transform(matches, lambda m: F.sequence(m["start"], m["end"] - 1)))
    return F.size(F.array_distinct(inside)).cast("long")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten benchmark words in a row."""
    documents = corpus_table(spark, data_dir, "documents")
    counted = documents.select("doc_id", "text", phrase_word_count("text").alias("n_words"))
    found = find_passages(counted, corpus_table(spark, data_dir, "benchmark"))
    exact = exact_matches(F.col("matches"))
    items = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item"])))
    return found.select(
        "doc_id",
        "n_words",
        matched_words(exact).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(exact) > 0).alias("contaminated"),
    )
