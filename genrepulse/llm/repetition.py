"""Find periodic runs: stretches where a text repeats itself at a fixed distance.

A run of period ``p`` that holds ``repeats`` copies or more matches itself,
moved by ``p``, over at least ``(repeats - 1) * p`` words.  So every run has two
equal k-grams at distance ``p``, with ``k`` the overlap that the smallest period
of a range guarantees.  Periods are searched in ranges from a power of two up to
the next.  There ``k`` is never less than the period, hence inside a run the next
occurrence of a k-gram is exactly one period away, and one pair per k-gram is
enough however often it occurs.

Each pair starts a diagonal, the words that match at its distance.  A table of
how far the last stretch at each distance reached keeps pairs inside it from
being extended again.  A text of n words costs about n log n steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.llm.common import as_record, named, unpack

#: Characters of text that a task searches at a time; a longer text goes alone.
CHARS_AT_ONCE = 4 << 20

FOUND = "runs: array<struct<start: long, length: long, period: long>>, collapsed: string"


class _Repeats:
    """The k-grams of a word sequence that occur more than once in their text."""

    def __init__(self, keys: np.ndarray, at: np.ndarray, owner: np.ndarray, size: int) -> None:
        self.size = size
        order = at[np.argsort(keys, kind="stable")]
        keys = np.sort(keys)
        same = (keys[1:] == keys[:-1]) & (owner[order[1:]] == owner[order[:-1]])
        #: Occurrences, and for each the next occurrence of its k-gram.
        self.first, self.next = order[:-1][same], order[1:][same]
        number = np.cumsum(np.concatenate(([True], ~same)))
        repeated = np.concatenate((same, [False])) | np.concatenate(([False], same))
        #: By position, a number above 0 for each repeated k-gram, else 0.
        self.names = np.zeros(len(owner), np.int64)
        self.names[order[repeated]] = number[repeated]

    def followed_by(self, other: _Repeats, owner: np.ndarray) -> _Repeats | None:
        """Repeats of these k-grams joined with the ``other`` ones right after."""
        ahead = other.names[self.size :]
        at = np.flatnonzero((self.names[: len(ahead)] > 0) & (ahead > 0))
        if len(at) < 2:
            return None
        return _Repeats(self.names[at] << 32 | ahead[at], at, owner, self.size + other.size)


def _match_end(words: np.ndarray, at: int, lag: int) -> int:
    """First position from ``at`` whose word differs from the one ``lag`` later."""
    step = 64
    while True:
        later = words[at + lag : at + lag + step]
        differ = np.flatnonzero(words[at : at + len(later)] != later)
        if len(differ):
            return at + int(differ[0])
        at += step
        step *= 2


def find_runs(texts: list[list[bytes]], repeats: int = 4, least: int = 6) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, by start, then period."""
    # All texts in a row; the number after each is unlike any word.
    numbers = defaultdict(count().__next__)
    closed = chain.from_iterable(chain(words, (k,)) for k, words in enumerate(texts))
    lengths = np.array([len(words) + 1 for words in texts])
    words = np.fromiter(map(numbers.__getitem__, closed), np.int64, lengths.sum())
    owner = np.repeat(np.arange(len(texts)), lengths)
    offset = np.cumsum(lengths) - lengths

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    covered: dict[int, int] = defaultdict(int)
    single = grams = _Repeats(words, np.arange(len(words)), owner, 1)
    while grams and grams.size < repeats - 1:
        grams = grams.followed_by(single, owner)
    shortest = 1
    while grams:
        lags = grams.next - grams.first
        seeds = np.flatnonzero((lags >= shortest) & (lags < 2 * shortest))
        seeds = seeds[np.argsort(grams.first[seeds], kind="stable")]
        for at, lag in zip(grams.first[seeds].tolist(), lags[seeds].tolist()):
            if at >= covered[lag]:  # the first seed of a stretch is its first word
                covered[lag] = end = _match_end(words, at + grams.size, lag)
                if end + lag - at >= max(least, repeats * lag):
                    text = owner[at]
                    found[text].append((at - int(offset[text]), end + lag - at, lag))
        grams = grams.followed_by(grams, owner)
        shortest *= 2
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that repeat the first period of a run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept)
    return b" ".join(words).decode()


def _in_portions(texts: pd.Series) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > CHARS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def periodic_runs(docs: DataFrame, text: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with the ``runs`` of each text and the text ``collapsed``.

    Words are runs of characters other than ASCII white space, numbered from 0.
    A run is a stretch of at least ``least`` words and ``repeats`` times its
    smallest period that no neighbouring word continues.  ``collapsed`` holds
    the words, joined by single spaces, without those that a run repeats after
    its first period.  Texts that are null, empty or blank have no runs and
    collapse to the empty string.  Equal rows get equal results, and input
    columns called ``runs`` or ``collapsed`` are replaced.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3")

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for portion in _in_portions(texts.fillna("")):
            split = [value.encode().split() for value in portion]
            found = find_runs(split, repeats, least)
            rows += [(runs, _collapse(words, runs)) for words, runs in zip(split, found)]
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = docs.select(as_record(docs), search(named(text)).alias("found"))
    return unpack(found, docs.columns, {"runs": F.col("found.runs"), "collapsed": F.col("found.collapsed")})


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most, and digests.

    The strongest run is the one with the greatest length for its period, the
    earliest of equals.  The digests tell whether two corpora, or two versions
    of this search, agree on all runs and on the collapsed texts.
    """
    strongest = F.expr(
        """aggregate(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))"""
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return (
        periodic_runs(docs)
        .select("doc_id", "runs", "collapsed", strongest.alias("top"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "top.start",
            "top.length",
            "top.period",
            F.expr("1000 * top.length div top.period").alias("exponent_milli"),
            F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
