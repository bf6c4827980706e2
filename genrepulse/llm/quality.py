"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a few shares and lengths of its text.  The model
adds up one value per feature, looked up by the feature's bin, and one value
per chosen pair of features, looked up in a grid.  The tables are learned by
boosting in turn: each feature in its turn gets a shallow tree that fits what
the others leave over, scaled down and added to its table, many times around.
Scoring is a bin search and a sum, so the model costs the same for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import as_record, corpus_table, named, unpack

#: Labelled documents the model is fitted on, at most.  They are chosen by a
#: hash of their id and are the only rows that reach the Spark driver.
TRAINING_ROWS = 20_000

FEATURES = [
    "words (log)",
    "share of distinct words",
    "mean word length",
    "share of punctuation",
    "share of rare symbols",
    "share of digits",
    "share of capitals among ASCII letters",
    "share of distinct lines",
    "words per line (log)",
    "share of words without a letter or digit",
]

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122))
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_DIGIT & ~_LETTER
_RARE_SYMBOL = _PUNCTUATION & ~np.isin(_BYTES, [ord(c) for c in ".,;:!?'\"()-"])
_MARKS = bytes(np.flatnonzero(_PUNCTUATION).tolist())


def text_features(text: str | None) -> list[float]:
    """:data:`FEATURES` of a text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.splitlines()
    size, letters = max(1, len(data)), max(1, counts[_LETTER].sum())
    distinct = set(words)
    bare = {word for word in distinct if not word.strip(_MARKS)}
    return [
        np.log1p(len(words)),
        len(distinct) / max(1, len(words)),
        sum(map(len, words)) / max(1, len(words)),
        counts[_PUNCTUATION].sum() / size,
        counts[_RARE_SYMBOL].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_CAPITAL].sum() / letters,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(words) / max(1, len(lines))),
        sum(word in bare for word in words) / max(1, len(words)) if bare else 0.0,
    ]


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(text) for text in texts], float).reshape(-1, len(FEATURES))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the cut that parts ordered bins best."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    allowed = (left_w >= least) & (total_w - left_w >= least)
    if not allowed.any():
        return 0.0, 0
    gain = left_g**2 / (left_w + 1) + (total_g - left_g) ** 2 / (total_w - left_w + 1) - total_g**2 / (total_w + 1)
    at = int(np.argmax(np.where(allowed, gain, -np.inf)))
    return float(gain[at]), at + 1


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return float(gradient.sum() / (weight.sum() + 1))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Value of every bin by a tree of cuts over ordered bins."""
    gain, cut = _best_cut(gradient, weight, least) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(gradient), _leaf(gradient, weight))
    return np.concatenate(
        [_tree(gradient[:cut], weight[:cut], depth - 1, least), _tree(gradient[cut:], weight[cut:], depth - 1, least)]
    )


def _grid_tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """Gain and value of every cell: one cut along a feature, then one along the other on each side."""
    best = (0.0, np.full(gradient.shape, _leaf(gradient, weight)))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            sides, total = [], 0.0
            for part in (slice(None, cut), slice(cut, None)):
                gain, _ = _best_cut(g[part].sum(axis=0), w[part].sum(axis=0), least)
                row = _tree(g[part].sum(axis=0), w[part].sum(axis=0), 1, least)
                sides.append(np.tile(row, (len(g[part]), 1)))
                total += gain + g[part].sum() ** 2 / (w[part].sum() + 1)
            total -= g.sum() ** 2 / (w.sum() + 1)
            if total > best[0]:
                cells = np.concatenate(sides)
                best = (total, cells.T if turned else cells)
    return best


@dataclass
class AdditiveModel:
    """Bin edges and tables of the model; without training it says 0.5."""

    edges: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(FEATURES))
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)] * len(FEATURES))
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    grid_step: int = 4

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)])

    def add_up(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), grid in self.grids.items():
            total += grid[bins[a] // self.grid_step, bins[b] // self.grid_step]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        return 1 / (1 + np.exp(-self.add_up(self.bins(values))))


def fit(
    values: np.ndarray,
    labels: np.ndarray,
    rounds: int = 150,
    pair_rounds: int = 40,
    pairs: int = 5,
    rate: float = 0.1,
    bins: int = 32,
) -> AdditiveModel:
    """Learn the tables from feature ``values`` and ``labels`` of 0 and 1.

    The ``pairs`` whose grids explain most of what single features leave over
    are boosted after them.
    """
    if not len(labels):
        return AdditiveModel()
    rate_of_one = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(
        edges=[np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T],
        base=float(np.log(rate_of_one / (1 - rate_of_one))),
    )
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    binned = model.bins(values)
    margin = model.add_up(binned)
    least = max(1.0, len(labels) / 2000)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, own in zip(model.tables, binned):
            gradient, weight = residual()
            size = len(table)
            step = rate * _tree(
                np.bincount(own, gradient, size), np.bincount(own, weight, size), depth=2, least=least / 10
            )
            table += step
            margin += step[own]

    coarse = binned // model.grid_step
    widths = [len(table) // model.grid_step + 1 for table in model.tables]

    def grid_step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        a, b = pair
        gradient, weight = residual()
        cell, shape = coarse[a] * widths[b] + coarse[b], (widths[a], widths[b])
        summed = [np.bincount(cell, x, widths[a] * widths[b]).reshape(shape) for x in (gradient, weight)]
        return _grid_tree(*summed, least=least / 10)

    ranked = sorted(combinations(range(len(widths)), 2), key=lambda pair: -grid_step(pair)[0])[:pairs]
    model.grids = {(a, b): np.zeros((widths[a], widths[b])) for a, b in ranked}
    for _ in range(pair_rounds):
        for (a, b), grid in model.grids.items():
            step = rate * grid_step((a, b))[1]
            grid += step
            margin += step[coarse[a], coarse[b]]
    return model


def is_held_out(id: Column) -> Column:
    """A fifth of the documents, by their id, whose labels are never learned."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality"
) -> AdditiveModel:
    """Fit on labelled documents outside the held-out fifth.

    Of these, the :data:`TRAINING_ROWS` with the smallest hash of their id are
    used.  Rows of ``labels`` with a null or other label than 0 and 1 are left
    out.  Without any labelled document every score is 0.5.
    """
    chosen = (
        labels.select(named(id).alias("id"), named(label).alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~is_held_out(F.col("id")))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(TRAINING_ROWS)
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            measured = _features(batch["text"])
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "features": list(measured)})

    rows = (
        docs.select(named(id).alias("id"), named(text).alias("text"))
        .join(F.broadcast(chosen), "id")
        .mapInPandas(measure, f"id {docs.schema[id].dataType.simpleString()}, label int, features array<double>")
        .orderBy(F.xxhash64("id"), "id", "label", "features")
        .limit(TRAINING_ROWS)  # ids may repeat
        .toPandas()
    )
    return fit(np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality.

    Only the text counts.  Null and empty texts get the score of a text
    without words.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_features(texts)))

    scored = docs.select(as_record(docs), score(named(text)).alias("score"))
    return unpack(scored, docs.columns, {"score": F.col("score")})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is worth keeping."""
    documents = corpus_table(spark, data_dir, "documents")
    model = train_quality_model(documents, corpus_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
