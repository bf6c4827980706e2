"""Exact top-k search by inner product through histograms of all scores.

Queries meet all vectors in blocks, as matrix products.  No scores are kept:
each pass counts them in bins, sums the counts over all blocks and finds the
bin that holds a query's k-th best score.  The next pass counts that bin alone
in finer bins, until a bin is a single score.  A last pass then takes what
reaches the k-th score, ties going to the smaller id.

Vectors too long for exact products of doubles are scored apart, in Python's
integers, and ranked together with what the histograms found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, corpus_table, named

#: Vectors in a block; a task holds the scores of one pair of blocks.
BLOCK_ROWS = 2048
BINS = 256

#: Scores of vectors up to this length are whole numbers that doubles hold.
LONGEST = 2.0**25

#: More than any score of finite doubles, and the bytes that hold twice as much.
_HIGHEST, _KEY_BYTES = 1 << 2200, 276

_BLOCK = "ids binary, matrix binary, width int, longest double"


def _matrix(block: pd.Series, width: int) -> np.ndarray:
    """Vectors of a block, padded with zeros to ``width`` components."""
    own = np.frombuffer(block["matrix"]).reshape(-1, block["width"]) if block["width"] else np.zeros((len(block["ids"]) // 8, 0))
    return np.pad(own, ((0, 0), (0, width - own.shape[1])))


def _pack(extra: tuple[str, ...] = ()):
    """Rows of (id, vector, ``extra`` longs) to blocks of :data:`BLOCK_ROWS`."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[start : start + BLOCK_ROWS]
                width = max(map(len, rows["vector"]))
                matrix = np.zeros((len(rows), width))
                for own, vector in zip(matrix, rows["vector"]):
                    own[: len(vector)] = np.floor(vector)
                packed = {
                    "ids": rows["id"].to_numpy(np.int64).tobytes(),
                    "matrix": matrix.tobytes(),
                    "width": width,
                    "longest": float(np.sqrt((matrix**2).sum(axis=1)).max()),
                }
                packed |= {name: rows[name].to_numpy(np.int64).tobytes() for name in extra}
                yield pd.DataFrame([packed])

    return pack


def _scores(pair: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of two blocks; -inf for the query itself."""
    queries = {"ids": pair["query_ids"], "matrix": pair["query_matrix"], "width": pair["query_width"]}
    width = max(pair["width"], pair["query_width"])
    query_ids, ids = np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
    scores = _matrix(queries, width) @ _matrix(pair, width).T
    scores[query_ids[:, None] == ids] = -np.inf
    return query_ids, ids, scores


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """A bound that the k-th best score over all blocks can't be below."""
    if scores.shape[1] < k:
        return np.full((len(scores), 1), -np.inf)
    return np.partition(scores, -k, axis=1)[:, [-k]]


def _sort_key(score: int) -> bytes:
    """Bytes in the order of the scores, of any size."""
    return (int(score) + _HIGHEST).to_bytes(_KEY_BYTES, "big")


def _add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(key=[_sort_key(score) for score in batch["score"]])


def _score_exactly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scores of rows (query_id, query, id, vector), null beyond a long, with their keys."""
    for batch in batches:
        scores = [
            sum(math.floor(x) * math.floor(y) for x, y in zip(query, vector))
            for query, vector in zip(batch["query"], batch["vector"])
        ]
        longs = pd.Series([s if -(2**63) <= s < 2**63 else None for s in scores], batch.index, dtype=object)
        yield batch[["query_id", "id"]].assign(score=longs, key=[_sort_key(s) for s in scores])


def top_k(vectors: DataFrame, queries: Column, k: int, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the vector's ``id`` and ``score``.

    Every row of ``vectors`` for which ``queries`` holds is searched for among
    all rows of another id.  Components are rounded down to whole numbers.  Rows
    with a null id, a null vector or component, or one that is not finite take
    no part.  Shorter vectors count as padded with zeros.  A score that a long
    can't hold is null; its rank is right all the same.
    Rows that repeat an id are found one by one; as queries, the largest of
    their vectors counts.  With fewer than ``k`` other rows, all are returned.
    """
    scratch = ScratchTables(vectors.sparkSession, "top-k")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    every = vectors.select(
        named(id).cast("long").alias("id"), named(vector).cast("array<double>").alias("vector"), queries.alias("searched")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    beyond = length > LONGEST**2
    usable = every.where(~beyond)
    far = scratch.write(every.where(beyond))
    any_far = not far.isEmpty()
    searched = every.where("searched").groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = scratch.write(usable.select("id", "vector").mapInPandas(_pack(), _BLOCK))
    longest = blocks.agg(F.max("longest")).first()[0] or 0.0
    reach = int(np.ceil(longest**2)) + 1  # no score lies beyond it, on either side
    width = 1  # of a bin: powers of BINS, so that the bins of a pass fill one of the pass before
    while width * BINS < 2 * reach + 1:
        width *= BINS
    wanted = scratch.write(
        searched.where(~beyond).select(
            "*", F.lit(-reach).cast("long").alias("low"), F.lit(0).cast("long").alias("above")
        )
    )

    def pairs(states: DataFrame) -> DataFrame:
        """Every block of queries beside every block of vectors."""
        packed = states.mapInPandas(_pack(("low", "above")), f"{_BLOCK}, low binary, above binary").select(
            F.col("ids").alias("query_ids"),
            F.col("matrix").alias("query_matrix"),
            F.col("width").alias("query_width"),
            "low",
            "above",
        )
        return blocks.select("ids", "matrix", "width").repartition(blocks.count() or 1).crossJoin(packed)

    def count_bins(width: int):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, pair in batch.iterrows():
                    query_ids, _, scores = _scores(pair)
                    low = np.frombuffer(pair["low"], np.int64)[:, None]
                    # Scores under a block's own k-th best can't be the k-th best of all.
                    row, column = np.nonzero((scores >= np.maximum(_kth_best(scores, k), low)) & (scores < low + width * BINS))
                    bins = ((scores[row, column] - low[row, 0]) // width).astype(np.int64)
                    cells, n = np.unique(row * BINS + bins, return_counts=True)
                    yield pd.DataFrame({"id": query_ids[cells // BINS], "bin": cells % BINS, "n": n})

        return count

    while True:
        counted = pairs(wanted).mapInPandas(count_bins(width), "id long, bin long, n long")
        summed = counted.groupBy("id", "bin").agg(F.sum("n").alias("n"))
        best_first = "PARTITION BY id ORDER BY bin DESC"
        reached = summed.select("id", "bin", "n", F.expr(f"sum(n) OVER ({best_first})").alias("so_far"))
        found = (
            reached.join(wanted.select("id", "above"), "id")
            .where(F.col("so_far") + F.col("above") >= k)
            .groupBy("id")
            .agg(F.max(F.struct("bin", (F.col("above") + F.col("so_far") - F.col("n")).alias("above"))).alias("kth"))
        )
        # Without a k-th score the search stays at the lowest bin and takes all.
        wanted = scratch.write(
            wanted.join(found, "id", "left").select(
                "id",
                "vector",
                (F.col("low") + F.coalesce("kth.bin", F.lit(0)) * width).alias("low"),
                F.coalesce("kth.above", "above").alias("above"),
            )
        )
        if width == 1:
            break
        width //= BINS

    def take_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                query_ids, ids, scores = _scores(pair)
                order = np.argsort(ids, kind="stable")
                ids, scores = ids[order], scores[:, order]
                kth = np.frombuffer(pair["low"], np.int64)[:, None]
                tied = scores == kth
                taken = (scores > kth) | (tied & (np.cumsum(tied, axis=1) <= k))
                row, column = np.nonzero(taken & np.isfinite(scores))
                yield pd.DataFrame(
                    {"query_id": query_ids[row], "id": ids[column], "score": scores[row, column].astype(np.int64)}
                )

    best = pairs(wanted).mapInPandas(take_best, "query_id long, id long, score long")
    order = "score"
    if any_far:
        as_query = searched.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), beyond.alias("far"))
        with_far = as_query.where("far").crossJoin(every.select("id", "vector")).union(
            as_query.where("NOT far").crossJoin(far.select("id", "vector"))
        )
        keyed = "query_id long, id long, score long, key binary"
        exact = with_far.where("query_id != id").select("query_id", "query", "id", "vector").mapInPandas(_score_exactly, keyed)
        best, order = best.mapInPandas(_add_keys, keyed).union(exact), "key"
    rank = F.expr(f"row_number() OVER (PARTITION BY query_id ORDER BY {order} DESC, id)")
    return best.select("query_id", rank.alias("rank"), F.col("id").alias(id), "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in steps of 1/64."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: F.lit(64.0) * x.cast("double"))
    return top_k(embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 20 == 0, 20)
