"""Token counts of documents and of their sections.

A tokenizer cuts a text differently when it sees only a part of it, so counts
of sections encoded one by one don't add up to the count of the document.  Here
a document is encoded once, every token is placed on the text by its bytes, and
tokens are joined to the sections they lie in.  A token across a boundary goes
to the section that ``rule`` names, so each token counts exactly once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import as_record, corpus_table, named, unpack

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

#: White space as the pattern has it, in runs too long for its regex engine to search.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

COUNTS = "n_tokens long, sections array<struct<start: int, end: int, n_tokens: int>>"


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the length of each token in bytes."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of ``text``, which may hold any length of white space.

    The pattern takes a run of white space as one piece, up to the last character
    if a word follows.  Long runs are cut out there and encoded as that piece, so
    the tokens are the same.
    """
    tokens, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[done : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def section_tokens(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; both arrays hold the byte after each, in order.

    ``first`` gives a token to the section of its first byte, ``most`` to the
    one that has most of its bytes, the earlier of two alike.
    """
    starts = np.concatenate(([0], ends[:-1]))
    own = np.searchsorted(bounds, starts, "right")
    if rule == "most":
        last = np.searchsorted(bounds, ends - 1, "right")
        for token in np.flatnonzero(own != last):
            edges = np.clip(np.concatenate(([0], bounds)), starts[token], ends[token])
            own[token] = np.argmax(np.diff(edges))
    return np.bincount(own, minlength=len(bounds))


def count_tokens(docs: DataFrame, ranks_path: str, text: str = "text", rule: str = "first") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``sections``.

    Sections are lines, each with its line break; ``start`` and ``end`` count
    characters.  Together they cover the text, and their tokens add up to
    ``n_tokens``.  Null and empty texts have no tokens and no sections.  Text
    that looks like a special token is encoded as ordinary text.
    """
    if rule not in ("first", "most"):
        raise ValueError("rule must be 'first' or 'most'")
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # under 1 MB

    @F.pandas_udf(COUNTS)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding, lengths = _encoding(shared.value)
        for texts in batches:
            rows = []
            for value in texts:
                if not value:
                    rows.append((0, []))
                    continue
                data = np.frombuffer(value.encode("utf-8", "replace"), np.uint8)
                ends = np.cumsum(lengths[encode(encoding, value)])
                bounds = np.union1d(np.flatnonzero(data == 10) + 1, [len(data)])
                characters = np.cumsum((data & 0xC0) != 0x80)[bounds - 1]
                tokens = section_tokens(ends, bounds, rule)
                begins = np.concatenate(([0], characters[:-1]))
                sections = [dict(zip(("start", "end", "n_tokens"), s)) for s in zip(begins.tolist(), characters.tolist(), tokens.tolist())]
                rows.append((len(ends), sections))
            yield pd.DataFrame(rows, columns=["n_tokens", "sections"])

    counted = docs.select(as_record(docs), count(named(text)).alias("counts"))
    return unpack(
        counted, docs.columns, {"n_tokens": F.col("counts.n_tokens"), "sections": F.col("counts.sections")}
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``tokenizers`` is the folder with the vocabulary, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(corpus_table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY)).select(
        "doc_id", "n_tokens", "sections"
    )
