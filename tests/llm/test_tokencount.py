"""Encoding of texts with long white space against plain encoding."""

from __future__ import annotations

import os
import random

from genrepulse.llm.tokencount import VOCABULARY, _encoding, count_tokens, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_long_white_space_gives_the_same_tokens():
    with open(RANKS, "rb") as file:
        encoding, _ = _encoding(file.read())
    rng = random.Random(4)
    spaces = [" ", "\n", "\t", "\r\n", " ", "　", " \n", "\x1c", "\x85"]
    words = ["a", "word", "7", "don't", "...", "'s", "é", "\x1f", " ", "\n"]
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [rng.choice(words), rng.choice(spaces) * rng.choice([1, 499, 999, 1000, 1001, 2500])]
        text = "".join(parts + [rng.choice(["", "end"])])
        assert encode(encoding, text) == encoding.encode_ordinary(text)


def test_very_long_texts_are_counted(documents):
    texts = ["a" + " " * 2_000_000 + "b\n" + "\n" * 1_500_000, "x" * 1_000_000, None]
    rows = count_tokens(documents([(i, text, "s") for i, text in enumerate(texts)]), RANKS).select("doc_id", "n_tokens").collect()
    counts = {r.doc_id: r.n_tokens for r in rows}
    assert counts[0] > 1000 and counts[1] > 1000 and counts[2] == 0
