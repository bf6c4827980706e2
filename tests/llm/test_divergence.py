"""Divergence of sources against a direct sum over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from genrepulse.llm import divergence
from genrepulse.llm.divergence import CountTrees, source_divergence


def by_hand(rows, least=10, top=10):
    """rows: (lang, source, text)"""
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        sources[lang].add(source)
        counts[lang, source].update(found)
        held[lang].update(set(found))
    result = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q = shares(sum((counts[lang, s] for s in names), Counter()))
        p = {s: shares(counts[lang, s]) for s in names}
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in names:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names - {s}]
            typical = [(-far(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                result += [(lang, s, part, o.decode(), -v, k + 1) for k, (v, o) in enumerate(found)]
    return sorted(result)


def random_rows(rng):
    words = [f"w{chr(97 + k)}é" for k in range(26)] + ["The", "THE", "a-b", "x1y", "ß"]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["s", "t", "ü", "", None]), " ".join(rng.choices(words, k=rng.randrange(30))))
        for _ in range(150)
    ]
    return rows + [("en", "empty", None), ("en", "blank", " "), ("xx", "a", "only few"), ("xx", "b", None), rows[0]]


def test_report_equals_direct_sums(spark, monkeypatch):
    rows = random_rows(random.Random(11))
    docs = spark.createDataFrame(rows, "language string, site string, body string").withColumn("term", F.lit(1))
    expected = by_hand(rows)
    report = lambda: sorted(map(tuple, source_divergence(docs, "language", "site", "body").collect()))
    assert report() == expected
    assert ("xx", "a", "pair", "b", 0, 1) in expected
    # Many small blocks, and no broadcast.
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 40)
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", 0)
    assert report() == expected
    assert source_divergence(docs.limit(0), "language", "site", "body").count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.array([[7, 3, 0, 0, 1, 1, 0, 0], [7, 2, 0, 0, 1, 1, 0, 0], [0] * 8])
    trees = CountTrees(counts)
    assert [len(level) for level in trees.levels] == [3, 4, 4]
    a, b, times = trees.leaf_pairs(0, 1)
    found = {(trees.leaves[x], trees.leaves[y]): n for x, y, n in zip(a, b, times)}
    assert found == {(7, 7): 1, (3, 2): 1, (0, 0): 4, (1, 1): 2}
