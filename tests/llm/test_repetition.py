"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
import re

from genrepulse.llm.repetition import find_runs, periodic_runs, run_report


def all_runs(words, repeats=4, least=6):
    """Every maximal stretch of every period, the smallest period of each only."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, repeats * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng):
    words = [rng.choice("ab") if rng.random() < 0.5 else str(rng.randrange(9)) for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        unit = rng.choices("abc", k=rng.randrange(1, 12))
        words[at:at] = (unit * 9)[: rng.randrange(9 * len(unit))]
    return words


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(3000)]
    for repeats, least in ((4, 6), (3, 1)):
        found = find_runs([[w.encode() for w in words] for words in texts], repeats, least)
        expected = [all_runs(words, repeats, least) for words in texts]
        assert found == expected
        assert sum(map(len, found)) > 2000


def test_very_long_texts():
    words = [b"x"] * 300_000 + [str(i % 70_000).encode() for i in range(300_000)]
    assert find_runs([words, words[:5]]) == [[(0, 300_000, 1), (300_000, 300_000, 70_000)], []]


def test_report_of_odd_documents(documents):
    rows = [
        (1, "so it goes\tso it goes\nso it goes so it goes so", "a"),
        (2, None, None),
        (3, " \n ", "a"),
        (4, "no run", "b"),
        (4, "no run", "b"),
        (None, "é é é é é é and on and on and on and on", "b"),
    ]
    docs = documents(rows).withColumnRenamed("lang", "runs")
    kept = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert kept[1].collapsed == "so it goes" and kept[1].record == "own"
    assert kept[None].collapsed == "é and on" and kept[2].runs == [] and kept[2].collapsed == ""

    report = run_report(documents(rows)).collect()
    assert len(report) == len(rows)
    by_id = {r.doc_id: r for r in report}
    assert by_id[1][1:6] == (1, 0, 13, 3, 4333)
    assert by_id[None][1:6] == (2, 0, 6, 1, 6000)
    assert by_id[2][1:6] == (0, None, None, None, None)
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert by_id[doc_id].runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert by_id[doc_id].collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
    assert run_report(documents([])).count() == 0
