"""Quality rules against plain counts, and lines that a host repeats."""

from __future__ import annotations

import random
import re
from collections import Counter

from genrepulse.llm.linerules import document_rules, remove_common_lines, text_shape

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shape(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {at for i, window in enumerate(windows) if times[window] > 1 for at in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(covered))


def test_shape_equals_plain_counts(documents):
    rng = random.Random(3)
    pieces = ["a", "b", "é😀", "#", "<p>", "a|b", " ", "  ", "\t", "\n", "\n\n", "\r\n", " ", "\x0b"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)]
    texts += [None, "", " \n", "one", "one two", "a b c " * 20_000]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    found = text_shape(documents(rows).withColumnRenamed("lang", "words")).collect()
    for row in found:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == shape(texts[row.doc_id])
    assert len(found) == len(rows) and found[0].words == "en"


def test_common_lines_go_and_depleted_documents_fail(documents):
    # Made-up pages: all of host a have one notice, in different spellings.
    rows = [(i, f"Page {i} Notice\nown text number {'x' * i}", "a") for i in range(4)]
    rows += [
        (10, "own words here\n\n  PAGE 7   notice \nmore words", "a"),
        (11, "page 1 notice\npage 2 notice\nshort", "a"),
        (12, "page 1 notice\npage 2 notice\nshort", "a"),
        (13, "page 1 notice", "b"),
        (14, None, "a"),
        (15, "", None),
        (16, "page 1 notice", None),
    ]
    found = {r.doc_id: r for r in remove_common_lines(documents(rows), host="source", most_documents=5).collect()}
    assert len(found) == len(rows)
    assert found[10].cleaned == "own words here\n\nmore words"
    assert (found[10].removed_words, found[10].depleted) == (3, False)
    assert found[11].cleaned == found[12].cleaned == "short" and found[11].depleted and found[12].depleted
    assert found[13].cleaned == "page 1 notice" and not found[13].depleted
    assert found[14].cleaned is None and found[15].cleaned == "" and found[16].removed_words == 0
    assert not found[14].depleted and not found[15].depleted

    # Copies of a text count once, so six texts are not more than six.
    assert not any(r.removed_words for r in remove_common_lines(documents(rows), "source", most_documents=6).collect())


def test_verdicts_of_a_table(spark, documents, scratch):
    notice = "please accept all cookies of this site " * 10
    pages = [(i, f"{notice}\n" + " ".join(f"w{i}-{k}" for k in range(60)), "a") for i in range(25)]
    pages += [(100, f"{notice}\nalmost nothing else here", "a"), (101, "too short", "a"), (102, None, None)]
    pages += [(103, " ".join(map(str, range(50))), "b"), (104, "again and again " * 30, "b")]
    documents(pages).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_rules(spark, scratch).collect()}
    assert len(rows) == len(pages)
    assert rows[103].kept and not rows[103].base_failed
    assert rows[101].base_failed and rows[102].base_failed and rows[104].base_failed
    documents([]).write.parquet(f"{scratch}/none/documents.parquet")
    assert document_rules(spark, f"{scratch}/none").count() == 0


def test_a_page_of_menus_is_rejected(spark, documents, scratch):
    menu = "\n".join(" ".join(f"menu{k}-{i}" for i in range(10)) for k in range(6))
    pages = [(i, f"{menu}\n" + " ".join(f"w{i}-{k}" for k in range(80)), "a") for i in range(25)]
    pages += [(100, f"{menu}\nalmost nothing else here", "a"), (101, f"{menu}\nalmost nothing else here", "b")]
    documents(pages).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_rules(spark, scratch).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert [i for i, r in rows.items() if not r.kept] == [100]
