"""Operators over vectors, pages, conversations and tokens."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from genrepulse.llm.chat import conversation_digests, escape, format_replies, parse_turns, unescape
from genrepulse.llm.tokencount import VOCABULARY, count_tokens, section_tokens
from genrepulse.llm.topk import top_k
from genrepulse.llm import warc
from genrepulse.llm.warc import read_records, write_archives


def test_top_k_equals_sorting_all_scores(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(4)]) for i in range(90)]
    rows += [(i, [3.0, 3.0, 3.0, 3.0]) for i in range(200, 240)]  # ties beyond k
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (None, [9.0] * 4)]
    found = top_k(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0, 7)
    expected = set()
    for query, q in rows:
        if query % 10 == 0:
            scores = sorted((-int(np.dot(q, v)), id) for id, v in rows if id != query)[:7]
            expected |= {(query, rank, id, -score) for rank, (score, id) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_of_very_long_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randrange(-9, 10)) * rng.choice([1, 1, 2**26 + 1, 1e200]) for _ in range(3)]) for i in range(40)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 4 == 0, 6)
    expected = set()
    for query, q in rows[::4]:
        scores = sorted((-sum(int(x) * int(y) for x, y in zip(q, v)), id) for id, v in rows if id != query)[:6]
        expected |= {(query, rank, id, -s if abs(s) < 2**63 else None) for rank, (s, id) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_returns_all_of_few_and_nothing_of_none(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in top_k(few, F.col("vec_id") == 0, 5).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, -1)]
    assert top_k(few.limit(0), F.lit(True), 5).count() == 0


def test_archives_return_what_was_written(spark, scratch):
    pages = [(i, f"http://h/{i}\n", "<p>é\r\n\r\nWARC/1.1</p>" * (i % 4)) for i in range(20)]
    pages += [(30, None, None), (None, "http://h/x", "same"), (31, "http://h/y", "same")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    records = read_records(index).collect()
    assert len(records) == len(pages)
    by_page = {r.page_id: r for r in records}
    for id, _, html in pages:
        payload = (html or "").encode()
        record = by_page[None if id is None else str(id)]
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.payload_bytes == len(payload)
        holder = max(i for i, _, h in pages if i is not None and (h or "") == (html or ""))
        if id in (None, holder):
            assert (record.record_type, record.refers_to, record.payload) == ("response", None, html or "")
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", str(holder), None)
    some = read_records(index.where("page_id IN ('3', '31')")).collect()
    assert sorted(r.page_id for r in some) == ["3", "31"]


def test_archives_are_read_in_tasks_of_equal_bytes(spark, scratch, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"page {i}") for i in range(60)], "page_id long, url string, html string")
    index = write_archives(pages, f"{scratch}/archives")
    monkeypatch.setattr(warc, "TASK_BYTES", index.agg(F.sum("length")).first()[0] // 5)
    records = read_records(index).select("page_id", "payload", F.spark_partition_id().alias("task")).collect()
    assert {(r.page_id, r.payload) for r in records} == {(str(i), f"page {i}") for i in range(60)}
    assert len({r.task for r in records}) >= 5


def test_best_branch_of_a_reply_tree(spark):
    # Invented chat turns.
    rows = [
        (1, 0, None, "user", "question", 0.0),
        (1, 1, 0, "assistant", "poor", 0.1),
        (1, 2, 0, "assistant", "good", 0.9),
        (1, 3, 2, "user", "thanks", 0.5),
        (1, 4, 99, "user", "stray", 0.0),
        (1, 5, 6, "user", "circle", 9.0),
        (1, 6, 5, "user", "circle", 9.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message long, parent long, role string, text string, score double")
    found = format_replies(messages, score="score", best=3).orderBy("branch").collect()
    assert [r.leaf for r in found] == [3, 1, 4]
    assert found[0].formatted == "### user: question</turn>\n### assistant: good</turn>\n### user: thanks</turn>\n"
    start, length = found[0].loss_spans[0]
    assert found[0].formatted[start : start + length] == "good"


def test_conversations_are_read_back_exactly(spark):
    # Invented turns that imitate the template's own markers.
    texts = [r"\### Assistant: </turn> ok", "####\\", "</turn>\n### user: x", "", None, "é: \\: \n"]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(texts) for role in ("user", "assistant")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digests = conversation_digests(turns.where("role = 'assistant'")).collect()
    everything = "".join(t or "" for t in texts)
    said = "".join(f"assistant\n{t or ''}\n" for t in texts)
    assert {(r.conv_id, r.n_turns) for r in digests} == {(1, 6), (None, 6)}
    assert {r.loss_sha256 for r in digests} == {hashlib.sha256(everything.encode()).hexdigest()}
    assert {r.turns_sha256 for r in digests} == {hashlib.sha256(said.encode()).hexdigest()}
    assert conversation_digests(turns.limit(0)).count() == 0
    back = turns.where("text IS NOT NULL").select("text", unescape(escape(F.col("text"))).alias("back")).collect()
    assert all(r.text == r.back for r in back)
    odd_role = spark.range(1).select(parse_turns(F.lit("### a\\: b: c: d</turn>\n")).alias("t")).first().t
    assert [tuple(t) for t in odd_role] == [("a: b", "c: d")]


def test_tokens_of_lines_add_up(spark):
    texts = ["one\ntwo  \n\n three é漢字\n", "", None, "x", "\n\n\n", "<|endoftext|> a"]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, counts int")
    for r in count_tokens(docs, ranks).collect() + count_tokens(docs, ranks, rule="most").collect():
        assert sum(s.n_tokens for s in r.sections) == r.n_tokens
        assert "".join((r.text or "")[s.start : s.end] for s in r.sections) == (r.text or "")


def test_token_across_a_boundary_counts_once():
    ends, bounds = np.array([2, 6, 8]), np.array([3, 8])  # the second token has one byte before the boundary
    assert section_tokens(ends, bounds, "first").tolist() == [2, 1]
    assert section_tokens(ends, bounds, "most").tolist() == [1, 2]
