"""Operators over documents against brute force on small, odd tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_to_weights
from genrepulse.llm import decontaminate
from genrepulse.llm.decontaminate import exact_matches, find_passages, matched_words
from genrepulse.llm.mixing import first_words, mix_sources, mixed_copies, word_count
from genrepulse.llm.neardup import drop_near_duplicates, near_duplicates, outline
from genrepulse.llm.quality import FEATURES, fit, is_held_out, score_quality, text_features, train_quality_model
from genrepulse.llm.sharding import document_shards, shuffle_into_shards, text_bytes, write_shards


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows(rng):
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), rng.choice(["a", "b", None])) for i in range(60)]
    return rows + [(100, None, "a"), (101, "", "b"), (None, "no id", None), (3, rows[3][1], rows[3][2])]


def test_shards_hold_every_row_once_in_gapless_slots(documents, scratch):
    docs = documents(odd_rows(random.Random(1)))
    deal = lambda: shuffle_into_shards(docs, 7, text_bytes(F.col("text")) + 16, seed=3, bucket_bytes=900)
    rows = deal().collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r.slot)
    assert sorted(map(len, shards.values())) == [9] * 6 + [10]
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sorted(map(str, rows)) == sorted(map(str, deal().collect()))
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r["shard"], r.slot))] != [r.doc_id for r in docs.collect()]
    write_shards(deal(), f"{scratch}/shards")
    assert docs.sparkSession.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_shards_of_few_and_no_rows(documents):
    few = shuffle_into_shards(documents([(1, "x", "a"), (2, None, "a")]), 5, F.lit(1)).collect()
    assert sorted((r["shard"], r.slot) for r in few) == [(0, 0), (1, 0)]
    assert shuffle_into_shards(documents([]), 5, F.lit(1)).count() == 0


def test_document_shards_are_read_back_from_their_files(spark, documents, scratch):
    docs = documents(odd_rows(random.Random(1)))
    docs.write.parquet(f"{scratch}/documents.parquet")
    listed = document_shards(spark, scratch)
    files = listed.select("shard", F.input_file_name().alias("file"), "doc_id").collect()
    assert all(f"/shard={r['shard']}/" in r.file for r in files)
    assert Counter(r.doc_id for r in files) == Counter(r.doc_id for r in docs.collect())
    documents([]).write.parquet(f"{scratch}/none/documents.parquet")
    assert document_shards(spark, f"{scratch}/none").count() == 0


def test_mix_meets_each_target_exactly(documents):
    docs = documents(odd_rows(random.Random(2)))
    mixed = mix_sources(docs, "source", word_count(F.col("text")), ["doc_id"]).cache()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed.collect():
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    # Weights 3, 1, 2 in code point order; what a source can't use goes to the others.
    total, weights, expected = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, None: 2}, {}
    while open_sources := [s for s in weights if s not in expected]:
        unit = (total - sum(expected.values())) / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > 2 * sizes[s]]
        expected |= {s: 2 * sizes[s] for s in full} or {s: unit * weights[s] for s in open_sources}
    assert all(abs(targets[s] - expected[s]) < 1e-6 and taken[s] == int(expected[s] + 1e-9) for s in weights)
    copies = mixed_copies(mixed, "text").select(F.sum(word_count(F.col("text"))).alias("n")).first().n
    assert copies == sum(taken.values())
    assert mix_sources(documents([]), "source", F.lit(1), ["doc_id"]).count() == 0


def test_mix_of_whole_texts_comes_nearest_the_targets(spark, documents):
    docs = documents(odd_rows(random.Random(2)))
    mixed = mix_sources(docs, "source", word_count(F.col("text")), ["doc_id"]).cache()
    copies = mix_to_weights(spark, docs, "")
    assert {r.text for r in copies.collect()} <= {r.text for r in docs.collect()}
    got = {r.source: r.n for r in copies.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    rows = mixed.where("size > 0").collect()
    off = {r.source: min(r.taken % r.size, -r.taken % r.size) for r in rows if r.taken % r.size}
    assert off and {r.source: abs(got[r.source] - int(r.target + 1e-9)) for r in rows if r.source in off} == off


def test_first_words_keep_white_space(spark):
    row = spark.createDataFrame([(" a\t b\n\nc d ",)], "t string")
    assert row.select(first_words(F.col("t"), F.lit(3))).first()[0] == " a\t b\n\nc"


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(3)
    rows = []
    for family in range(12):
        base = words(rng, rng.choice([3, 40, 120]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(50)}"
            rows.append((len(rows) * 7 % 97, " ".join(copy).title(), "a"))
    rows += [(200, None, "a"), (201, " \n", "a"), (202, "One two", "b"), (203, "one\ttwo", "b")]
    sets = {}
    for id, text, _ in rows:
        w = (text or "").lower().split()
        sets[id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {id: id for id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[b] > component[a]:
                    component[b], changed = component[a], True
    docs = documents(rows)
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {id: r.component_id for id, r in found.items()} == component
    assert {id: r.n_shingles for id, r in found.items()} == {id: len(s) for id, s in sets.items()}
    kept = drop_near_duplicates(docs.union(docs.limit(5)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(id for id in sets if component[id] == id)
    assert kept.columns == docs.columns


def test_outlines_differ_in_no_more_bits_than_sets_in_shingles():
    random_numbers = np.random.default_rng(3)
    for size in (0, 1, 40, 5000):
        common, one, other = (random_numbers.integers(0, 2**63, n, dtype=np.uint64) for n in (size, 9, size // 3))
        outlines = [outline(np.unique(np.concatenate([common, own]))) for own in (one, other)]
        differing = sum(int(bits).bit_count() for bits in (outlines[0] ^ outlines[1]).view(np.uint64))
        assert differing <= len(one) + len(other)


def test_family_of_edited_copies_without_its_origin(spark):
    # Made-up texts: copies of one text with one to five words replaced.
    choose = random.Random(5)
    origin = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(150):
        words = list(origin)
        for place in choose.sample(range(60), choose.randint(1, 5)):
            words[place] = choose.choice("abc")
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(57)} for t in texts]
    smallest = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if name == high else name for name in smallest]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=4).collect()}
    assert 1 < len(set(smallest)) < len(texts)
    assert found == dict(enumerate(smallest))


def test_near_duplicates_of_odd_tables(documents):
    assert near_duplicates(documents([])).count() == 0
    no_ids = drop_near_duplicates(documents([(None, "a b c", "x"), (None, "a b c", "x"), (None, "other", "x")]))
    assert sorted(r.text for r in no_ids.collect()) == ["a b c", "other"]


def test_near_duplicates_refuse_a_similarity_they_would_miss(documents):
    with pytest.raises(ValueError, match="percent"):
        near_duplicates(documents([(1, "a b c", "x")]), percent=79)


def test_passages_equal_brute_force(spark, documents):
    rng = random.Random(4)
    items = [(k, " ".join(words(rng, n, 30))) for k, n in enumerate([40, 25, 10, 3, 1])] + [(9, None), (10, "--"), (1, "w1 w1")]
    rows = []
    for id in range(40):
        text = words(rng, 30, 30)
        for _, item in rng.sample(items[:4], 2):
            part = item.split()
            start = rng.randrange(len(part))
            text[5:5] = part[start : start + rng.randrange(1, 20)]
        rows.append((id, ", ".join(text).upper(), "a"))
    rows += [(50, None, "a"), (51, "", "a")]
    found = find_passages(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    exact = exact_matches(F.col("matches"))
    got = {r.doc_id: r for r in found.select("doc_id", matched_words(exact).alias("n"), exact.item.alias("items")).collect()}
    for id, text, _ in rows:
        w, hit, names = (text or "").lower().replace(",", " ").split(), set(), set()
        for name, item in items:
            v = (item or "").replace("-", " ").split()
            width = min(10, len(v))
            for k in range(len(v) - width + 1 if width else 0):
                for at in range(len(w) - width + 1):
                    if w[at : at + width] == v[k : k + width]:
                        hit |= set(range(at, at + width))
                        names.add(str(name))
        assert (got[id].n, set(got[id]["items"])) == (len(hit), names)
    assert find_passages(documents([]), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_proximity_match_allows_replaced_words(spark, documents):
    item = "one two three four five six seven eight nine ten"
    text = "zero " + item.replace("four", "4")
    found = find_passages(documents([(1, text, "a")]), spark.createDataFrame([(5, item)], "item_id long, text string"))
    match = found.first().matches[0]
    assert (match.item, match.start, match.end, match.exact) == ("5", 1, 11, False)


def test_proximity_match_without_the_rarest_words(spark, documents):
    item = "one two three four five six seven eight nine ten"
    changed = item.replace("four", "4").replace("seven", "7")
    rows = [(1, changed, "a"), (2, "four seven", "a"), (3, changed.replace("one", "1"), "a")]
    found = find_passages(documents(rows), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {r.doc_id: [(m.start, m.end, m.exact) for m in r.matches] for r in found.collect()} == {1: [(0, 10, False)], 2: [], 3: []}


def test_passages_in_a_long_text_of_few_words():
    rng = random.Random(8)
    texts = [" ".join(words(rng, 12, 6)) for _ in range(40)]
    part = decontaminate._Part([str(k) for k in range(40)], texts, 10)
    ids = decontaminate._term_ids(" ".join(words(rng, 3000, 6)), part.vocabulary)
    rare = decontaminate._Lookups(part.rare_words(np.bincount(ids, minlength=7), 8), 6)
    at_once = sorted(rare.places(ids, np.arange(len(ids))))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontaminate, "PLACES_AT_ONCE", 5000)
        assert sorted(rare.places(ids, np.arange(len(ids)))) == at_once
    assert len(at_once) > 5000


def test_quality_model_on_held_out_documents(spark, documents):
    rng = random.Random(5)
    rows, labels = [], []
    for id in range(600):
        good = rng.random() < 0.7
        text = words(rng, rng.randrange(20, 80), 400 if good else 8)
        rows.append((id, " ".join(text) if good else "!! ".join(text), "a"))
        labels.append((id, int(good)))
    rows += [(1000, None, "a"), (1001, "", "a"), (None, "x", "a")]
    docs, marked = documents(rows), spark.createDataFrame(labels + [(1000, None), (None, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, marked)
    scored = score_quality(docs, model).withColumn("held_out", is_held_out(F.col("doc_id"))).collect()
    held_out = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(held_out) > 80
    assert np.mean([(r.score > 0.5) == bool(labels[r.doc_id][1]) for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows)
    unlabelled = train_quality_model(docs, marked.limit(0))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(6)
    values = rng.random((4000, len(FEATURES)))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit(values[:3000], labels[:3000], rounds=20)
    assert np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.9
    assert len(text_features(None)) == len(FEATURES)
