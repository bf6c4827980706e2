"""Jobs without reference SQL, checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from genrepulse import schemas
from genrepulse.operators import approx, counts
from genrepulse.operators.annotations import train_genre_classifier
from genrepulse.operators.fusion import fused_words
from genrepulse.operators.posts import latest_delivery
from genrepulse.plans import counting, reports
from genrepulse.sources import tables
from genrepulse.sources.posts import read_posts_table, read_quarantine, start_post_ingest

from . import fixtures


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_words_within_five_percent(spark, sf01):
    exact = counting.word_counts(spark, sf01).count()
    estimate = reports.approx_distinct_words(spark, sf01).first()["distinct_words"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf01):
    exact = {r["word"]: r["views"] for r in counting.word_counts(spark, sf01).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["views"] for r in reports.approx_top_words(spark, sf01).collect()}
    for word, views in exact.items():
        if views >= 0.001 * n:
            assert word in got
    for word, views in got.items():
        assert exact[word] >= 0.0005 * n
        assert abs(views - exact[word]) <= 0.0005 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Many distinct words and few counters force the summaries to evict.
    words = [("hot",)] * 400 + [("warm",)] * 150 + [(f"w{i}",) for i in range(450)]
    df = spark.createDataFrame(words, "word string").repartition(4)
    got = {r["word"]: r["views"] for r in approx.approx_top_words(df, support=0.1, counters=20).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 400) <= 1000 / 21 and abs(got["warm"] - 150) <= 1000 / 21


def test_approx_posts_per_genre_within_five_percent(spark, sf01):
    exact = {r["genre"]: r["posts"] for r in counting.posts_per_genre(spark, sf01).collect()}
    got = {r["genre"]: r["posts"] for r in reports.approx_posts_per_genre(spark, sf01).collect()}
    assert set(got) == set(exact)
    for genre, posts in exact.items():
        assert abs(got[genre] - posts) <= 0.05 * posts


def test_length_quantiles_are_within_rank_error(spark, sf01):
    posts = latest_delivery(tables.posts(spark, sf01)).filter(F.col("text").isNotNull())
    lengths = sorted(r[0] for r in posts.select(F.length("text")).collect())
    n = len(lengths)
    for row in reports.approx_post_length_quantiles(spark, sf01).collect():
        q, value = row["quantile"], row["length"]
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert ranks, "the length must occur in the data"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_classifier_beats_majority_on_held_out_posts(spark, sf01):
    result = train_genre_classifier(latest_delivery(tables.posts(spark, sf01)))
    assert result.accuracy >= 0.45 and result.accuracy >= result.baseline + 0.15
    predicted = {r["predicted"] for r in result.predictions.collect()}
    assert predicted <= set(result.labels)


def test_fused_words_match_brute_force(spark):
    # Made-up line stream for the test: glued tokens between two posts.
    lines = ["jazzweekend the weekend", "the rockthe weekend Rockit", "it popcorn corn corn", "weekend"]
    words = [w for line in lines for w in line.split(" ")]
    wc = spark.createDataFrame(list(Counter(words).items()), "word string, views long")
    got = {(r["token"], r["first_part"], r["second_part"]) for r in fused_words(wc, fixtures.genre_terms(spark)).collect()}
    standalone = set(words)
    expected = set()
    for token in set(words):
        for i in range(1, len(token)):
            a, b = token[:i], token[i:]
            if a in fixtures.VOCAB_WORDS and b in standalone:
                expected.add((token, a, b))
            if b in fixtures.VOCAB_WORDS and a in standalone:
                expected.add((token, a, b))
    assert got == expected and ("jazzweekend", "jazz", "weekend") in got and ("popcorn", "pop", "corn") in got


def test_ingest_posts_merges_quarantines_and_skips_seen_files(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    first = [
        (1, 10, 5, t0, t0, "en", False, "a", None),
        (2, 10, 5, t0, t0, "en", None, "b", None),
        (None, 10, 5, t0, t0, "en", False, "no id", None),
        (3, 10, 5, None, t0, "en", False, "no creation time", None),
    ]
    later = [(1, 11, 5, t0, t0 + dt.timedelta(hours=1), "en", False, "a again", None)]
    landing, root, checkpoint = f"{scratch}/landing", f"{scratch}/posts", f"{scratch}/checkpoint"
    spark.createDataFrame(first, schemas.POSTS).coalesce(1).write.json(f"{landing}/1")
    start_post_ingest(spark, f"{landing}/*", root, checkpoint, fmt="json").awaitTermination()
    spark.createDataFrame(later, schemas.POSTS).coalesce(1).write.json(f"{landing}/2")
    start_post_ingest(spark, f"{landing}/*", root, checkpoint, fmt="json").awaitTermination()
    start_post_ingest(spark, f"{landing}/*", root, checkpoint, fmt="json").awaitTermination()
    table = {r["post_id"]: r["text"] for r in read_posts_table(spark, root).collect()}
    assert table == {1: "a again", 2: "b"}
    assert read_quarantine(spark, root).count() == 2


def test_word_count_law(spark, sf01):
    words = counting.all_post_words(spark, sf01)
    total = counts.word_counts(words).agg(F.sum("views")).first()[0]
    assert total == words.count()


def test_bucketed_merge_rewrites_only_touched_buckets(spark, scratch):
    from genrepulse.sources.posts import BucketedPostsTable

    t0 = dt.datetime(2026, 3, 1)
    table = BucketedPostsTable(spark, f"{scratch}/table", buckets=8)
    first = [(i, 1, 5, t0, t0, "en", False, f"p{i}", None) for i in range(40)]
    assert table.merge(spark.createDataFrame(first, schemas.POSTS), 0)
    later = [(3, 2, 5, t0, t0 + dt.timedelta(hours=1), "en", False, "p3 again", None)]
    assert table.merge(spark.createDataFrame(later, schemas.POSTS), 1)
    assert not table.merge(spark.createDataFrame(later, schemas.POSTS), 1)
    version, placement = table.manifest()
    assert version == 1 and sorted(placement.values()).count(1) == 1 and len(placement) == 8
    rows = {r["post_id"]: r["text"] for r in table.read().collect()}
    assert len(rows) == 40 and rows[3] == "p3 again"


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_post_files_round_trip_through_json(spark, odd, scratch):
    from genrepulse.sources.posts import read_post_files

    parquet_rows = tables.posts(spark, odd)
    # Landed JSON carries microseconds; Spark's writer keeps milliseconds unless told.
    parquet_rows.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{scratch}/json")
    back = read_post_files(spark, f"{scratch}/json", fmt="json")
    assert back.schema == schemas.POSTS
    assert back.exceptAll(parquet_rows).count() == 0 and parquet_rows.exceptAll(back).count() == 0


def test_search_over_ingested_table_skips_dedupe(spark, odd, scratch):
    from genrepulse.operators.search import search_posts
    from genrepulse.streaming.sources import table_glob

    start_post_ingest(spark, table_glob(odd, "posts"), f"{scratch}/posts", f"{scratch}/ck").awaitTermination()
    landed = read_posts_table(spark, f"{scratch}/posts")
    direct = search_posts(tables.posts(spark, odd)).select("post_id", "text")
    via_table = search_posts(landed, dedupe=False).select("post_id", "text")
    assert direct.exceptAll(via_table).count() == 0 and via_table.exceptAll(direct).count() == 0
