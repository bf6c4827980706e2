from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from genrepulse import schemas
from genrepulse.operators import audit, catalog, counts, ranking, search, tokens
from genrepulse.operators.posts import latest_delivery

from . import fixtures


def ids(df):
    return sorted(r["post_id"] for r in df.select("post_id").collect())


def test_keyword_filter_whole_words_any_case(spark):
    kept = search.keyword_filter(fixtures.posts(spark))
    assert ids(kept) == [1, 2, 3, 4, 5, 6, 7, 12]


def test_search_posts_clauses(spark):
    assert ids(search.search_posts(fixtures.posts(spark))) == [1, 2, 3, 4, 5, 12]


def test_exclude_reposts_keeps_unknown_flag(spark):
    kept = ids(search.exclude_reposts(fixtures.posts(spark)))
    assert 6 not in kept and 12 in kept


def test_recent_filter_window(spark):
    kept = search.recent_filter(fixtures.posts(spark), dt.datetime(2024, 1, 31), dt.timedelta(days=7))
    assert ids(kept) == [4, 5, 6, 7, 8, 9, 10]


def test_latest_posts_ties_by_post_id(spark):
    rows = [(i, 1, 1, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1), "en", False, "x", None) for i in range(5)]
    df = spark.createDataFrame(rows, schemas.POSTS)
    assert ids(search.latest_posts(df, 3)) == [2, 3, 4]


def test_latest_delivery_prefers_latest_fetch(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (1, 10, 1, t0, t0, "en", False, "old", None),
        (1, 11, 1, t0, t0 + dt.timedelta(hours=1), "en", False, "new", None),
        (1, 11, 1, t0, t0 + dt.timedelta(hours=1), "en", False, "new", None),
        (2, 12, 1, t0, t0, "en", False, "a", None),
        (2, 13, 1, t0, t0, "en", False, "b", None),
    ]
    got = {r["post_id"]: r["text"] for r in latest_delivery(spark.createDataFrame(rows, schemas.POSTS)).collect()}
    assert got == {1: "new", 2: "b"}


def test_lines_and_words(spark):
    hits = search.search_posts(fixtures.posts(spark))
    lines = tokens.split_lines(hits)
    assert lines.count() == 9
    words = tokens.explode_words(lines)
    assert words.count() == 24
    p12 = [r["value"] for r in lines.filter("post_id = 12").orderBy("line_no").collect()]
    assert p12 == ["music", "rock", ""]
    sizes = {(r["post_id"], r["line_no"]): r["n_tokens"] for r in tokens.split_words(lines).collect()}
    assert sizes[(4, 1)] == 5


def test_empty_and_null_text(spark):
    lines = tokens.split_lines(fixtures.posts(spark).filter(F.col("post_id").isin(10, 11)))
    assert [(r["post_id"], r["value"]) for r in lines.collect()] == [(10, "")]


def accepted(spark):
    hits = search.search_posts(fixtures.posts(spark))
    return tokens.accepted_words(tokens.post_words(hits), fixtures.genre_terms(spark))


def test_genre_counts_exact_and_merged(spark):
    acc = accepted(spark)
    exact = {r["word"]: r["count"] for r in counts.genre_counts_exact(acc).collect()}
    assert exact == {"rock": 3, "Rock": 1, "Pop": 1, "jazz": 1, "hiphop": 1, "classic": 1, "rnb": 1, "blues": 1}
    merged = {r["genre"]: r["count"] for r in counts.genre_counts(acc).collect()}
    assert merged == {"rock": 4, "pop": 1, "jazz": 1, "hiphop": 1, "classic": 1, "rnb": 1, "blues": 1}
    assert sum(merged.values()) == acc.count()


def test_posts_per_genre_counts_posts_once(spark):
    got = {r["genre"]: r["posts"] for r in counts.posts_per_genre(accepted(spark)).collect()}
    assert got["rock"] == 3 and got["pop"] == 1


def test_word_counts_include_empty_word(spark):
    hits = search.search_posts(fixtures.posts(spark))
    got = {r["word"]: r["views"] for r in counts.word_counts(tokens.post_words(hits)).collect()}
    assert got[""] == 2 and got["music"] == 5 and got["music,"] == 1 and got["rock"] == 3


def test_cooccurrence_matches_brute_force(spark):
    acc = accepted(spark)
    got = {(r["genre_a"], r["genre_b"]): r["posts"] for r in counts.genre_cooccurrence(acc).collect()}
    per_post = {}
    for r in acc.collect():
        per_post.setdefault(r["post_id"], set()).add(r["genre"])
    expected = Counter()
    for genres in per_post.values():
        g = sorted(genres)
        for i in range(len(g)):
            for j in range(i + 1, len(g)):
                expected[(g[i], g[j])] += 1
    assert got == dict(expected)


def test_top_k_tie_at_cut(spark):
    df = spark.createDataFrame([(t, 1) for t in search.ANY_OF_TERMS], schemas.COUNTS)
    got = [r["genre"] for r in ranking.ranked_genres(df).orderBy("rank").collect()]
    assert len(got) == 10 and "rock" not in got and got == sorted(got)


def test_ranking_nulls_last_and_labels(spark):
    df = spark.createDataFrame([("a", None), ("b", 3), ("c", 3), ("d", 9)], schemas.COUNTS)
    ranked = ranking.ranked_genres(df)
    assert [(r["rank"], r["genre"]) for r in ranked.orderBy("rank").collect()] == [(1, "d"), (2, "b"), (3, "c"), (4, "a")]
    labels = {r["genre"]: (r["label"], r["link"]) for r in ranking.ranking_labels(ranked).collect()}
    assert labels["a"] == ("a (null views)", "/genre/a")
    assert labels["d"] == ("d (9 views)", "/genre/d")


def test_catalog_validation_reasons(spark):
    rows = [
        (None, "x"), ("K" * 31, "x"), ("Long", "d" * 5001), ("Ska", "  "), ("ska", "y"),
        (" Jazz ", "z"), ("Jazz", None), ("", ""),
    ]
    got = {(r["genre"], r["reason"]) for r in catalog.validate_catalog(spark.createDataFrame(rows, schemas.GENRES)).collect()}
    assert got == {
        (None, "null_key"), ("K" * 31, "key_too_long"), ("Long", "description_too_long"),
        ("Ska", "duplicate_key"), ("ska", "duplicate_key"), (" Jazz ", None), ("Jazz", None), ("", None),
    }


def test_describe_lookup_and_fallback(spark):
    cat = fixtures.catalog_rows(spark).unionByName(spark.createDataFrame([("Blank", ""), ("Spaces", "  ")], schemas.GENRES))
    for key, expected in [("Rock", "About Rock"), ("rock", "About Rock"), ("classic", "No data found"),
                          ("x' OR 1=1 --", "No data found"), (None, "No data found"),
                          ("Blank", "No data found"), ("Spaces", "  ")]:
        assert catalog.describe_genre(cat, key).first()["description"] == expected


def test_describe_requests_keeps_every_row(spark):
    reqs = spark.createDataFrame(
        [(1, "Rock"), (1, "Rock"), (2, " rock"), (3, None), (4, "R%26B"), (5, "r&b")], "request_id long, genre string"
    )
    got = sorted((r["request_id"], r["description"]) for r in catalog.describe_requests(reqs, fixtures.catalog_rows(spark)).collect())
    assert got == [(1, "About Rock"), (1, "About Rock"), (2, "No data found"), (3, "No data found"),
                   (4, "No data found"), (5, "About R&B")]


def test_overview_report_empty_store(spark):
    empty = spark.createDataFrame([], schemas.COUNTS)
    rows = catalog.overview_report(empty, fixtures.catalog_rows(spark)).collect()
    assert {r["section"] for r in rows} == {"all"} and len(rows) == 11
    assert [r["genre"] for r in sorted(rows, key=lambda r: r["position"])] == sorted(fixtures.CATALOG_KEYS)


def test_catalog_listing_empty_is_empty_string(spark):
    assert catalog.catalog_listing(spark.createDataFrame([], schemas.GENRES)).first()["listing"] == ""
    assert catalog.catalog_listing(fixtures.catalog_rows(spark)).first()["listing"].startswith("Blues, Country")


def test_vocabulary_check(spark):
    terms = spark.createDataFrame(
        [("Hip Hop", None), ("Rock ", "rock"), ("rnb", None), ("RnB", "R&B"), ("rock", None)], schemas.GENRE_TERMS
    )
    got = {(r["word"], r["issue"]) for r in catalog.vocabulary_check(terms, fixtures.catalog_rows(spark)).collect()}
    assert got == {("Hip Hop", "has_space"), ("Hip Hop", "no_catalog"), ("Rock ", "has_space"),
                   ("Rock ", "edge_space"), ("rnb", "no_catalog"), ("rnb", "same_lower"), ("RnB", "same_lower")}


def test_unmatched_spellings(spark):
    words = spark.createDataFrame([("#rock",), ("ROCK!",), ("rock",), ("rocks",), ("(Jazz)",), ("#rock",)], "word string")
    got = {(r["token"], r["genre"], r["occurrences"]) for r in audit.unmatched_spellings(words, fixtures.genre_terms(spark)).collect()}
    assert got == {("#rock", "rock", 2), ("ROCK!", "rock", 1), ("(Jazz)", "jazz", 1)}


def test_store_diff_statuses(spark):
    stored = spark.createDataFrame([("Rock", 5), ("jazz", 7), ("pop", None), ("folk", 1)], schemas.COUNTS)
    computed = spark.createDataFrame([("rock", 5), ("jazz", 8), ("pop", 2), ("metal", 3)], schemas.COUNTS)
    got = {r["genre"]: r["status"] for r in audit.store_diff(stored, computed).collect()}
    assert got == {"Rock": "same", "jazz": "changed", "pop": "changed", "folk": "stale", "metal": "new"}


def test_broadcast_only_within_the_size_bound(spark, capsys):
    from genrepulse.operators.joins import bounded_broadcast

    def plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan(facts.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in plan(facts.join(bounded_broadcast(small, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
