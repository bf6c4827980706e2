"""Word suggestions on posts whose scores are worked out by hand."""

from __future__ import annotations

from math import log

from genrepulse import schemas
from genrepulse.operators.suggestions import typical_words


def test_scores_worked_by_hand(spark):
    # Made-up posts: "riff" in 3 of 4 rock posts and 1 of 4 others.
    posts = [
        ("riff riff loud", "Rock"), ("riff\nand", "Rock"), ("a riff", "Rock"), ("and", "Rock"),
        ("riff", "Jazz"), ("and sax", "Jazz"), ("and", "Jazz"), ("Riff", "Jazz"),
    ]
    labelled = spark.createDataFrame(posts, "text string, label string")
    terms = spark.createDataFrame([("loud", None), (None, None)], schemas.GENRE_TERMS)
    found = {(r.entity, r.word): r for r in typical_words(labelled, terms).collect()}
    riff = found["Rock", "riff"]
    expected = 2 * (3 * log(3 / 2) + 1 * log(1 / 2) + 1 * log(1 / 2) + 3 * log(3 / 2))
    assert (riff.rank, riff.posts, riff.score) == (1, 3, round(expected, 6))
    # "loud" is known already, "and" is as frequent in both halves.
    assert {word for _, word in found} == {"riff", "a", "sax", "Riff"}
    assert [found["Jazz", w].rank for w in ("Riff", "sax")] == [1, 2]
    assert typical_words(labelled.limit(0), terms).isEmpty()
