"""Small hand-built inputs, with the odd rows the jobs must handle."""

from __future__ import annotations

import datetime as dt

from genrepulse import schemas

# Search terms and counting vocabulary as the project ships them.
VOCAB_WORDS = [
    "blues", "Blues", "classic", "Classic", "house", "House", "jazz", "Jazz",
    "country", "Country", "electro", "Electro", "hiphop", "Hip Hop", "metal", "Metal",
    "pop", "Pop", "rnb", "Rnb", "rock", "Rock",
]
CATALOG_KEYS = ["Blues", "Klassik", "Country", "Electro", "Hip-Hop", "House", "Jazz", "Metal", "Pop", "Rock", "R&B"]

# Made-up posts for the tests.
POST_ROWS = [
    (1, "music rock rock jazz", "en", False),
    (2, "Rock music and Pop", "en", False),
    (3, "love #rock music, ROCK!", "en", False),
    (4, "Hip Hop music  hiphop", "en", False),
    (5, "classic music\nrnb blues", "en", False),
    (6, "music rock", "en", True),
    (7, "music metal", "de", False),
    (8, "my house is big", "en", False),
    (9, "musical popcorn rocks", "en", False),
    (10, "", "en", False),
    (11, None, "en", False),
    (12, "music\r\nrock\r\n", "en", None),
    (13, "ｍｕｓｉｃ ｒｏｃｋ", "en", False),
]


def posts(spark):
    base = dt.datetime(2024, 1, 20)
    rows = [
        (pid, 100 + pid, 7, base + dt.timedelta(days=pid), base + dt.timedelta(days=pid, hours=1),
         lang, repost, text, None)
        for pid, text, lang, repost in POST_ROWS
    ]
    return spark.createDataFrame(rows, schemas.POSTS)


def genre_terms(spark):
    return spark.createDataFrame([(w, None) for w in VOCAB_WORDS], schemas.GENRE_TERMS)


def catalog_rows(spark):
    return spark.createDataFrame([(k, f"About {k}") for k in CATALOG_KEYS], schemas.GENRES)
