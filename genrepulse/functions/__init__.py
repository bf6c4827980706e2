"""Column expressions shared by the operators."""

from genrepulse.functions.display import (
    NO_DATA,
    description_fallback,
    genre_link,
    ranking_label,
)
from genrepulse.functions.text import (
    LINE_BREAK,
    mentions_any,
    split_lines,
    split_words,
    strip_non_word_edges,
    term_pattern,
)
from genrepulse.functions.time import utc_as_wall_clock, wall_clock_as_utc, wall_clock_hour

__all__ = [
    "LINE_BREAK",
    "NO_DATA",
    "description_fallback",
    "genre_link",
    "mentions_any",
    "ranking_label",
    "split_lines",
    "split_words",
    "strip_non_word_edges",
    "term_pattern",
    "utc_as_wall_clock",
    "wall_clock_as_utc",
    "wall_clock_hour",
]
