"""Column expressions for matching terms and cutting text into lines and words.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF; CRLF is one break (the same rule as Spark's
# text source).
LINE_BREAK = r"\r\n|\r|\n"

# Letters and digits of any script; a term matches only where it is not
# directly preceded or followed by one of them.
WORD_CHAR = r"[\p{L}\p{N}]"


def _quote(term: str) -> str:
    """Java-regex literal for ``term``."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def term_pattern(terms: list[str] | tuple[str, ...]) -> str:
    """Regex that finds any of ``terms`` as a whole word (terms taken literally)."""
    alternation = "|".join(_quote(t.lower()) for t in terms)
    return rf"(^|[^\p{{L}}\p{{N}}])({alternation})($|[^\p{{L}}\p{{N}}])"


def mentions_any(text: Column, terms: list[str] | tuple[str, ...]) -> Column:
    """True when the lower-cased ``text`` holds one of ``terms`` as a whole word.

    Null text gives null, which a filter treats as false.
    """
    return F.lower(text).rlike(term_pattern(terms))


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``; empty text gives one empty line."""
    return F.split(text, LINE_BREAK, -1)


def split_words(line: Column, sep: str = " ") -> Column:
    """Array of the pieces of ``line`` between single ``sep`` characters.

    Case, punctuation, tabs and other spaces stay inside pieces, and two
    separators in a row give an empty piece.
    """
    # A pattern of one plain character is split without a regex engine.
    return F.split(line, sep if sep == " " or sep.isalnum() else _quote(sep), -1)


def strip_non_word_edges(token: Column) -> Column:
    """``token`` without the letters-and-digits-free runs at both ends."""
    return F.regexp_replace(token, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
