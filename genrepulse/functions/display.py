"""Display texts of the ranking and detail pages, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown when a genre has no usable description.
NO_DATA = "No data found"


def description_fallback(description: Column, default: str = NO_DATA) -> Column:
    """``description``, or ``default`` when it is null or the empty string.

    A description of only spaces is kept as it is.
    """
    return F.coalesce(F.nullif(description, F.lit("")), F.lit(default))


def ranking_label(genre: Column, count: Column) -> Column:
    """``<genre> (<count> views)``; a null count prints as ``null``."""
    return F.concat(
        genre, F.lit(" ("), F.coalesce(count.cast("string"), F.lit("null")), F.lit(" views)")
    )


def genre_link(genre: Column) -> Column:
    """``/genre/<genre>`` with the key exactly as stored, nothing encoded."""
    return F.concat(F.lit("/genre/"), genre)
