"""Find the catalog page that a misspelled or wrongly encoded request meant."""

from __future__ import annotations

import re
import unicodedata
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrepulse.operators.joins import bounded_broadcast

ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}
_ENTITY = re.compile("|".join(ENTITIES))
_BROKEN_ESCAPE = re.compile("%(?![0-9A-Fa-f]{2})")


def decode_key(text: str) -> str:
    """``text`` without percent-encoding, then without HTML entities, each undone once.

    A text with any escape that isn't UTF-8 keeps all of them.
    """
    if not _BROKEN_ESCAPE.search(text):
        try:
            text = unquote(text, errors="strict")
        except UnicodeDecodeError:
            pass
    return _ENTITY.sub(lambda found: ENTITIES[found[0]], text)


def plain_form(text: str) -> str:
    """The letters and decimal digits of ``text``, without accents, width or case."""
    folded = unicodedata.normalize("NFKD", text).lower()
    return "".join(c for c in folded if unicodedata.category(c) == "Nd" or unicodedata.category(c)[0] == "L")


@F.pandas_udf(T.StringType())
def _plain_key(keys: pd.Series) -> pd.Series:
    return keys.map(plain_form, na_action="ignore")


@F.pandas_udf(T.StringType())
def _plain_request(keys: pd.Series) -> pd.Series:
    return keys.map(lambda key: plain_form(decode_key(key)), na_action="ignore")


def find_redirects(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre, requests, target)`` for each requested key that the catalog lacks.

    ``target`` is the catalog key with the same plain form, the shortest of
    several, then the first in code-point order; null if there is none.  Copies
    of a request count once.  Requests are counted before keys are compared, so
    each spelling is looked at once, however often it was requested.
    """
    known = bounded_broadcast(catalog.select(F.lower("genre").alias("known")))
    unknown = (
        requests.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.countDistinct("request_id").alias("requests"))
        .join(known, F.lower("genre") == F.col("known"), "left_anti")
    )
    pages = (
        catalog.select(F.col("genre").alias("page"), _plain_key("genre").alias("plain"))
        .where("plain <> ''")
        .groupBy("plain")
        .agg(F.min(F.struct(F.length("page"), "page"))["page"].alias("target"))
    )
    return unknown.withColumn("plain", _plain_request("genre")).join(bounded_broadcast(pages), "plain", "left").drop("plain")
