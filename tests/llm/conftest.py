from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, record string, shard int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with columns that operators also use inside."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "own", 7) for i, t, s in rows], DOCUMENT)

    return build
