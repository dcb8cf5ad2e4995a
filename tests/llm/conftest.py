from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, copy int, score double, shard int"


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text, lang, source), with columns whose names operators add themselves."""

    def build(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 7, 0.5, 1) for r in rows], SCHEMA)

    return build
