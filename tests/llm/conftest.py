"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table with the columns of the stored one."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, None, None, len(text or "")) for i, text in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        )

    return build
