"""Helpers for the corpus operators' tests; every text in these tests is made up for them."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows, **more):
        rows = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), *more.values()) for r in rows]
        extra = "".join(f", {name} string" for name in more)
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long{extra}")
    return build
