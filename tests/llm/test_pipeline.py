"""Tests that every pipeline stage is applied and clean documents pass through unchanged.

All documents, including the toxic ones, are synthetic.
"""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)

COLUMNS = [
    "doc_id",
    "text",
    "lang",
    "source",
    "n_chars",
    "token_ids",
    "n_tokens",
    "decodes_exactly",
]


def test_removes_toxic_duplicate_and_contaminated_content(spark, corpus_folder):
    passage = generate_text("passage", 60)
    item = generate_text("item", 20)
    original = generate_text("original", 2_000)
    clean_texts = {doc_id: generate_text(doc_id, 40) for doc_id in range(60)} | {
        60: original,
        61: f"A.{passage}.B",
        62: None,
    }
    dirty_texts = {
        **{
            doc_id: f"{generate_text(doc_id, 40)} idiot scum"
            for doc_id in range(100, 110)
        },
        **{
            200: original,
            201: f"{original} more",
            202: "",
            300: f"{generate_text(300, 60)}:{passage}:after",
        },
        400: f"{generate_text(400, 30)} {item.title()}",
    }
    documents = [
        (doc_id, text, "xx", None, len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in (*range(30), *range(100, 105))]
    folder = corpus_folder(
        documents=[*documents, documents[0]],
        labels=labels,
        benchmark=[(1, item.title())],
    )

    result = corpus_pipeline.run(spark, folder)
    rows = sorted(result.collect())
    assert result.columns == COLUMNS
    assert [(row.doc_id, row.text) for row in rows] == [
        *clean_texts.items(),
        (300, f"{generate_text(300, 60)}::after"),
    ]
    for row in rows:
        assert (row.n_chars, row.n_tokens, row.decodes_exactly) == (
            len(row.text or ""),
            len(row.token_ids),
            True,
        )


def test_empty_corpus_produces_empty_output(spark, corpus_folder, tmp_path):
    result = corpus_pipeline.run(spark, corpus_folder(), str(tmp_path / "tokens"))
    assert result.columns == COLUMNS and result.isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, corpus_folder, name
):
    rows = [
        (1, generate_text("long", 40_000)),
        (None, generate_text("nameless", 30)),
        (2, None),
        *[(3, generate_text("twice", 30))] * 2,
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "score", "coded", "n_tokens"
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents, corpus_folder(benchmark=[(1, generate_text("item", 20))])
    )
    row_counts = Counter(
        (row["doc_id"], row["text"]) for row in collect_and_check_passthrough(result)
    )
    assert row_counts == Counter(set(rows) if name == "simhash_near_dedup" else rows)
    assert result.columns[: len(documents.columns)] == documents.columns
