"""Check reports against SQL or pure Python references on a sample corpus, and on empty tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from itertools import groupby

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_suffixes import reference_duplicate_spans
from tests.support import (
    assert_same_rows,
    expected_rows,
    collect_sorted_rows,
    get_sample_folder,
)
from wavetally.llm import queries
from wavetally.session import run_concurrently


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    return collect_sorted_rows(
        queries.read_table(spark, get_sample_folder(), "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "path", sorted(queries.SQL_FOLDER.glob("*.sql")), ids=lambda path: path.stem
)
def test_report_matches_reference_sql(spark, path):
    expected = expected_rows(path.read_text(encoding="utf-8"), get_sample_folder())
    assert_same_rows(getattr(queries, path.stem)(spark, get_sample_folder()), expected)


def test_token_round_trip(spark, documents):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in documents]
    assert collect_sorted_rows(
        queries.token_round_trip(spark, get_sample_folder())
    ) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_detects_toxicity_in_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    confusion_matrix = Counter(
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    )
    assert confusion_matrix[0, 1] < 0.05 * confusion_matrix[1, 1]
    # Allow more false negatives: about one in twelve toxic samples is garbled and has no abusive word left to detect.
    assert confusion_matrix[1, 0] < 0.15 * confusion_matrix[1, 1]


def test_fingerprints_are_formatted_as_unsigned_hex(spark, documents):
    expected = [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in documents
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicate_groups(spark, get_sample_folder()),
            "doc_id",
            "fingerprint",
        )
        == expected
    )


def test_repeated_passages(spark, documents):
    expected = []
    for (doc_id, text), spans in reference_duplicate_spans(documents).items():
        deduplicated = bytearray(content := text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduplicated),
                len(spans),
                sha256(deduplicated),
            )
        )
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, get_sample_folder()))
        == expected
    )


def test_document_shards(spark, documents):
    rows = collect_sorted_rows(queries.document_shards(spark, get_sample_folder()))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in documents
    ]
    assert [row[:4] for row in rows] == expected
    assert sorted(row[4:] for row in rows) == sorted(
        (i % 8, i // 8, None) for i in range(len(documents))
    )


def test_chat_round_trip(spark):
    turns_df = queries.read_table(spark, get_sample_folder(), "conversations")
    expected = []
    for conv_id, rows in groupby(collect_sorted_rows(turns_df), lambda row: row[0]):
        messages = [row[2:] for row in rows]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert [
        row[:5] for row in collect_sorted_rows(queries.run_chat_round_trip(turns_df))
    ] == expected


def test_empty_tables_produce_empty_reports(spark, corpus_folder):
    folder = corpus_folder()
    reports = [
        *(
            queries.benchmark_overlap,
            queries.token_round_trip,
            queries.toxicity_scores,
            queries.url_verdicts,
        ),
        *(
            queries.near_duplicate_groups,
            queries.document_quality,
            queries.repeated_passages,
        ),
        *(queries.document_shards, queries.page_texts),
        lambda *args: queries.run_chat_round_trip(
            queries.read_table(*args, "conversations")
        ),
    ]
    results = run_concurrently(
        spark,
        [lambda report=report: report(spark, folder).collect() for report in reports],
    )
    assert results == [[]] * len(reports)
