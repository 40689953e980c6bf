"""Tests that winnowing-based decontamination matches a brute-force n-gram comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wavetally.llm import columns, decontamination, queries
from wavetally.llm.decontamination import drop_contaminated, mark_contamination, winnow

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG_ITEM = generate_text("item", 40).split()
BENCHMARK = [
    *[(2, " ".join(LONG_ITEM))] * 2,
    (10, " ".join(LONG_ITEM[25:]) + " " + generate_text("tail", 8)),
    (3, "Seven words make this short item whole"),
    (4, "Ünique"),
    (5, "ha " * 12),
    (None, "item without id"),
    (6, None),
    (7, " ... "),
]
CORPUS = [
    # Overlaps just below, at and above the window size, at every offset.
    *[
        (
            100 * size + offset,
            " ".join(
                [
                    generate_text(offset, offset),
                    *LONG_ITEM[offset : offset + size],
                    generate_text(size, offset % 3),
                ]
            ),
        )
        for size in (9, 10, 17)
        for offset in range(31)
    ],
    (
        1,
        "SEVEN words, make;this\nshort_item whole! And seven words make this short item.",
    ),
    (2, "ünique ÜNIQUE an item without id"),
    (3, "ha " * 30),
    (4, f"{generate_text('long', 60_000)} {' '.join(LONG_ITEM)}"),
    *[(5, " ".join(LONG_ITEM))] * 2,
    (5, "another text under the same id"),
    (None, " ".join(LONG_ITEM[3:20])),
    (6, None),
    (7, ""),
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, window_words):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        item = split_words(item)
        size = min(len(item), window_words)
        windows = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize(
    ("window_words", "gram_words", "max_broadcast"), [(10, 5, 1 << 20), (6, 2, -1)]
)
def test_hits_match_brute_force(
    spark, monkeypatch, window_words, gram_words, max_broadcast
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", max_broadcast)
    documents = with_conflicting_columns(table(spark, CORPUS), "n_hit")
    benchmark = with_conflicting_columns(table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    marked = mark_contamination(
        documents, benchmark, window_words=window_words, gram_words=gram_words
    )
    rows = collect_and_check_passthrough(marked)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(CORPUS)
    for row in rows:
        spans = [(span["start"], span["end"]) for span in row["hit_spans"]]
        hit_positions = [
            position for start, end in spans for position in range(start, end)
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == reference_contamination(row["text"], window_words)
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        assert all(span[1] < next_span[0] for span, next_span in zip(spans, spans[1:]))


def test_winnowing_selects_few_ngrams_and_covers_every_window(spark):
    fingerprints = winnow(
        table(spark, [(generate_text(1, 5_000).split(),)], "words array<string>"),
        {10: 5},
    )
    positions = [
        position for (position,) in collect_sorted_rows(fingerprints, "position")
    ]
    assert 0.25 < len(positions) / 5_000 < 0.32
    assert (
        max(end - start for start, end in zip([-1, *positions], [*positions, 4_996]))
        <= 6
    )
    assert "Python" not in get_physical_plan(fingerprints)


def test_drop_contaminated_preserves_clean_rows(spark):
    documents = with_conflicting_columns(
        table(spark, [(1, "an Item without ID"), (2, "item without"), (3, None)])
    )
    clean_df = drop_contaminated(documents, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.columns == documents.columns
    assert sorted(row["doc_id"] for row in collect_and_check_passthrough(clean_df)) == [
        2,
        3,
    ]


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    texts = [
        (codepoint, f"one{chr(codepoint)}two")
        for codepoint in (*range(0x180), 0x2028, 0x3000, 0x1F600)
    ]
    marked = mark_contamination(
        table(spark, texts), table(spark, [(1, "one two")], BENCHMARK_SCHEMA)
    )
    word_counts = {codepoint: len(split_words(text)) for codepoint, text in texts}
    assert set(collect_sorted_rows(marked, "doc_id", "n_words", "contaminated")) == {
        (*entry, entry[1] == 2) for entry in word_counts.items()
    }


def test_empty_benchmark_produces_no_hits(spark):
    marked = mark_contamination(
        table(spark, [(1, "two words")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        marked, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]


def test_prefix_shared_by_all_items_does_not_cause_join_fanout(spark, corpus_folder):
    prefix = generate_text("stem", 21)
    items = [
        (item_id, f"{prefix} item{item_id} {generate_text(item_id, 12)}")
        for item_id in range(300)
    ]
    documents = [(doc_id, f"{prefix} document{doc_id}") for doc_id in range(200)]
    documents += [
        (200, generate_text(7, 12)),
        (201, f"{generate_text(30, 12)} and {generate_text(4, 12)}"),
        (202, "clean"),
    ]
    matches, _ = decontamination._find_matches(
        table(spark, documents), table(spark, items, BENCHMARK_SCHEMA), 10, 5
    )
    assert matches.count() == 200 * 12 + 3 * 3

    expected = [*[range(300)] * 200, [7], [30, 4], []]
    digests = [
        hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        for ids in expected
    ]
    report = queries.benchmark_overlap(
        spark, corpus_folder(documents=documents, benchmark=items)
    )
    assert collect_sorted_rows(report, "doc_id", "n_items", "items_sha256") == list(
        zip(range(203), map(len, expected), digests)
    )
