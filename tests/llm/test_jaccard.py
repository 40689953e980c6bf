"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_folder
from wavetally.llm import columns, queries
from wavetally.llm.jaccard import (
    Similarity,
    candidates,
    find_similar_pairs,
    group_similar,
    join,
)


def reference_shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, percent):
    """Return the index pairs of non-empty sets with a Jaccard similarity of at least ``percent`` percent."""
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        if Fraction(len(left & right), len(left | right)) >= Fraction(percent, 100)
    ]


def reference_clusters(rows, similarity=Similarity()):
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for _, text in rows
    ]
    clusters = [{index} for index in range(len(rows))]
    for i, j in reference_similar_pairs(shingle_sets, similarity.percent):
        if clusters[i] is not clusters[j]:
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in cluster if rows[index][0] is not None),
            default=None,
        )
        for cluster in clusters
    ]
    result = [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
        words[index : index + rng.randint(0, len(words) > 1)] = generate_text(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Randomly edited variants of texts of different lengths, so many pairs fall near any similarity threshold."""
    rng = random.Random(5)
    texts = [None, None, "", " \t\n", "one", "ONE", "one\x0btwo", "One two", "É", "é"]
    for n_words in (4, 11, 12, 13, 22, 31, 45, 70, 150, 400):
        variants = [
            f"{generate_text(n_words, n_words)} {generate_text('footer', n_words // 3)}"
        ]
        for _ in range(18):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + n_words // 50)
                )
            )
        texts += variants
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (Similarity(), 0),
        (Similarity(), 10**6),
        (Similarity(5, 80, 3), 40),
        (Similarity(1, 50), 25),
    ],
    ids=["lists only", "subsets only", "both", "one witness"],
)
def test_pairs_match_brute_force_for_any_boundary(
    spark, corpus, monkeypatch, similarity, boundary
):
    monkeypatch.setattr(candidates, "choose_boundary", lambda *_: boundary)
    monkeypatch.setattr(candidates, "TILE_SIDE", 4)
    monkeypatch.setattr(columns, "FREQUENT_KEYS", 20)
    ids, shingle_sets = zip(
        *(
            (doc_id, reference_shingles(text, similarity.shingle_words))
            for doc_id, text in sorted(corpus)
        )
    )
    canonical_ids = [
        ids[shingle_sets.index(shingles)] if shingles else doc_id
        for doc_id, shingles in zip(ids, shingle_sets)
    ]
    pairs = reference_similar_pairs(shingle_sets, similarity.percent)
    expected = {
        (
            *sorted((canonical_ids[a], canonical_ids[b])),
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
        if shingle_sets[a] != shingle_sets[b]
    }
    result = find_similar_pairs(table(spark, corpus), similarity)
    assert any(
        100 * n_common == similarity.percent * n_union
        for *_, n_common, n_union in expected
    )
    assert collect_sorted_rows(result.links) == sorted(expected)
    assert collect_sorted_rows(result.members) == [
        (
            ids[i],
            len(shingle_sets[i]),
            canonical_ids[i],
            sum(i in pair for pair in pairs),
        )
        for i in range(len(ids))
    ]


def test_clusters_match_brute_force_on_edge_case_rows(spark, corpus, monkeypatch):
    monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(columns, "FREQUENT_KEYS", 3)
    long_text = generate_text("long", 60_000)
    rows = [
        *corpus,
        *corpus[20:24],
        (None, corpus[40][1]),
        (None, "alone"),
        (corpus[50][0], corpus[90][1]),
    ]
    rows += [(2000, long_text), (2001, f"{long_text} and more")]
    documents = with_conflicting_columns(
        table(spark, rows), "size", "set", "tag", "row_key", "component_id"
    )
    assert collect_sorted_rows(group_similar(documents)) == reference_clusters(rows)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_text("crowd", 300)
    pair_counts = []
    verify = join._verify
    rows = list(
        enumerate(
            [original] * 200
            + [apply_random_edits(rng, original, 2) for _ in range(1500)]
        )
    )

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(join, "_verify", verify_spy)
    assert set(
        collect_sorted_rows(group_similar(table(spark, rows)), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) < 20 * len(rows)


@pytest.mark.parametrize("only_groups", [False, True])
def test_limits_long_near_duplicates_per_task(spark, monkeypatch, only_groups):
    rng = random.Random(2)
    original = generate_text("book", 300)
    docs_per_tile = []
    verify = join._verify
    rows = list(
        enumerate(
            dict.fromkeys(apply_random_edits(rng, original, 3) for _ in range(150))
        )
    )

    def verify_spy(pairs, *args):
        tile_counts = (
            pairs.selectExpr("tile", "explode(array(node, other))")
            .distinct()
            .groupBy("tile")
            .count()
        )
        docs_per_tile.extend(row["count"] for row in tile_counts.collect())
        return verify(pairs, *args)

    monkeypatch.setattr(join, "_verify", verify_spy)
    monkeypatch.setattr(candidates, "LONG_SET", 20)
    if only_groups:
        assert collect_sorted_rows(
            group_similar(table(spark, rows))
        ) == reference_clusters(rows)
    else:
        degrees = Counter(
            chain(
                *reference_similar_pairs(
                    [reference_shingles(text, 3) for _, text in rows], 90
                )
            )
        )
        members = find_similar_pairs(table(spark, rows)).members
        assert collect_sorted_rows(members, "doc_id", "n_links") == [
            (doc_id, degrees[doc_id]) for doc_id, _ in rows
        ]
    assert max(docs_per_tile) < len(rows) / 3


def test_boundary_minimizes_total_cost(spark):
    def compute_boundary(*size_classes):
        rows = [
            (size, [0] * length, length * (count - 1))
            for size, length, count in size_classes
            for _ in range(count)
        ]
        prefixes = table(
            spark, rows, "size bigint, prefix array<bigint>, n_steps bigint"
        )
        return candidates.choose_boundary(prefixes, Similarity())

    short_and_frequent = (20, 4, 50)
    long_and_rare = (900, 92, 2)
    assert compute_boundary(short_and_frequent, long_and_rare) == 20
    assert compute_boundary((20, 4, 2), long_and_rare) == 0
    assert (
        compute_boundary((10, 3, 2), short_and_frequent, (100, 12, 80), long_and_rare)
        == 100
    )


def test_report_matches_brute_force(spark):
    rows = collect_sorted_rows(
        queries.read_table(spark, get_sample_folder("sf0.01"), "documents"),
        "doc_id",
        "text",
    )
    assert collect_sorted_rows(
        queries.find_similar_documents(spark, get_sample_folder("sf0.01"))
    ) == reference_clusters(rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    result = find_similar_pairs(table(spark, []))
    assert (
        result.members.isEmpty()
        and result.links.isEmpty()
        and group_similar(table(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError, match="from 1 to 100"):
        Similarity(percent=0.9)
