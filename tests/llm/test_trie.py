"""Check the sharded double-array trie against a plain prefix dictionary. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_sorted_rows
from wavetally.llm import digests, queries
from wavetally.llm.trie import build_prefix_trie, shards
from wavetally.llm.trie.double_array import ABSENT, DoubleArrayTrie

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_nodes(conversations):
    """Return the expected report rows, given a list of (role, text) turns per conversation ID."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    bytes_saved = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            bytes_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    rows = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = (len(ids), n_children[prefix], n_leaves[prefix], bytes_saved[prefix])
        rows.append(
            (
                ids[0],
                len(prefix),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def make_conversation_tables(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, rows, TURNS_SCHEMA), table(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )


def random_conversations(seed, count):
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "grüß dich"),
        ("", ""),
        ("us", "erhi"),
    ]
    duplicated_turns = [turns[0], turns[1], turns[2]]
    return {
        conv_id: (
            duplicated_turns
            if conv_id % 3 == 0
            else rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randint(0, 7))
        )
        for conv_id in rng.sample(range(-count, 3 * count), count)
    }


@pytest.mark.parametrize("n_codes", [1, 3, 400])
def test_double_array_stores_only_inserted_prefixes_once_each(n_codes):
    rng = random.Random(n_codes)
    paths = [rng.choices(range(n_codes), k=rng.randint(0, 6)) for _ in range(1200)]

    def flatten(selected_paths):
        return np.array([code for path in selected_paths for code in path]), np.array(
            list(map(len, selected_paths))
        )

    trie = DoubleArrayTrie(*flatten(paths[:800]))
    inserted = {tuple(path[: i + 1]) for path in paths[:800] for i in range(len(path))}
    prefixes = [tuple(path[: i + 1]) for path in paths for i in range(len(path))]
    matches = {
        (prefix, state)
        for prefix, state in zip(prefixes, trie.walk(*flatten(paths)))
        if state != ABSENT
    }
    assert {prefix for prefix, _ in matches} == inserted
    assert len({state for _, state in matches}) == len(matches) == len(inserted)
    assert max(state for _, state in matches) < 1.5 * len(inserted)


@pytest.mark.parametrize("shard_size", [1, 3, 17, 10_000])
def test_nodes_match_brute_force_for_any_shard_size(
    spark, setting, monkeypatch, shard_size
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(shard_size))
    setting("spark.sql.adaptive.coalescePartitions.enabled", str(shard_size != 17))
    monkeypatch.setattr(digests, "BITS_PER_PIECE", 4)
    conversations = random_conversations(shard_size, 300)
    assert collect_sorted_rows(
        queries.find_shared_prefixes(*make_conversation_tables(spark, conversations))
    ) == reference_trie_nodes(conversations)


def test_duplicate_conversations_are_distributed_across_shards(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    paths_df = shards.build_conversation_paths(
        *make_conversation_tables(spark, random_conversations(1, 2400))
    )
    roots_df = shards.compute_shard_nodes(paths_df).where("depth = 0")
    sizes = [size for (size,) in collect_sorted_rows(roots_df, "n_convs")]
    assert len(sizes) == 8 and max(sizes) < 450


def test_edge_case_rows(spark):
    long_text = "ä" * 500_000
    many_turns = [("user", str(i % 7)) for i in range(400)]
    rows = [
        *(
            (1, 5, "user", long_text),
            (1, None, None, "first"),
            (1, 9, "bot", None),
            (1, 9, "bot", None),
        ),
        *(
            (2, -3, "", "first"),
            (2, 0, "user", long_text),
            (None, 0, "user", "nobody's"),
        ),
        *(
            (3, 0, "user", "tie"),
            (3, 0, "bot", "tie"),
            (4, 1, "user", "tie"),
            (4, 0, "bot", "tie"),
        ),
        *(
            (conv_id, i, *turn)
            for conv_id in (5, 2**62)
            for i, turn in enumerate(many_turns)
        ),
    ]
    prefix = [("", "first"), ("user", long_text)]
    tied = [("bot", "tie"), ("user", "tie")]
    expected = {
        1: [*prefix, ("bot", ""), ("bot", "")],
        2: prefix,
        3: tied,
        4: tied,
        5: many_turns,
        2**62: many_turns,
    }
    turns_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "path", "said", "depth", "shard"
    )
    assert collect_sorted_rows(
        queries.find_shared_prefixes(turns_df)
    ) == reference_trie_nodes(expected)


@pytest.mark.parametrize(
    "conversations", [{}, {8: [], 10: []}], ids=["no conversations", "no turns"]
)
def test_empty_tables(spark, conversations):
    tables = make_conversation_tables(spark, conversations)
    assert collect_sorted_rows(
        queries.find_shared_prefixes(*tables)
    ) == reference_trie_nodes(conversations)
    assert collect_sorted_rows(build_prefix_trie(*tables).ends) == [
        (conv_id, 8, 0) for conv_id in conversations
    ]
