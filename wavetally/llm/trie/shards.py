"""Range-partition conversations into shards and compute each shard's nodes with a double-array trie.

A conversation is encoded as a ``path``, the concatenation of its turn digests. Shards are ranges of the
sorted paths, with ties broken by id, so they stay balanced even when many conversations share a prefix.
A node's conversations are contiguous in this order, so a node can span shards only if it is on its shard's
first or last path. These are the *boundary* nodes (see the ``rim`` column). Other nodes need no merging.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.batches import (
    build_list_array,
    map_rows,
    find_run_starts,
    sizes_of,
    iter_column_slices,
)
from wavetally.llm.columns import text_or_empty
from wavetally.llm.trie.double_array import ROOT, DoubleArrayTrie

TURN_BYTES = 16

SHARD_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("shard", "conv_id", "depth", "parent_conv_id", "n_bytes"), pa.int64()
        ),
        **dict.fromkeys(
            ("n_convs", "n_children", "n_leaves", "saved_bytes"), pa.int64()
        ),
        "ending": pa.list_(pa.int64()),
        # Shard-independent keys for the node and its parent. Each is null unless that node is on the boundary.
        "rim": pa.binary(),
        "parent_rim": pa.binary(),
        # For boundary nodes: -1 if only on the first path, 1 if only on the last path, 0 if on both.
        "branch": pa.int8(),
    }
)


def build_conversation_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` and text ``sizes`` in bytes, without shuffling the text itself."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    digest = F.substring(
        F.sha2(F.concat(F.sha2(role, 256), text), 256), 1, 2 * TURN_BYTES
    )
    turn_struct = F.struct(
        "turn",
        role.alias("role"),
        digest.alias("digest"),
        F.octet_length(text).alias("size"),
    )
    hashed_turns = turns.select(
        F.col("conv_id").cast("long"), turn_struct.alias("said")
    )
    if conv_ids is not None:
        hashed_turns = hashed_turns.unionByName(
            conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True
        )
    conversations = (
        hashed_turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    return conversations.selectExpr(
        "conv_id", "unhex(array_join(said.digest, '')) AS path", "said.size AS sizes"
    )


def compute_shard_nodes(paths: DataFrame) -> DataFrame:
    """Compute ``SHARD_NODE_SCHEMA`` rows from materialized paths. Boundary node counts cover only their own shard."""
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    return map_rows(sorted_paths, _summarize_shards, SHARD_NODE_SCHEMA)


def _summarize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        summarize_shard(batch[row_slice])
        for batch in batches
        for row_slice in iter_column_slices(batch["path"])
    )


def _assign_dense_codes(digest_bytes: bytes, depths: np.ndarray) -> np.ndarray:
    """Dictionary-encode turns in level order, so new siblings get adjacent codes and pack tightly."""
    level_order = np.argsort(depths, kind="stable")
    digests = pa.Array.from_buffers(
        pa.binary(TURN_BYTES), len(depths), [None, pa.py_buffer(digest_bytes)]
    )
    codes = np.empty(len(depths), np.int64)
    codes[level_order] = (
        digests.take(level_order).dictionary_encode().indices.to_numpy()
    )
    return codes


def _compute_prefix_digests(path: bytes) -> list[bytes]:
    """Return a digest for each prefix of ``path``, starting with the empty prefix."""
    turns = (
        path[start : start + TURN_BYTES] for start in range(0, len(path), TURN_BYTES)
    )
    return list(
        accumulate(
            turns,
            lambda acc, turn: hashlib.sha256(acc + turn).digest()[:TURN_BYTES],
            initial=b"",
        )
    )


def summarize_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build a double-array trie from a shard's sorted paths and return one row of statistics per node."""
    conv_ids = shard["conv_id"].to_numpy()
    paths = shard["path"].to_pylist()
    lengths = sizes_of(shard["sizes"])
    end_offsets = np.cumsum(lengths)
    turn_depths = (
        np.arange(end_offsets[-1]) - np.repeat(end_offsets - lengths, lengths) + 1
    )
    codes = _assign_dense_codes(b"".join(paths), turn_depths)
    trie = DoubleArrayTrie(codes, lengths)
    visited = trie.walk(codes, lengths)
    parent = trie.check
    n_slots = len(trie.check)

    depth, n_bytes = np.zeros((2, n_slots), np.int64)
    depth[visited], n_bytes[visited] = turn_depths, shard["sizes"].flatten().to_numpy()
    n_convs = np.bincount(visited, minlength=n_slots)
    min_conv_id = np.full(n_slots, conv_ids.max())
    np.minimum.at(min_conv_id, visited, np.repeat(conv_ids, lengths))
    n_convs[ROOT], min_conv_id[ROOT] = len(conv_ids), conv_ids.min()

    states = np.flatnonzero(n_convs)
    bottom_up_states = states[np.argsort(-depth[states], kind="stable")][:-1]
    n_children = np.bincount(parent[bottom_up_states], minlength=n_slots)
    subtree_totals = np.column_stack([n_children == 0, (n_convs - 1) * n_bytes])
    for level in np.split(
        bottom_up_states, find_run_starts(depth[bottom_up_states])[1:]
    ):
        np.add.at(subtree_totals, parent[level], subtree_totals[level])

    terminal_states = np.where(lengths > 0, np.append(ROOT, visited)[end_offsets], ROOT)
    ending_conv_ids = build_list_array(
        conv_ids[np.argsort(terminal_states)],
        np.bincount(terminal_states, minlength=n_slots)[states],
    )
    boundary_keys = np.full(n_slots, None, object)
    branch = np.zeros(n_slots, np.int8)
    for path_index, side in ((0, -1), (-1, 1)):
        path_states = np.append(
            ROOT,
            visited[
                end_offsets[path_index] - lengths[path_index] : end_offsets[path_index]
            ],
        )
        boundary_keys[path_states] = np.array(
            _compute_prefix_digests(paths[path_index]), object
        )
        branch[path_states] += side
    parents = np.maximum(parent[states], ROOT)
    is_root = states == ROOT
    columns = [
        *(np.full(len(states), conv_ids[0]), min_conv_id[states], depth[states]),
        *(
            pa.array(min_conv_id[parents], mask=is_root),
            n_bytes[states],
            n_convs[states],
            n_children[states],
        ),
        *(subtree_totals[states, 0], subtree_totals[states, 1], ending_conv_ids),
        *(
            pa.array(boundary_keys[states], pa.binary()),
            pa.array(boundary_keys[parents], pa.binary(), mask=is_root),
            branch[states],
        ),
    ]
    return pa.record_batch(columns, schema=SHARD_NODE_SCHEMA)
