"""Combine per-shard tries by merging the boundary nodes shared by adjacent shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wavetally.frames import with_columns, aliased_columns
from wavetally.llm.columns import broadcast_if_small
from wavetally.llm.storage import RollingCheckpoint, write_and_read
from wavetally.llm.trie.shards import build_conversation_paths, compute_shard_nodes
from wavetally.sources.scratch import create_process_scratch_folder, pin

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, where each node represents the first ``depth`` turns of its conversations.

    ``nodes`` is keyed by ``depth`` and the smallest ``conv_id`` with that prefix. It also has
    ``parent_conv_id`` (null for the root), ``n_bytes`` (text size of the last turn), ``n_convs`` and
    ``n_children``. Two metrics cover the node's subtree, including the node itself: ``n_leaves``, and
    ``saved_bytes``, the duplicate text skipped by processing each node only once.
    ``ends`` maps each conversation (``member_id``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from ``turns`` (conv_id, turn, role, text). ``conv_ids`` can add conversations with no turns.

    Turns are compared by a SHA-256 digest of role and text, truncated to 128 bits. A null role or text is
    treated as empty. Turns are sorted by ``turn`` (nulls first), then role, then digest, so the result is
    independent of row order. Duplicate rows count as separate turns. Rows with a null ``conv_id`` and any
    extra columns are ignored. With no conversations, the trie has no nodes, not even a root.

    There is no limit on text length or on the number of identical conversations. The digests of a single
    conversation (about 50 bytes per turn) must fit in one task's memory.
    """
    scratch_dir = create_process_scratch_folder(turns.sparkSession)
    with RollingCheckpoint() as checkpoint:
        shard_nodes = write_and_read(
            compute_shard_nodes(
                checkpoint.advance(build_conversation_paths(turns, conv_ids))
            ),
            f"{scratch_dir}/nodes",
        )
    boundary_nodes = shard_nodes.where("rim IS NOT NULL").drop("ending")
    merged_nodes = pin(_merge_boundary_nodes(boundary_nodes))
    # Include the shard in the join key to avoid skew on nodes with many children.
    id_mapping = broadcast_if_small(
        pin(
            boundary_nodes.select("shard", "rim").join(
                merged_nodes.selectExpr("rim", "conv_id AS id"), "rim"
            )
        )
    )

    interior_nodes = (
        shard_nodes.where("rim IS NULL")
        .drop("rim")
        .withColumnRenamed("parent_rim", "rim")
    )
    reparented_nodes = with_columns(
        interior_nodes.join(id_mapping, ["shard", "rim"]), parent_conv_id="id"
    )
    columns = ("conv_id", "depth", "parent_conv_id", "n_bytes", *_COUNT_COLUMNS)
    nodes = (
        interior_nodes.where("rim IS NULL")
        .select(*columns)
        .union(reparented_nodes.select(*columns))
        .union(merged_nodes.select(*columns))
    )

    ends = shard_nodes.selectExpr(
        "shard", "rim", "explode(ending) AS member_id", "conv_id", "depth"
    )
    boundary_ends = ends.join(id_mapping, ["shard", "rim"]).select(
        "member_id", "id", "depth"
    )
    return PrefixTrie(
        nodes, ends.where("rim IS NULL").drop("shard", "rim").union(boundary_ends)
    )


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard rows of each boundary node into a single row.

    A plain sum would count a shared node once per shard. To avoid this, each node is assigned an owner
    shard, preferably one where it has children. The other shards correct all ancestor counts for their duplicate.
    """
    owners = boundary_nodes.groupBy("rim").agg(
        *aliased_columns(owner="max(struct(n_children > 0, shard)).shard")
    )
    flagged_nodes = with_columns(
        boundary_nodes.join(owners, "rim"), is_copy="shard != owner"
    )

    # A shard's boundary is a common prefix plus two branches, so depth order puts all descendants after a node.
    def sum_over_subtree_duplicates(expr: str) -> str:
        window_frame = "ORDER BY depth DESC RANGE UNBOUNDED PRECEDING"
        sql_prefix = f"sum(if(is_copy, {expr}, 0)) OVER (PARTITION BY shard"
        return f"if(branch = 0, {sql_prefix} {window_frame}), {sql_prefix}, branch {window_frame}))"

    corrected = with_columns(
        flagged_nodes,
        n_leaves=f"n_leaves - {sum_over_subtree_duplicates('int(n_children = 0)')}",
        saved_bytes=f"saved_bytes + {sum_over_subtree_duplicates('n_bytes')}",
    )
    aggregations = aliased_columns(
        conv_id="min(conv_id)",
        n_copies="count_if(is_copy)",
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
    )
    merged = pin(
        corrected.groupBy("rim", "parent_rim", "depth", "n_bytes").agg(*aggregations)
    )
    duplicate_child_counts = merged.groupBy(*aliased_columns(rim="parent_rim")).agg(
        *aliased_columns(n_surplus="sum(n_copies)")
    )
    parents = merged.selectExpr("rim AS parent_rim", "conv_id AS parent_conv_id")
    joined = merged.join(duplicate_child_counts, "rim", "left").join(
        parents, "parent_rim", "left"
    )
    return with_columns(joined, n_children="n_children - coalesce(n_surplus, 0)")
