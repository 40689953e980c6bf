"""Verify candidates by exact Jaccard similarity and return the similar pairs or their connected components.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated; the longer
they are, the fewer are compared per task. Null, empty and blank texts produce the empty set, which is not
similar to any set, including itself. Rows with null or duplicate ids are each matched on their own text.
Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.frames import with_columns, aliased_columns
from wavetally.llm.columns import join_with_hot_key_broadcast
from wavetally.llm.jaccard.candidates import (
    build_inverted_index,
    find_cross_family_candidates,
    find_hub_candidates,
)
from wavetally.llm.jaccard.sets import DIGEST_COLUMNS, build_shingle_sets
from wavetally.llm.jaccard.similarity import Similarity
from wavetally.llm.simhash.components import connected_components
from wavetally.llm.storage import RollingCheckpoint
from wavetally.sources.scratch import pin

_COMPARISON_SCHEMA = pa.schema(
    dict.fromkeys(("node", "other", "n_common", "n_union"), pa.int64())
)


@dataclass(frozen=True)
class SimilarPairs:
    """The full result of a similarity join. Documents with identical sets are not expanded into pairs.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``class_id`` (the smallest id among
    documents with the same set) and ``n_links`` (the number of other documents similar to it).
    ``links`` has one row per pair of distinct similar sets: ``class_id`` and ``other_class_id`` (smaller id
    first), and the intersection and union sizes ``n_common`` and ``n_union``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all pairs of distinct similar sets.

    Large clusters of near-duplicates produce very many pairs; ``group_similar`` avoids enumerating them.
    """
    with RollingCheckpoint() as set_checkpoint, RollingCheckpoint() as index_checkpoint:
        members, sets = build_shingle_sets(documents, similarity, set_checkpoint)
        postings = build_inverted_index(sets, similarity, index_checkpoint)
        links = pin(
            _verify(
                find_cross_family_candidates(
                    with_columns(postings, family="set_no"), similarity
                ),
                sets,
                similarity,
            )
        )
        classes = pin(
            _build_duplicate_classes(members).join(
                sets.select(*DIGEST_COLUMNS, "set_no"), DIGEST_COLUMNS, "left"
            )
        )

    for join_key, prefix in (("node", ""), ("other", "other_")):
        class_lookup = classes.selectExpr(
            f"set_no AS {join_key}",
            f"class_id AS {prefix}id",
            f"count AS {prefix}copies",
        )
        links = pin(
            join_with_hot_key_broadcast(
                links,
                pin(links.groupBy(join_key).count().join(class_lookup, join_key)),
                join_key,
            ).drop("count")
        )
    neighbors_by_set = links.selectExpr(
        "stack(2, node, other_copies, other, copies) AS (set_no, n)"
    ).groupBy("set_no")
    class_stats = classes.join(
        neighbors_by_set.agg(*aliased_columns(n_partners="sum(n)")), "set_no", "left"
    )
    return SimilarPairs(
        _attach_classes(members, pin(class_stats)).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0, class_id, doc_id) AS class_id",
            "coalesce(count - 1, 0) + coalesce(n_partners, 0) AS n_links",
        ),
        with_columns(links, ids="array_sort(array(id, other_id))").selectExpr(
            "ids[0] AS class_id", "ids[1] AS other_class_id", "n_common", "n_union"
        ),
    )


def group_similar(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    The groups are the connected components of the full similarity graph. To skip most near-duplicate pairs,
    each set is first compared with the hubs of its inverted lists, and sets connected that way are not
    compared with each other.
    """
    with RollingCheckpoint() as set_checkpoint, RollingCheckpoint() as index_checkpoint:
        members, sets = build_shingle_sets(documents, similarity, set_checkpoint)
        postings = build_inverted_index(sets, similarity, index_checkpoint)
        families = connected_components(
            _verify(find_hub_candidates(postings, similarity), sets, similarity)
        )
        postings_with_roots = postings.join(
            families.withColumnRenamed("node", "set_no"), "set_no", "left"
        )
        postings = index_checkpoint.advance(
            with_columns(postings_with_roots, family="coalesce(root, set_no)").drop(
                "root"
            )
        )
        cross_family_links = _verify(
            find_cross_family_candidates(postings, similarity), sets, similarity
        )
        roots = connected_components(
            cross_family_links.select("node", "other").union(families)
        )

        nodes = roots.union(roots.select("root", "root").distinct()).withColumnRenamed(
            "node", "set_no"
        )
        classes = pin(
            _build_duplicate_classes(members).join(
                nodes.join(sets.select("set_no", *DIGEST_COLUMNS), "set_no"),
                DIGEST_COLUMNS,
                "left",
            )
        )

    linked_classes = classes.where("root IS NOT NULL").withColumnRenamed(
        "count", "n_copies"
    )
    components = pin(
        linked_classes.groupBy("root").agg(
            *aliased_columns(count="count(*)", smallest="min(class_id)")
        )
    )
    labelled_classes = join_with_hot_key_broadcast(
        linked_classes, components, "root"
    ).selectExpr(*DIGEST_COLUMNS, "n_copies AS count", "smallest")
    isolated_classes = classes.where("root IS NULL AND count > 1").select(
        *DIGEST_COLUMNS, "count", "class_id"
    )
    return _attach_classes(
        members, pin(labelled_classes.union(isolated_classes))
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(smallest, doc_id) AS component_id"
    )


def _build_duplicate_classes(members: DataFrame) -> DataFrame:
    return (
        members.where("size > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(*aliased_columns(class_id="min(doc_id)", count="count(*)"))
    )


def _attach_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Left-join members to their class. Class columns are null for empty sets and unmatched members."""
    labelled = join_with_hot_key_broadcast(
        members.where("size > 0"), classes, *DIGEST_COLUMNS, how="left"
    )
    return labelled.unionByName(members.where("size = 0"), allowMissingColumns=True)


def _verify(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the candidate pairs that meet the threshold. A set is shuffled once per tile that needs it, not per pair."""
    endpoints = pairs.selectExpr(
        "tile", "stack(2, node, other, other, NULL) AS (set_no, partner)"
    )
    adjacency_lists = endpoints.groupBy("tile", "set_no").agg(
        F.collect_list("partner").alias("partners")
    )
    tiles = adjacency_lists.join(sets.select("set_no", "shingles"), "set_no").groupBy(
        "tile"
    )
    comparisons = tiles.applyInArrow(
        _compare_tile, from_arrow_schema(_COMPARISON_SCHEMA)
    )
    return comparisons.where(similarity.holds("n_common", "n_union"))


def _compare_tile(tile: pa.Table) -> pa.Table:
    set_ids = tile["set_no"].to_pylist()
    sets = {
        set_id: shingles.values.to_numpy()
        for set_id, shingles in zip(set_ids, tile["shingles"])
    }
    comparisons = []
    for set_id, candidate_ids in zip(set_ids, tile["partners"].to_pylist()):
        if candidate_ids:
            query_set = sets[set_id]
            candidate_sets = [sets[candidate_id] for candidate_id in candidate_ids]
            sizes = np.array(list(map(len, candidate_sets)))
            candidate_shingles = np.concatenate(candidate_sets)
            is_common = (
                query_set.take(
                    np.searchsorted(query_set, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            n_common = np.add.reduceat(
                is_common, np.cumsum(sizes) - sizes, dtype=np.int64
            )
            comparisons.append(
                [
                    np.full(len(candidate_ids), set_id),
                    candidate_ids,
                    n_common,
                    len(query_set) + sizes - n_common,
                ]
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*comparisons)],
        schema=_COMPARISON_SCHEMA,
    )
