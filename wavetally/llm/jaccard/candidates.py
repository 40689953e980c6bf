"""Generate candidate pairs for the set similarity join using the size-aware algorithm.

With shingles sorted by ascending frequency, two similar sets share at least ``n_witnesses`` shingles in
their prefixes of length ``slack + n_witnesses``. This reduces the join to an overlap join on prefixes.
See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", SIGMOD 2018:

* Small sets enumerate their subsets of size ``n_witnesses`` and are joined to each other on those subsets.
* Large sets scan the inverted list of each shingle and count their overlap with every other set.

A *posting* is one prefix shingle, stored in ``key``. Its ``reach`` is the maximum size of a similar set if
this shingle is the last of the required overlap. Sets in the same *family* are not compared with each other.
"""

from __future__ import annotations

import logging
import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.frames import with_columns, aliased_columns
from wavetally.llm.columns import join_with_hot_key_broadcast
from wavetally.llm.jaccard.similarity import Similarity
from wavetally.llm.storage import RollingCheckpoint
from wavetally.sources.scratch import pin
from wavetally.sources.small import fetch_rows

log = logging.getLogger(__name__)

# Skewed buckets are split into tiles with about this many entries per side.
TILE_SIDE = 256

# A task holds all sets of a tile in memory. Above this set size, tiles get fewer sets so that each side
# stays near 64 MB or holds a single set.
LONG_SET = 1 << 15

# Relative cost of a subset, which is shuffled, versus a list scan step, which is a comparison within one task.
STEPS_PER_SUBSET = 4

# The boundary is chosen among size classes that grow by 10%, so the cost table has a few hundred rows at most.
_SIZE_CLASS = "floor(log(1.1, size))"


def build_inverted_index(
    sets: DataFrame, similarity: Similarity, checkpoint: RollingCheckpoint
) -> DataFrame:
    """Return the postings that can match another, with their list's ``count`` and most representative set (``hub``)."""
    exploded = sets.select("set_no", "size", F.explode("shingles").alias("key"))
    shared_shingles = checkpoint.advance(
        exploded.groupBy("key").count().where("count > 1")
    )
    by_set = (
        join_with_hot_key_broadcast(exploded, shared_shingles, "key")
        .repartition("set_no")
        .groupBy("set_no", "size")
    )
    ordered = by_set.agg(
        *aliased_columns(rare_first="sort_array(collect_list(struct(count, key))).key")
    )

    # Shingles unique to one set sort first in its prefix and do not need to be indexed.
    prefix_length = f"int(greatest({similarity.slack('size')} + {similarity.n_witnesses} - n_own, 0))"
    prefixes = with_columns(ordered, n_own="size - size(rare_first)").where(
        f"{prefix_length} >= {similarity.n_witnesses}"
    )
    prefix_shingles = prefixes.selectExpr(
        "set_no",
        "size",
        "n_own",
        f"posexplode(slice(rare_first, 1, {prefix_length})) AS (at, key)",
    )
    postings = checkpoint.advance(
        prefix_shingles.selectExpr("key", "set_no", "size", "n_own + at AS place")
    )

    # Score how much a set differs from the rest of its list. The hash term breaks ties consistently across lists.
    outlier_score = "(place + pmod(hash(set_no), 65536) / 65536) / size"
    aggregations = aliased_columns(
        count="count(*)", smallest="min(size)", hub=f"min_by(set_no, {outlier_score})"
    )
    list_stats = pin(postings.groupBy("key").agg(*aggregations).where("count > 1"))
    max_match_size = similarity.reach(
        "size", most_common=f"size - place + {similarity.n_witnesses - 1}"
    )
    eligible_postings = join_with_hot_key_broadcast(
        with_columns(postings, reach=max_match_size), list_stats, "key"
    ).where("reach >= smallest")
    return checkpoint.advance(eligible_postings.drop("smallest"))


def find_hub_candidates(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate pairs between each set and the hubs of its inverted lists, at most one per posting."""
    matches = _add_lane_salt(postings.where("set_no != hub")).selectExpr(
        "hub AS node",
        "set_no AS other",
        "1 AS n_shingles",
        f"xxhash64(key, {_assigned_band_expr('count')}, lane) AS tile",
    )
    return _filter_by_min_overlap(matches, similarity)


def find_cross_family_candidates(
    postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all candidate pairs with different ``family`` values, given materialized postings."""
    mixed_postings = _filter_mixed_buckets(postings.drop("count", "hub"))
    aggregations = aliased_columns(
        prefix="sort_array(collect_list(struct(place, key, reach)))",
        n_steps="sum(double(if(family = main, n_others, count - 1)))",
    )
    prefixes = mixed_postings.groupBy("set_no", "family", "size").agg(*aggregations)
    prefixes = pin(prefixes.where(F.size("prefix") >= similarity.n_witnesses))
    boundary = choose_boundary(prefixes, similarity)

    subsets = _filter_mixed_buckets(
        enumerate_subsets(prefixes.where(f"size <= {boundary}"), similarity.n_witnesses)
    )
    subset_entries = with_columns(
        subsets, n_shingles=str(similarity.n_witnesses), seeks="true"
    )
    scan_entries = with_columns(
        mixed_postings.drop("place"), n_shingles="1", seeks=f"size > {boundary}"
    )
    return _filter_by_min_overlap(
        _join_bucket_entries(subset_entries).union(_join_bucket_entries(scan_entries)),
        similarity,
    )


def choose_boundary(prefixes: DataFrame, similarity: Similarity) -> int:
    """Return the size limit for small sets that minimizes the total cost of subset enumeration and list scans."""
    n_permutations = " * ".join(
        f"double(size(prefix) - {i})" for i in range(similarity.n_witnesses)
    )
    n_subsets = f"{n_permutations} / {math.factorial(similarity.n_witnesses)}"
    costs = aliased_columns(
        largest="max(size)", extra=f"sum({STEPS_PER_SUBSET} * {n_subsets} - n_steps)"
    )
    size_classes = fetch_rows(
        prefixes.groupBy(F.expr(_SIZE_CLASS)).agg(*costs).orderBy("largest"),
        "size classes",
    )
    extra_costs = accumulate((row["extra"] for row in size_classes), initial=0)
    _, boundary = min(zip(extra_costs, [0, *(row["largest"] for row in size_classes)]))
    log.info(
        "Sets of up to %d shingles enumerate subsets, and larger ones scan lists",
        boundary,
    )
    return boundary


def enumerate_subsets(prefixes: DataFrame, subset_size: int) -> DataFrame:
    """Return a posting-like row for each prefix subset of ``subset_size``, keyed by a hash of its shingles."""
    subsets = with_columns(prefixes, at="-1", key="0L")
    for n_remaining in range(subset_size, 0, -1):
        extended = with_columns(
            subsets, at=f"explode(sequence(at + 1, size(prefix) - {n_remaining}))"
        )
        subsets = with_columns(extended, key="xxhash64(key, prefix[at].key)")
    return subsets.selectExpr(
        "key", "set_no", "family", "size", "prefix[at].reach AS reach"
    )


def _filter_mixed_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries whose key occurs in more than one family.

    Adds each key's largest family (``main``), total entries (``count``) and entries outside it (``n_others``).
    """
    family_counts = entries.groupBy("key", "family").count().groupBy("key")
    aggregations = aliased_columns(
        main="max_by(family, count)",
        n_others="sum(count) - max(count)",
        count="sum(count)",
    )
    return pin(
        join_with_hot_key_broadcast(
            entries, pin(family_counts.agg(*aggregations).where("n_others > 0")), "key"
        )
    )


def _assigned_band_expr(count: str) -> str:
    return f"pmod(xxhash64(set_no), ceil({count} / {TILE_SIDE}))"


def _all_bands_expr(count: str) -> str:
    return f"explode(sequence(0, ceil({count} / {TILE_SIDE}) - 1))"


def _add_lane_salt(entries: DataFrame) -> DataFrame:
    """Add a ``lane`` salt that subdivides a band. Each size doubling above ``LONG_SET`` gets twice as many new lanes."""
    n_lanes = f"shiftleft(1, int(ceil(log2(size / {LONG_SET}))))"
    return with_columns(
        entries,
        lane=f"if(size > {LONG_SET}, {n_lanes} + pmod(hash(set_no), {n_lanes}), 0)",
    )


def _join_bucket_entries(entries: DataFrame) -> DataFrame:
    """Self-join on ``key``, keeping cross-family pairs within each other's ``reach`` where either has ``seeks`` set.

    The main family is excluded from the left side, so the cost of a bucket dominated by one family is
    roughly linear rather than quadratic. Skewed buckets are spread across tiles.
    """
    entries = _add_lane_salt(entries)
    left = with_columns(
        entries.where("family != main"),
        row=_assigned_band_expr("n_others"),
        col=_all_bands_expr("count"),
    )
    left = with_columns(
        left, seeks="explode(if(seeks, array(true, false), array(true)))"
    )
    right = with_columns(
        entries, row=_all_bands_expr("n_others"), col=_assigned_band_expr("count")
    )
    matches = (
        left.alias("a")
        .join(right.alias("b"), ["key", "row", "col", "seeks"])
        .where(
            "(b.family = b.main OR a.family < b.family) AND a.size <= b.reach AND b.size <= a.reach"
        )
    )
    return matches.selectExpr(
        "least(a.set_no, b.set_no) AS node",
        "greatest(a.set_no, b.set_no) AS other",
        "a.n_shingles",
        "xxhash64(key, row, col, a.lane, b.lane) AS tile",
    )


def _filter_by_min_overlap(matches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct ``(node, other)`` pairs that meet the minimum overlap, each with one of its tiles."""
    pairs = matches.groupBy("node", "other").agg(
        *aliased_columns(n_shingles="sum(n_shingles)", tile="min(tile)")
    )
    return pairs.where(F.col("n_shingles") >= similarity.n_witnesses).drop("n_shingles")
