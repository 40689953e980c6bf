"""Connect all fingerprints within a Hamming distance: collect statistics, probe for candidates, and verify them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.frames import aliased_columns
from wavetally.llm.batches import slice_by_size, map_rows, sizes_of
from wavetally.llm.simhash import pigeonhole
from wavetally.llm.simhash.components import compute_spanning_edges
from wavetally.llm.simhash.pigeonhole import FINGERPRINT_BITS, FIELD_BITS, ProbePlan
from wavetally.sources.scratch import pin
from wavetally.sources.small import collect_as_arrow

# Skewed cells are verified in tiles of about this many probes by this many indexed fingerprints.
TILE_SIZE = 512

_CANDIDATE_BATCH_SIZE = 1 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "fingerprint": pa.int64(),
        "indexed": pa.bool_(),
        "probes": pa.bool_(),
    }
)
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_BIT_PAIR_SCHEMA = pa.schema({"counts": pa.list_(pa.float64())})


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (node, other) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialised table of distinct values. Each task reduces its verified pairs
    to a spanning forest, so a dense cluster produces about as many edges as it has members.
    """
    entries = pin(
        map_rows(
            fingerprints,
            partial(_generate_entries, plan_probes(fingerprints, max_distance)),
            _ENTRY_SCHEMA,
        )
    )
    return map_rows(_build_tiles(entries), partial(_verify, max_distance), _EDGE_SCHEMA)


def plan_probes(fingerprints: DataFrame, max_distance: int) -> ProbePlan:
    """Build a probe plan from bit co-occurrence counts and field histograms, both of which are bounded in size."""
    n_fingerprints = fingerprints.count()
    partial_counts = map_rows(fingerprints, _count_bit_pairs, _BIT_PAIR_SCHEMA).select(
        F.posexplode("counts")
    )
    sums = collect_as_arrow(
        partial_counts.groupBy("pos").agg(F.sum("col").alias("count")),
        "bit pairs",
        FINGERPRINT_BITS * FINGERPRINT_BITS,
    )
    cooccurrence = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS)
    cooccurrence[sums["pos"].to_numpy()] = sums["count"].to_numpy()
    n_partitions = pigeonhole.count_partitions(n_fingerprints, max_distance)
    partitions = pigeonhole.group_correlated_bits(
        cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
        n_fingerprints,
        n_partitions,
    )

    fields = [
        field
        for partition in partitions
        for field in pigeonhole.split_into_fields(partition)
    ]
    masked = F.array(
        *(
            F.col("fingerprint").bitwiseAND(pigeonhole.build_bit_mask(field))
            for field in fields
        )
    )
    value_counts = (
        fingerprints.select(F.posexplode(masked)).groupBy("pos", "col").count()
    )
    field_ids, values, counts = map(
        np.asarray,
        collect_as_arrow(value_counts, "field values", len(fields) << FIELD_BITS),
    )
    histograms = {
        field: (values[field_ids == index], counts[field_ids == index])
        for index, field in enumerate(fields)
    }
    return ProbePlan(partitions, histograms, n_fingerprints, max_distance)


def _count_bit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for batch in batches:
        bits = pigeonhole.to_bit_matrix(batch["fingerprint"].to_numpy()).astype(
            np.float64
        )
        cooccurrence += bits.T @ bits
    yield pa.record_batch([[cooccurrence.ravel()]], _BIT_PAIR_SCHEMA)


def _generate_entries(
    plan: ProbePlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for columns in plan.entries(batch["fingerprint"].to_numpy()):
            yield pa.record_batch(list(columns), _ENTRY_SCHEMA)


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Split each cell into rows of short ``probes`` and ``indexed`` lists, so that every pair falls in one tile."""
    grids = entries.groupBy("cell").agg(
        *aliased_columns(
            n_entries="count(*)",
            height=f"ceil(count_if(indexed) / {TILE_SIZE})",
            width=f"ceil(count_if(probes) / {TILE_SIZE})",
        )
    )
    # With both sides materialised, adaptive execution can also split a skewed cell in the join.
    grids = pin(grids.where("n_entries > 1 AND height > 0 AND width > 0"))
    tile_row, tile_column = (
        f"pmod(xxhash64(fingerprint), {dimension})" for dimension in ("height", "width")
    )
    index_tiles = f"transform(sequence(0, width - 1), at -> (xxhash64(cell, {tile_row}, at) AS tile, false AS is_probe))"
    probe_tiles = f"transform(sequence(0, height - 1), at -> (xxhash64(cell, at, {tile_column}) AS tile, true AS is_probe))"
    tiled_df = entries.join(grids, "cell").selectExpr(
        "fingerprint",
        f"inline(concat(if(indexed, {index_tiles}, array()), if(probes, {probe_tiles}, array())))",
    )
    aggregations = aliased_columns(
        probes="collect_list(fingerprint) FILTER (WHERE is_probe)",
        indexed="collect_list(fingerprint) FILTER (WHERE NOT is_probe)",
    )
    return tiled_df.groupBy("tile").agg(*aggregations).drop("tile")


def _verify(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_probes = sizes_of(batch["probes"])
        n_indexed = sizes_of(batch["indexed"])
        probes, indexed = (
            batch[name].flatten().to_numpy() for name in ("probes", "indexed")
        )
        counts = np.repeat(n_indexed, n_probes)
        offsets = np.repeat(n_indexed.cumsum() - n_indexed, n_probes)
        for chunk in slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            chunk_counts = counts[chunk]
            queries = np.repeat(probes[chunk], chunk_counts)
            candidates = indexed[
                np.arange(len(queries))
                + np.repeat(
                    offsets[chunk] - (chunk_counts.cumsum() - chunk_counts),
                    chunk_counts,
                )
            ]
            # Every matching pair is found in both directions, so keep only one.
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            ) & (queries > candidates)
            yield pa.record_batch(
                list(compute_spanning_edges(queries[is_match], candidates[is_match])),
                _EDGE_SCHEMA,
            )
