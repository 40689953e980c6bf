"""Rank suffixes by distributed prefix doubling.

A position's initial rank is its first eight bytes, read as an integer. Each round pairs every position's
rank with the rank one prefix length ahead, sorts the pairs across the cluster, and assigns new ranks,
which order the suffixes by a prefix twice as long. A position is done once its rank is unique. The last
round reaches ``min_bytes``, at which point equal ranks imply equal windows.

Positions stay in blocks of about a megabyte. Pairs are sorted with a sample sort: Spark sorts a sample
to choose splitters, then range-partitions each block's distinct pairs by them. This limits skew, since
even a very common string contributes only one pair per block. The splitters stay in a table; each block,
and each relay that forwards its pairs, receives fewer than ``fan_out`` of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.frames import with_columns, aliased_columns
from wavetally.llm.batches import slice_by_size, map_rows, find_run_starts, sizes_of
from wavetally.llm.storage import RollingCheckpoint, scan_parallelism
from wavetally.llm.suffixes.network import ShuffleRouter
from wavetally.llm.suffixes.parcels import (
    PACKET_SCHEMA,
    decompress_array,
    compress_array,
    unpack_records,
)
from wavetally.llm.suffixes.screen import WORD_BYTES, view_as_words
from wavetally.llm.suffixes.sorting import dense_rank_rows
from wavetally.sources.scratch import pin
from wavetally.sources.small import fetch_rows, collect_as_arrow, create_small_dataframe

SAMPLES_PER_RANGE = 32

# A monotonically increasing id stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33
# Partition limit of Spark's serialized shuffle. A sort uses only as many as the session configures.
_MAX_PARTITIONS = 1 << 24

# A block lists its segments, with each one's smallest doc id and whether it occurs in multiple documents.
# It holds either their content or, after the first round, their ranks.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "digests": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
        "owners": pa.list_(pa.int64()),
        "copied": pa.list_(pa.bool_()),
        "content": pa.binary(),
        "slots": pa.binary(),
        "ranks": pa.binary(),
        "sample": pa.list_(pa.binary()),
    }
)
_NEW_BLOCK_SCHEMA = _BLOCK_SCHEMA.set(0, pa.field("block", pa.int64()))
_RUN_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "first_doc_id": pa.int64(),
    }
)

# ``note`` flags pairs the sender already knows are duplicates. In the last round it holds the smallest doc id.
_PAIR_DTYPE = np.dtype([("left", "u8"), ("right", "u8"), ("note", "i8")])
_UNIQUE = 0
_DONE = -1

Block = Mapping[str, Any]


@dataclass(frozen=True)
class Ranking:
    """Dictionary-encoded ranks of a block: ``slots`` maps each position to an index in the ascending ``ranks``.

    The slots are enough to order pairs within a block, so ``ranks`` can be omitted when no pairs are sent.
    """

    slots: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Ranking:
        if block["content"] is None:
            deltas = (
                decompress_array(block["ranks"], np.uint64)
                if "ranks" in block
                else np.empty(0, np.uint64)
            )
            return cls(decompress_array(block["slots"], np.int32), deltas.cumsum())
        padded = np.frombuffer(block["content"] + bytes(WORD_BYTES - 1), np.uint8)
        words = view_as_words(padded, ">u8").astype(np.uint64)
        distinct_indices, slots = dense_rank_rows(words)
        slots[np.cumsum(block["sizes"])[:, None] - np.arange(1, WORD_BYTES)] = _DONE
        return cls(slots, words.take(distinct_indices))

    def open_positions(self, offset: int) -> np.ndarray:
        """Return the active positions: those with no done position from themselves through ``offset`` ahead.

        At any other position, the extended prefix would contain a unique substring or cross a segment boundary.
        """
        is_active, window_size = self.slots != _DONE, 1
        while window_size <= offset:
            step = min(window_size, offset + 1 - window_size)
            is_active = is_active[:-step] & is_active[step:]
            window_size = window_size + step
        return np.flatnonzero(is_active)

    def pair_up(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active positions, one position per distinct pair in pair order, and each position's pair id."""
        positions = self.open_positions(offset)
        distinct_indices, pair_ids = dense_rank_rows(
            self.slots.take(positions), self.slots[offset:].take(positions)
        )
        return positions, positions.take(distinct_indices), pair_ids


def _compute_doubling_offsets(min_bytes: int) -> list[int]:
    """Return each round's offset: the prefix length ranked so far, capped so prefixes end at ``min_bytes``."""
    offsets, prefix_length = [], WORD_BYTES
    while prefix_length < min_bytes:
        offsets.append(min(prefix_length, min_bytes - prefix_length))
        prefix_length += offsets[-1]
    return offsets


def _sample_stride(block_bytes: int) -> int:
    return max(2 * block_bytes // SAMPLES_PER_RANGE, 1)


def build_blocks(segments: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    """Pack distinct ``segments`` into blocks, co-locating similar ones so their shared pairs are sent once."""
    distinct = segments.groupBy("signature", "digest", "content").agg(
        F.min("doc_id").alias("owners"),
        (F.min("doc_id") < F.max("doc_id")).alias("copied"),
    )
    build_batches = partial(
        _build_block_batches,
        block_bytes,
        _compute_doubling_offsets(min_bytes)[0],
        _sample_stride(block_bytes),
    )
    # Long segments have small signatures, so sorting by the raw signature would skew most bytes to the first task.
    return map_rows(
        distinct.orderBy(F.xxhash64("signature"), "digest"),
        build_batches,
        _NEW_BLOCK_SCHEMA,
    )


def find_first_occurrences(
    blocks: DataFrame,
    min_bytes: int,
    block_bytes: int,
    fan_out: int,
    checkpoint: RollingCheckpoint,
) -> DataFrame:
    """Find the first document containing each window of the materialized ``blocks``.

    Returns ``[start, stop)`` runs of windows within the segment ``digest``, where ``first_doc_id`` is the
    smallest doc id containing the same bytes. Windows found to be unique in earlier rounds are omitted.
    Each round replaces the previous one in ``checkpoint``.
    """
    blocks, n_blocks = _assign_dense_ids(blocks, "block")
    offsets = _compute_doubling_offsets(min_bytes)
    to_blocks = ShuffleRouter(n_blocks, fan_out)
    with scan_parallelism(
        blocks.sparkSession, to_blocks.count_tasks(blocks.sparkSession)
    ):
        for offset, next_offset in pairwise(offsets):
            ranks = _sort_pairs(blocks, to_blocks, offset, is_last=False)
            rerank = partial(
                _update_ranks, offset, next_offset, _sample_stride(block_bytes)
            )
            blocks = checkpoint.advance(
                to_blocks.deliver(ranks, blocks.drop("ranks"), rerank, _BLOCK_SCHEMA),
                large_rows=True,
            )
        first_doc_ids = _sort_pairs(blocks, to_blocks, offsets[-1], is_last=True)
        return checkpoint.advance(
            to_blocks.deliver(
                first_doc_ids,
                blocks.drop("ranks"),
                partial(_extract_runs, offsets[-1]),
                _RUN_SCHEMA,
            )
        )


def _assign_dense_ids(materialized: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Renumber the increasing ids assigned after a sort consecutively from 0. Returns the rows and their count."""
    spark = materialized.sparkSession
    partition_expr = f"shiftright({id_col}, {_ROW_BITS})"
    counts = materialized.groupBy(*aliased_columns(partition=partition_expr)).count()
    count_rows = fetch_rows(counts, "partitions", max_rows=_MAX_PARTITIONS)
    sizes = dict(sorted((row["partition"], row["count"]) for row in count_rows))
    offsets = [
        {"partition": partition_id, "first": first_id}
        for partition_id, first_id in zip(sizes, accumulate(sizes.values(), initial=0))
    ]
    offset_lookup = F.broadcast(
        create_small_dataframe(spark, offsets, "partition long, first long")
    )
    joined = with_columns(materialized, partition=partition_expr).join(
        offset_lookup, "partition"
    )
    numbered = with_columns(
        joined, **{id_col: f"int(first + {id_col} % {1 << _ROW_BITS})"}
    )
    return numbered.select(materialized.columns), sum(sizes.values())


def _build_block_batches(
    block_bytes: int, offset: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << _ROW_BITS)
    for batch in batches:
        sizes = sizes_of(batch["content"])
        n_blocks = sizes.sum() // block_bytes + 1
        for row_slice in slice_by_size(sizes, sizes.sum() // n_blocks + 1):
            content = b"".join(batch["content"][row_slice].to_pylist())
            sample = [
                content[pos : pos + WORD_BYTES]
                + content[pos + offset : pos + offset + WORD_BYTES]
                for pos in range(0, len(content) - offset - WORD_BYTES + 1, stride)
            ]
            block = {
                "block": next(block_ids),
                "sizes": sizes[row_slice],
                "content": content,
                "sample": sample,
            }
            metadata = (
                batch[row_slice]
                .select(["digest", "owners", "copied"])
                .rename_columns({"digest": "digests"})
            )
            yield pa.RecordBatch.from_pylist(
                [block | metadata.to_pydict()], _NEW_BLOCK_SCHEMA
            )


def _iter_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    return (blocks.slice(row, 1).to_pylist()[0] for row in range(blocks.num_rows))


def _sort_pairs(
    blocks: DataFrame, to_blocks: ShuffleRouter, offset: int, is_last: bool
) -> DataFrame:
    """Sort the pairs of all blocks and return packets holding each pair's new rank or smallest doc id."""
    splitters, n_splitters = _choose_splitters(blocks)
    to_ranges = ShuffleRouter(n_splitters + 1, to_blocks.fan_out)
    coarse_splitters = collect_as_arrow(
        splitters.where(f"number % {to_ranges.widths[0]} = 0"),
        "splitters",
        to_ranges.fan_out,
    )
    send = partial(
        _send_pairs,
        _splitters_to_pairs(sorted(coarse_splitters["sign"].to_pylist())),
        to_ranges,
        offset,
        is_last,
    )
    packets = map_rows(blocks.drop("digests", "sample"), send, PACKET_SCHEMA)
    pairs = to_ranges.relay_by_signs(packets, _PAIR_DTYPE, splitters, _search_splitters)
    return to_blocks.relay(
        to_ranges.answer(pairs, partial(_rank_range, to_blocks, is_last)), np.int64
    )


def _choose_splitters(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return the lower bound (``sign``) and id (``number``) of each range but the first, and the splitter count."""
    sample = blocks.select(F.explode("sample").alias("sign")).distinct().orderBy("sign")
    selected = sample.where(
        F.monotonically_increasing_id() % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE // 2
    )
    splitters, n_splitters = _assign_dense_ids(
        pin(with_columns(selected, number="monotonically_increasing_id()")), "number"
    )
    return with_columns(splitters, number="number + 1"), n_splitters


def _splitters_to_pairs(signs: list[bytes]) -> np.ndarray:
    """Convert splitters to records that sort before any other record with the same pair."""
    pairs = np.zeros(len(signs), _PAIR_DTYPE)
    pairs["left"], pairs["right"] = (
        np.frombuffer(b"".join(signs), ">u8").reshape(-1, 2).T
    )
    pairs["note"] = np.iinfo(np.int64).min
    return pairs


def _search_splitters(pairs: np.ndarray, signs: list[bytes]) -> np.ndarray:
    """Count the sorted splitters at or below each pair. Comparing bytes is much faster than comparing records."""
    keys = (
        np.column_stack([pairs["left"], pairs["right"]])
        .astype(">u8")
        .view(f"S{2 * WORD_BYTES}")
        .ravel()
    )
    return np.searchsorted(np.array(signs, keys.dtype), keys, "right")


def _send_pairs(
    splitters: np.ndarray,
    to_ranges: ShuffleRouter,
    offset: int,
    is_last: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in _iter_blocks(batch)):
        ranking = Ranking.of(block)
        positions, representatives, pair_ids = ranking.pair_up(offset)
        pairs = np.empty(len(representatives), _PAIR_DTYPE)
        for side, shift in (("left", 0), ("right", offset)):
            pairs[side] = ranking.ranks.take(
                ranking.slots[shift:].take(representatives)
            )
        if is_last:
            pairs["note"] = _min_by_group(
                np.repeat(block["owners"], block["sizes"])[positions],
                pair_ids,
                len(pairs),
            )
        else:
            pairs["note"] = (
                np.bincount(
                    pair_ids, 1 + np.repeat(block["copied"], block["sizes"])[positions]
                )
                > 1
            )
        range_sizes = np.diff(
            np.searchsorted(pairs, splitters), prepend=0, append=len(pairs)
        )
        range_ids = np.arange(len(range_sizes), dtype=np.int32) * to_ranges.widths[0]
        yield from to_ranges.send(
            pairs, range_ids.repeat(range_sizes), block["block"]
        ).to_batches()


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _rank_range(
    to_blocks: ShuffleRouter, is_last: bool, number: int, parcels: pa.Table
) -> pa.Table:
    pairs, senders, _ = unpack_records(parcels, _PAIR_DTYPE)
    distinct_indices, pair_ids = dense_rank_rows(
        *(pairs[side] - pairs[side].min() for side in ("left", "right"))
    )
    if is_last:
        results = _min_by_group(pairs["note"].copy(), pair_ids, len(distinct_indices))
    else:
        is_duplicate = np.bincount(pair_ids, pairs["note"] + 1) > 1
        results = np.where(is_duplicate, number << 32 | is_duplicate.cumsum(), _UNIQUE)
    return to_blocks.send(results.take(pair_ids), senders, number)


def _update_ranks(
    offset: int, next_offset: int, stride: int, blocks: pa.Table, parcels: pa.Table
) -> pa.Table:
    (block,) = _iter_blocks(blocks)
    previous = Ranking.of(block)
    positions, _, pair_ids = previous.pair_up(offset)
    new_ranks = unpack_records(parcels, np.uint64).records
    is_duplicate = new_ranks != _UNIQUE
    updated = Ranking(
        np.full(len(previous.slots), _DONE, np.int32), new_ranks.compress(is_duplicate)
    )
    updated.slots[positions] = np.where(
        is_duplicate, is_duplicate.cumsum(dtype=np.int32) - 1, _DONE
    ).take(pair_ids)

    sample_positions = updated.open_positions(next_offset)[::stride, None] + [
        0,
        next_offset,
    ]
    if not len(sample_positions):
        return _BLOCK_SCHEMA.empty_table()
    state = {
        "content": None,
        "slots": compress_array(updated.slots),
        "ranks": compress_array(np.diff(updated.ranks, prepend=np.uint64(0))),
        "sample": [
            pair.tobytes()
            for pair in updated.ranks[updated.slots[sample_positions]].astype(">u8")
        ],
    }
    return pa.Table.from_pylist([block | state], _BLOCK_SCHEMA)


def _extract_runs(offset: int, blocks: pa.Table, parcels: pa.Table) -> pa.Table:
    (block,) = _iter_blocks(blocks)
    positions, _, pair_ids = Ranking.of(block).pair_up(offset)
    first_doc_ids = unpack_records(parcels, np.int64).records.take(pair_ids)
    run_starts = np.union1d(
        find_run_starts(first_doc_ids),
        find_run_starts(positions - np.arange(len(positions))),
    )
    bounds = np.cumsum([0, *block["sizes"]])
    segment_indices = np.searchsorted(bounds, positions[run_starts], "right") - 1
    starts = positions[run_starts] - bounds[segment_indices]
    stops = starts + np.diff(run_starts, append=len(positions))
    digests = pc.take(pa.array(block["digests"], pa.binary()), segment_indices)
    return pa.table(
        [
            digests,
            starts.astype(np.int32),
            stops.astype(np.int32),
            first_doc_ids[run_starts],
        ],
        _RUN_SCHEMA,
    )
