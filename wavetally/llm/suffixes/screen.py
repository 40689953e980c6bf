"""Filter out suffixes that are guaranteed to be unique before ranking.

Each window of ``min_bytes`` has an anchor (minimizer): the smallest hash among its substrings of half
that length. Equal windows have equal anchors, so a window cannot occur in another document unless its
anchor does. Screening has no false negatives but does not confirm duplicates; hash collisions only add
candidates to rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.batches import (
    map_rows,
    find_run_starts,
    sizes_of,
    iter_column_slices,
)
from wavetally.llm.columns import broadcast_if_small
from wavetally.llm.suffixes.network import ShuffleRouter
from wavetally.llm.suffixes.parcels import PACKET_SCHEMA, unpack_records
from wavetally.sources.scratch import pin

WORD_BYTES = 8

# Longer segments are split so that a very large document is ranked across multiple tasks.
MAX_SEGMENT_WINDOWS = 1 << 16

SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "offset": pa.int32(),
        "signature": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
    }
)

# A run of ``count`` windows with the same anchor. ``block`` identifies the block holding the document.
_ANCHOR_DTYPE = np.dtype(
    [
        ("hash", "u4"),
        ("doc_id", "i8"),
        ("block", "u4"),
        ("start", "u4"),
        ("count", "u4"),
        ("shared", "?"),
    ]
)

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing is several times faster on batches that fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


def find_candidate_segments(
    documents: DataFrame, min_bytes: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Find segments of ``documents`` (doc_id, text_hash, content) whose windows may occur in another document.

    Each segment has its ``offset`` in the document, its ``content`` and a content ``digest``. Similar
    segments tend to have the same ``signature``, which is their smallest anchor.
    """
    documents, n_bytes = _deduplicate_skewed_rows(
        documents.where(F.length("content") >= min_bytes), block_bytes
    )
    n_blocks = n_bytes // block_bytes + 1
    blocks = documents.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_blocks)).cast("int")
    )
    to_buckets = ShuffleRouter(n_blocks // 2 + 1, fan_out)
    to_blocks = ShuffleRouter(n_blocks, fan_out)
    anchors = to_buckets.relay(
        map_rows(blocks, partial(_send_anchors, min_bytes, to_buckets), PACKET_SCHEMA),
        _ANCHOR_DTYPE,
    )
    shared_anchors = to_blocks.relay(
        to_buckets.answer(anchors, partial(_send_shared_anchors, to_blocks)),
        _ANCHOR_DTYPE,
    )
    return to_blocks.deliver(
        shared_anchors, blocks, partial(_extract_segments, min_bytes), SEGMENT_SCHEMA
    )


def _deduplicate_skewed_rows(
    documents: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Deduplicate rows whose copies would overflow a block. Returns the remaining rows and their total bytes.

    Duplicate rows yield the same segments, so nothing is lost. They are combined before the shuffle.
    """
    key_cols = ["doc_id", "text_hash"]
    counts = documents.groupBy(*key_cols, F.length("content").alias("size")).count()
    is_skewed = f"count > 1 AND count * size > {block_bytes}"
    n_bytes, n_skewed_keys = counts.selectExpr(
        f"sum(if({is_skewed}, 1, count) * size)", f"count_if({is_skewed})"
    ).first()
    if n_skewed_keys:
        skewed_keys = broadcast_if_small(pin(counts.where(is_skewed).select(*key_cols)))
        documents = documents.join(skewed_keys, key_cols, "anti").union(
            pin(documents.join(skewed_keys, key_cols, "semi").distinct())
        )
    return documents, n_bytes or 0


def view_as_words(content: np.ndarray, dtype: str) -> np.ndarray:
    """View ``content`` as overlapping 8-byte integers, one starting at each position."""
    return np.ndarray(len(content) - WORD_BYTES + 1, dtype, content, strides=(1,))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _compute_window_anchors(content: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of every window in ``content``."""
    gram_bytes = max(min_bytes // 2, WORD_BYTES)
    hashes = _mix_hash(view_as_words(content, "<u8"))
    hashed_bytes = WORD_BYTES
    while hashed_bytes < gram_bytes:
        step = min(hashed_bytes, gram_bytes - hashed_bytes)
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
        hashed_bytes = hashed_bytes + step
    n_covered, n_grams = 1, min_bytes - gram_bytes + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_anchors(
    documents: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of windows with the same anchor in ``documents``, and each run's full 64-bit hash."""
    content = np.frombuffer(b"".join(documents["content"].to_pylist()), np.uint8)
    sizes = sizes_of(documents["content"])
    doc_offsets = sizes.cumsum() - sizes
    is_run_start = np.zeros(len(content) - min_bytes + 1, bool)
    is_run_start[doc_offsets] = is_run_start[::_WINDOW_BATCH_SIZE] = True
    run_hashes = []
    for offset in range(0, len(is_run_start), _WINDOW_BATCH_SIZE):
        hashes = _compute_window_anchors(
            content[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1], min_bytes
        )
        batch_mask = is_run_start[offset : offset + _WINDOW_BATCH_SIZE]
        batch_mask[1:] |= hashes[1:] != hashes[:-1]
        run_hashes.append(hashes[batch_mask])

    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(is_run_start)),
        (doc_offsets + sizes)[rows] - min_bytes + 1,
    )
    in_bounds = stops > starts
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    rows = rows[in_bounds]
    hashes = _mix_hash(np.concatenate(run_hashes)[in_bounds])
    anchors = np.zeros(len(starts), _ANCHOR_DTYPE)
    anchors["hash"], anchors["start"], anchors["count"] = (
        hashes,
        starts - doc_offsets[rows],
        stops - starts,
    )
    for name in ("doc_id", "block"):
        anchors[name] = documents[name].to_numpy()[rows]
    return anchors, hashes


def _find_shared_anchors(
    anchors: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of anchors whose hash is known to be in multiple documents, and one anchor index per hash."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    doc_ids = anchors["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    is_shared |= np.logical_or.reduceat(anchors["shared"][order], starts)
    shared_mask = np.empty(len(anchors), bool)
    shared_mask[order] = np.repeat(is_shared, np.diff(starts, append=len(anchors)))
    return shared_mask, order[starts]


def _send_anchors(
    min_bytes: int, to_buckets: ShuffleRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_column_slices(batch["content"]):
            anchors, hashes = _find_anchors(batch[row_slice], min_bytes)
            anchors["shared"], representatives = _find_shared_anchors(anchors, hashes)
            # For a hash already known to be shared, only one anchor needs to reach its bucket to flag the others
            # there. Salt the rest so that a passage common to most documents does not skew any bucket.
            salts = np.where(
                anchors["shared"],
                _mix_hash(anchors["doc_id"].astype(np.uint64)),
                np.uint64(0),
            )
            salts[representatives] = 0
            buckets = ((hashes + salts) >> np.uint64(32)) % to_buckets.size
            yield from to_buckets.send(
                anchors, buckets.astype(np.int32), int(anchors["block"][0])
            ).to_batches()


def _send_shared_anchors(
    to_blocks: ShuffleRouter, bucket: int, parcels: pa.Table
) -> pa.Table:
    anchors = unpack_records(parcels, _ANCHOR_DTYPE).records
    shared_anchors = anchors.compress(
        _find_shared_anchors(anchors, anchors["hash"].copy())[0]
    )
    return to_blocks.send(
        shared_anchors, shared_anchors["block"].astype(np.int32), bucket
    )


def _extract_segments(
    min_bytes: int, documents: pa.Table, parcels: pa.Table
) -> pa.Table:
    anchors = unpack_records(parcels, _ANCHOR_DTYPE).records
    anchors = anchors.take(np.lexsort((anchors["start"], anchors["doc_id"])))
    doc_ids = documents["doc_id"].to_numpy()
    text_hashes = documents["text_hash"].to_numpy()
    lower_bounds, upper_bounds = (
        np.searchsorted(anchors["doc_id"], doc_ids, side) for side in ("left", "right")
    )
    segments = []
    for row in np.flatnonzero(upper_bounds > lower_bounds).tolist():
        content = documents["content"][row].as_py()
        doc_anchors = anchors[lower_bounds[row] : upper_bounds[row]]
        max_ends = np.maximum.accumulate(doc_anchors["start"] + doc_anchors["count"])
        run_starts = np.flatnonzero(
            np.append(True, doc_anchors["start"][1:] > max_ends[:-1])
        )
        # Anchors from another row with the same doc id may extend past the end of this content.
        stops = np.minimum(
            np.maximum.reduceat(max_ends, run_starts), len(content) - min_bytes + 1
        )
        signatures = np.minimum.reduceat(doc_anchors["hash"], run_starts)
        for start, stop, signature in zip(
            doc_anchors["start"][run_starts].tolist(),
            stops.tolist(),
            signatures.tolist(),
        ):
            for offset in range(start, stop, MAX_SEGMENT_WINDOWS):
                segment = content[
                    offset : min(offset + MAX_SEGMENT_WINDOWS, stop) + min_bytes - 1
                ]
                digest = hashlib.blake2b(segment, digest_size=20).digest()
                segments.append(
                    (doc_ids[row], text_hashes[row], offset, signature, digest, segment)
                )
    return (
        pa.table(list(zip(*segments)), SEGMENT_SCHEMA)
        if segments
        else SEGMENT_SCHEMA.empty_table()
    )
