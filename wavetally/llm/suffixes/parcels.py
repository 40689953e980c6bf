"""Pack many small records into a few rows for shuffling.

One Spark row per byte of text would take 20 times the size of the text, so a task packs all its records
for a hop into one compressed row, a packet. Run-length encoded headers give their senders and destinations.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from wavetally.llm.batches import find_run_starts

PACKET_SCHEMA = pa.schema(
    {"stop": pa.int32(), "labels": pa.binary(), "payload": pa.binary()}
)

_HEADER_DTYPE = np.dtype([("sender", "i4"), ("destination", "i4"), ("count", "i4")])

_PLAIN, _COMPRESSED = b"p", b"z"
_MIN_COMPRESSED_BYTES = 256
_COMPRESSION_LEVEL = 1


class RoutedRecords(NamedTuple):
    """Records, with the sender and the destination of each."""

    records: np.ndarray
    senders: np.ndarray
    destinations: np.ndarray

    def ordered_by(self, keys: np.ndarray) -> RoutedRecords:
        """Return the records stably sorted by ``keys``, one of their integer columns."""
        if not (keys[1:] < keys[:-1]).any():
            return self
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        return RoutedRecords(*(column.take(order) for column in self))


def compress_array(
    records: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress an array, first transposing it into byte planes so that similar bytes are adjacent."""
    if records.nbytes < _MIN_COMPRESSED_BYTES:
        return _PLAIN + records.tobytes()
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T.copy()
    )
    stream = (compressor or zstandard.ZstdCompressor(_COMPRESSION_LEVEL)).compressobj(
        size=records.nbytes
    )
    blocks = (
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join([_COMPRESSED, *blocks, stream.flush()])


def decompress_array(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore an array serialized by ``compress_array``."""
    if payload.startswith(_PLAIN):
        return np.frombuffer(payload, dtype, offset=1)
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.copy().view(dtype).ravel()


def pack_records(routed: RoutedRecords, origin: int = 0, width: int = 1) -> pa.Table:
    """Build one packet per ``width`` consecutive destinations. ``origin`` selects which of them is the next hop."""
    records, senders, destinations = routed.ordered_by(routed.destinations)
    starts = np.union1d(find_run_starts(senders), find_run_starts(destinations))
    bounds = np.append(starts, len(records))
    headers = np.empty(len(starts), _HEADER_DTYPE)
    headers["sender"], headers["destination"], headers["count"] = (
        senders[starts],
        destinations[starts],
        np.diff(bounds),
    )
    next_hops = headers["destination"] // width * width + origin % width
    packet_starts = find_run_starts(next_hops)
    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
    packet_ranges = list(pairwise([*packet_starts, len(headers)]))
    packed_headers = [
        compress_array(headers[start:end], compressor) for start, end in packet_ranges
    ]
    payloads = [
        compress_array(records[bounds[start] : bounds[end]], compressor)
        for start, end in packet_ranges
    ]
    return pa.table([next_hops[packet_starts], packed_headers, payloads], PACKET_SCHEMA)


def unpack_records(packets: pa.Table, dtype: np.dtype) -> RoutedRecords:
    """Unpack ``packets`` into records sorted by sender."""
    packet_headers = [
        decompress_array(packed, _HEADER_DTYPE)
        for packed in packets["labels"].to_pylist()
    ]
    payloads = packets["payload"].to_pylist()
    # Sorting the packets first avoids sorting the records when each packet has a single sender.
    order = sorted(
        range(len(packet_headers)), key=lambda index: packet_headers[index]["sender"][0]
    )
    headers = np.frombuffer(
        b"".join(packet_headers[index] for index in order), _HEADER_DTYPE
    )
    records = np.frombuffer(
        b"".join(decompress_array(payloads[index], dtype) for index in order), dtype
    )
    routed = RoutedRecords(
        records,
        headers["sender"].repeat(headers["count"]),
        headers["destination"].repeat(headers["count"]),
    )
    return routed.ordered_by(routed.senders)
