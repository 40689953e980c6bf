"""Compute SHA-256 digests of lists that may be too large to collect into a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wavetally.llm.batches import map_rows

# Ids that differ only in this many low-order bits form one chunk, sorted and serialised by a single task.
BITS_PER_PIECE = 14

_DIGESTS_PER_BATCH = 10_000


def digest_id_lists(rows: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Compute the hex ``sha256`` of the ascending, comma-separated ids per ``keys`` group. Ids must be distinct.

    Each list is sorted and serialised in chunks across many tasks. Only the hashing is sequential: one task
    streams a list's chunks in order, holding a single batch in memory at a time.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list(id_column)).cast("array<string>"), ","
    ).cast("binary")
    chunks = rows.groupBy(
        *keys, F.shiftright(id_column, BITS_PER_PIECE).alias("piece")
    ).agg(serialized_ids.alias("listed"))
    sorted_chunks = (
        chunks.repartition(*keys).sortWithinPartitions(*keys, "piece").drop("piece")
    )
    schema = to_arrow_schema(rows.select(*keys).schema).append(
        pa.field("sha256", pa.string())
    )
    return map_rows(sorted_chunks, partial(_hash_lists, schema=schema), schema)


def _hash_lists(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1])
        for chunk in chunks:
            hasher.update(b"," + chunk[-1])
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    digests = (
        (*key, hash_chunks(chunks))
        for key, chunks in groupby(rows, lambda row: row[:-1])
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*digest_batch)), schema=schema)
