"""Convert ranked windows into duplicate spans and remove those spans from the documents."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.frames import unique_column_name
from wavetally.llm.batches import map_values
from wavetally.llm.columns import (
    join_lookup,
    broadcast_if_small,
    document_key,
    text_or_empty,
)
from wavetally.llm.storage import RollingCheckpoint
from wavetally.llm.suffixes.doubling import find_first_occurrences, build_blocks
from wavetally.llm.suffixes.screen import WORD_BYTES, find_candidate_segments
from wavetally.sources.scratch import pin

# Number of positions a task ranks at once. Each position needs about 100 bytes of memory.
BLOCK_BYTES = 1_250_000

# Maximum shuffle rows a block emits at once. Growing the corpus by this factor adds one shuffle.
FAN_OUT = 512

# Screening keeps about one record per 12 bytes, so its blocks can be larger by this factor.
_SCREEN_BLOCK_FACTOR = 4


def mark_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add a ``repeated_spans`` column to ``documents`` (doc_id, text).

    A byte of the UTF-8 text is a duplicate if it lies in a substring of ``min_bytes`` that also occurs in
    a document with a smaller id. Spans are the sorted, maximal ``[start, end)`` runs of such bytes. The
    first document containing a passage therefore keeps it, and matches never cross document boundaries.
    ``block_bytes`` and ``fan_out`` control task size and shuffle count without affecting the result.

    Null, empty and short texts have no spans. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Very long texts are ranked across multiple
    tasks. An existing ``repeated_spans`` column is overwritten, and empty input produces empty output.
    """
    return _attach_spans(
        documents,
        "repeated_spans",
        _find_duplicate_spans(documents, min_bytes, block_bytes, fan_out),
    )


def remove_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text`` and drop fully duplicated documents.

    Characters that partially overlap a span are also removed. Documents without spans are unchanged.
    The join does not shuffle any text as long as the spans are small enough to broadcast.
    """
    spans_col = unique_column_name("spans", documents)
    duplicate_spans = _find_duplicate_spans(documents, min_bytes, block_bytes, fan_out)
    with_spans = _attach_spans(
        documents, spans_col, broadcast_if_small(duplicate_spans)
    )
    has_spans = F.size(spans_col) > 0
    packed = _pack_text_and_spans(F.when(has_spans, F.col("text")), F.col(spans_col))
    retained_text = map_values(packed, _decode_retained_text, pa.string())
    deduplicated = with_spans.withColumn(
        "text", F.when(has_spans, retained_text).otherwise(F.col("text"))
    )
    return deduplicated.where(~has_spans | (F.col("text") != "")).drop(spans_col)


def kept_bytes(text: Column, spans: Column) -> Column:
    """Return the exact bytes of ``text`` outside ``spans``, or empty bytes if the text is null."""

    def remove_spans(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0))
        ends = F.array_append(spans["start"], F.length(content))
        chunks = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )
        return F.array_join(chunks.cast("array<string>"), "").cast("binary")

    # Wrap the text in a single-element array so it is cast to binary once rather than once per chunk.
    return F.transform(
        F.array(F.coalesce(text.cast("string"), F.lit("")).cast("binary")), remove_spans
    )[0]


def _pack_text_and_spans(text: Column, spans: Column) -> Column:
    return F.struct(
        text.cast("string").cast("binary").alias("content"), spans.alias("spans")
    )


def _get_retained_chunks(row: Mapping[str, Any]) -> list[bytes]:
    content = row["content"] or b""
    spans = row["spans"]
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(content)]
    return [content[start:end] for start, end in zip(starts, ends)]


def _decode_retained_text(row: Mapping[str, Any]) -> str:
    """Decode each retained chunk separately so partial UTF-8 sequences cannot combine into a new character."""
    return "".join(chunk.decode(errors="ignore") for chunk in _get_retained_chunks(row))


def _attach_spans(documents: DataFrame, output_col: str, spans: DataFrame) -> DataFrame:
    joined = join_lookup(
        documents, document_key(), spans.withColumnRenamed("spans", output_col)
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def _find_duplicate_spans(
    documents: DataFrame, min_bytes: int, block_bytes: int, fan_out: int
) -> DataFrame:
    if min_bytes <= WORD_BYTES:
        raise ValueError(f"Repeats must be longer than {WORD_BYTES} bytes")
    if fan_out < 2:
        raise ValueError("A block must be able to send to at least two stops")
    keyed = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("content")
    )
    valid_docs = keyed.select("key.*", "content").where("doc_id IS NOT NULL")
    with RollingCheckpoint() as screen_checkpoint, RollingCheckpoint() as rank_checkpoint:
        segments = screen_checkpoint.advance(
            find_candidate_segments(
                valid_docs, min_bytes, _SCREEN_BLOCK_FACTOR * block_bytes, fan_out
            )
        )
        blocks = rank_checkpoint.advance(
            build_blocks(segments, min_bytes, block_bytes), large_rows=True
        )
        segments = screen_checkpoint.advance(segments.drop("signature", "content"))
        runs = find_first_occurrences(
            blocks, min_bytes, block_bytes, fan_out, rank_checkpoint
        )
        # Both sides are materialized, so AQE can split partitions skewed by a segment that many documents share.
        duplicates = segments.join(runs, "digest").where("first_doc_id < doc_id")
        spans = duplicates.selectExpr(
            "struct(doc_id, text_hash) AS key",
            "offset + start AS start",
            f"offset + stop + {min_bytes - 1} AS end",
        )
        return pin(_merge_spans(spans))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = spans.withColumn(
        "number", F.count_if(F.col("start") > prev_max_end).over(window_spec)
    )
    merged = numbered.groupBy("key", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
