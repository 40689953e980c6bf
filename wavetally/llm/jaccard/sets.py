"""Build shingle sets from texts, deduplicate them, and prune sets that cannot be similar to any other.

Shingles are identified by a 64-bit hash, and sets by a 128-bit digest split into ``tag`` and ``tail``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.frames import aliased_columns
from wavetally.llm.batches import build_list_array, map_batches, find_run_starts
from wavetally.llm.columns import broadcast_if_small, text_or_empty
from wavetally.llm.jaccard.similarity import Similarity
from wavetally.llm.storage import RollingCheckpoint
from wavetally.sources.scratch import pin

DIGEST_COLUMNS = ["tag", "tail"]

_SHINGLE_SET_TYPE = pa.struct(
    {
        "tag": pa.int64(),
        "tail": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)


def compute_shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` forms one shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.sort(
        np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, shingles)), np.int64)
    )
    return hashes[find_run_starts(hashes)]


def _summarize_shingle_sets(
    texts: pa.Array, shingle_words: int, listed_percent: int
) -> pa.Array:
    sets = [compute_shingle_hashes(text, shingle_words) for text in texts.to_pylist()]
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    sizes = np.array(list(map(len, sets)), np.int64)
    shingles = np.concatenate(sets)
    is_sampled = shingles % 100 < listed_percent
    n_sampled = np.bincount(
        np.repeat(np.arange(len(sets)), sizes)[is_sampled], minlength=len(sets)
    )
    columns = [
        digests[0::2],
        digests[1::2],
        sizes,
        build_list_array(shingles[is_sampled], n_sampled),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_SHINGLE_SET_TYPE))


def _shingle_set_column(similarity: Similarity, listed_percent: int = 100) -> Column:
    """Return a struct of each set's digest, ``size`` and ``shingles``, sampled by hash at ``listed_percent``."""
    summarize = partial(
        _summarize_shingle_sets,
        shingle_words=similarity.shingle_words,
        listed_percent=listed_percent,
    )
    return map_batches(
        text_or_empty().cast("binary"), summarize, _SHINGLE_SET_TYPE
    ).alias("set")


def _find_candidate_row_keys(summaries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one document's ``row_key`` for each distinct set that cannot be pruned using its sampled shingles."""
    sampled_shingles = summaries.select("tag", F.explode("shingles").alias("shingle"))
    tag_ranges = sampled_shingles.groupBy("shingle").agg(
        *aliased_columns(tag="min(tag)", last_tag="max(tag)")
    )
    unique_counts = (
        tag_ranges.where("tag = last_tag")
        .groupBy("tag")
        .agg(*aliased_columns(n_own="count(*)"))
    )
    distinct_sets = (
        summaries.where("size > 0")
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(*aliased_columns(row_key="min(row_key)"))
    )
    # Sets that collide on ``tag`` have their shingles counted together, so neither can be pruned.
    is_candidate = f"coalesce(n_own, 0) <= {similarity.slack('size')} OR count(*) OVER (PARTITION BY tag) > 1"
    flagged_sets = distinct_sets.join(unique_counts, "tag", "left").select(
        "row_key", *aliased_columns(is_undecided=is_candidate)
    )
    return flagged_sets.where("is_undecided").select("row_key")


def build_shingle_sets(
    documents: DataFrame, similarity: Similarity, checkpoint: RollingCheckpoint
) -> tuple[DataFrame, DataFrame]:
    """Return every document's id, digest and ``size``, and the numbered candidate sets stored in ``checkpoint``.

    A set is pruned if more of its shingles are unique to it than a similar set may lack. For most texts,
    a small sample of hashes is enough to prove this, so only the remaining sets are materialized in full.
    """
    keyed = documents.select(
        "doc_id", "text", F.xxhash64("doc_id", text_or_empty()).alias("row_key")
    )
    sampled_set = _shingle_set_column(
        similarity, listed_percent=2 * (100 - similarity.percent)
    )
    summaries = checkpoint.advance(
        keyed.select("doc_id", "row_key", sampled_set).select(
            "doc_id", "row_key", "set.*"
        )
    )
    members = pin(summaries.select("doc_id", *DIGEST_COLUMNS, "size"))

    candidate_keys = broadcast_if_small(
        checkpoint.advance(_find_candidate_row_keys(summaries, similarity))
    )
    full_sets = (
        keyed.join(candidate_keys, "row_key", "semi")
        .select(_shingle_set_column(similarity))
        .select("set.*")
    )
    return members, checkpoint.advance(
        full_sets.dropDuplicates(DIGEST_COLUMNS).withColumn(
            "set_no", F.monotonically_increasing_id()
        )
    )
