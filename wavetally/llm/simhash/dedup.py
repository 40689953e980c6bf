"""Fingerprint documents and group them into connected components by Hamming distance.

Exact duplicates share a fingerprint and start as a single node, so no group is expanded into pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.frames import unique_column_name
from wavetally.llm.batches import map_values
from wavetally.llm.columns import join_lookup, broadcast_if_small, document_key
from wavetally.llm.simhash.components import connected_components
from wavetally.llm.simhash.pigeonhole import FINGERPRINT_BITS
from wavetally.llm.simhash.search import find_near_duplicate_edges
from wavetally.sources.scratch import pin

HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def fingerprint_of(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. Text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has the fingerprint 0.
    """
    text_bytes = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return map_values(
        text_bytes, partial(_compute_simhash, shingle_words=shingle_words), pa.int64()
    )


def group_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (doc_id, text).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, with no false
    negatives. ``component_id`` is the smallest id in the component, or null if all its ids are null.
    Null and empty texts are duplicates of each other. Rows with null or duplicate ids are each grouped by
    their own text, which is never truncated. Other columns are ignored, and empty input gives empty output.
    """
    members, groups = _find_duplicate_groups(documents, shingle_words, max_distance)
    min_ids = groups.groupBy(F.col("root").alias("key")).agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    lookup_df = join_lookup(groups, F.col("root"), min_ids, salted=True).selectExpr(
        "fingerprint AS key", "component_id"
    )
    return join_lookup(
        members.select("key.doc_id", "fingerprint"),
        F.col("fingerprint"),
        lookup_df,
        salted=True,
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest id from each component of ``group_near_duplicates``.

    Ties on id are broken by a hash of the text, and duplicate rows are reduced to one. All columns are
    preserved. Unaffected rows' text is not shuffled as long as the affected keys can be broadcast.
    """
    members, groups = _find_duplicate_groups(documents, shingle_words, max_distance)
    canonical_keys = (
        groups.groupBy("root")
        .agg(F.min("first")["key"].alias("key"), F.lit(True).alias("stays"))
        .drop("root")
    )
    key_status = members.groupBy("key").count().join(canonical_keys, "key", "left")
    key_col = unique_column_name("key", documents)
    affected_keys = pin(
        key_status.where("stays IS NULL OR count > 1").withColumnRenamed("key", key_col)
    )

    keyed_df = documents.withColumn(key_col, document_key())
    deduped_df = keyed_df.join(
        broadcast_if_small(affected_keys.select(key_col)), key_col, "anti"
    )
    duplicate_keys = affected_keys.where("stays")
    if not duplicate_keys.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(duplicate_keys.select(key_col)), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each fingerprint's ``first`` document and component ``root``."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need at least one word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    fingerprint = fingerprint_of(F.col("text"), shingle_words)
    members = pin(
        documents.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    distinct_df = pin(
        members.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    groups = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return members, pin(groups.withColumn("root", F.coalesce("root", "fingerprint")))
