"""Check prefix-doubling substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from wavetally.llm.suffixes import kept_bytes, mark_repeats, remove_repeats
from wavetally.llm.suffixes.network import ShuffleRouter
from wavetally.llm.suffixes.parcels import PACKET_SCHEMA, unpack_records
from wavetally.llm.suffixes.screen import find_candidate_segments
from wavetally.sources.scratch import get_shared_folder


def reference_duplicate_spans(documents, min_bytes=50):
    """Map each (doc_id, text) to the spans covered by byte windows that also occur under a lower doc_id."""
    contents = {row: (row[1] or "").encode() for row in documents}
    first_doc_id = {}
    spans = dict.fromkeys(contents, [])
    for row in sorted(
        (row for row in contents if row[0] is not None), key=lambda row: row[0]
    ):
        content = contents[row]
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - min_bytes + 1):
            if (
                first_doc_id.setdefault(content[offset : offset + min_bytes], row[0])
                < row[0]
            ):
                duplicate_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans[row] = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
    return spans


def make_edge_case_corpus():
    rng = random.Random(12)
    source = generate_text("source", 400)
    long_text = generate_text("long", 12_000)

    def random_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(20, 120)] + generate_text(
            rng.random(), rng.randrange(3)
        )

    digits = "".join(map(str, range(100, 150)))
    return [
        *(
            (
                rng.randrange(-(2**62), 2**62),
                "".join(random_excerpt() for _ in range(6)),
            )
            for _ in range(80)
        ),
        *(
            (100 + i, "".join(rng.choices("a\0", weights=[9, 1], k=150)))
            for i in range(20)
        ),
        *(
            (1, digits),
            (2, digits[:49]),
            (3, f"<{digits[60:110]}>"),
            (4, digits[100:]),
            (5, digits[:50] * 2),
        ),
        *((6, "x" * 30), (7, "x" * 30), (8, "x" * 60), (9, "own repeat, " * 30)),
        *(
            (10, long_text),
            (11, long_text),
            (12, long_text[:70_000] + "!" + long_text[70_000:]),
        ),
        *(
            (20, generate_text(20, 30)),
            (20, generate_text(20, 30)),
            (20, generate_text(20, 15) + digits),
            (21, generate_text(20, 30)),
        ),
        *(
            (None, digits + generate_text(22, 30)),
            (22, generate_text(22, 30)),
            (23, None),
            (24, ""),
        ),
    ]


@pytest.mark.parametrize(
    ("min_bytes", "block_bytes", "fan_out"),
    [(50, 2 << 20, 512), (50, 4_000, 512), (13, 20_000, 512), (50, 4_000, 3)],
)
def test_spans_match_brute_force(spark, min_bytes, block_bytes, fan_out):
    corpus = make_edge_case_corpus()
    expected = reference_duplicate_spans(corpus, min_bytes)
    documents_df = with_conflicting_columns(table(spark, corpus))
    marked_df = mark_repeats(
        documents_df, min_bytes=min_bytes, block_bytes=block_bytes, fan_out=fan_out
    )
    rows = collect_and_check_passthrough(
        marked_df.withColumn(
            "kept", kept_bytes(marked_df.text, marked_df.repeated_spans)
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(corpus)
    for row in rows:
        spans = [(span["start"], span["end"]) for span in row["repeated_spans"]]
        assert spans == expected[row["doc_id"], row["text"]]
        deduplicated = bytearray((row["text"] or "").encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        assert row["kept"] == deduplicated


def test_remove_repeats_returns_valid_utf8_and_cleans_up_scratch_tables(spark):
    passage = generate_text("passage", 20)
    # On each side of the passage, the accented letters in documents 1 and 2 share one of their two UTF-8 bytes.
    corpus = [
        (1, f"é{passage}é"),
        (2, f"a ĩ{passage}è b"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    documents_df = with_conflicting_columns(table(spark, corpus), "repeated_spans")
    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(shared_folder.rglob("wavetally-*"))
    deduplicated_df = remove_repeats(documents_df)
    assert (
        deduplicated_df.columns == documents_df.columns
        and set(shared_folder.rglob("wavetally-*")) == paths_before
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_and_check_passthrough(deduplicated_df)
    }
    assert texts == {1: f"é{passage}é", 2: "a  b", 4: None, 5: ""}


def test_heavily_duplicated_row_yields_one_candidate_segment(spark):
    passage = generate_text("passage", 20)
    corpus = [
        (1, f"first {passage}"),
        *[(2, f"second {passage}")] * 3_000,
        *[(3, f"third {passage}")] * 2,
    ]
    documents_df = table(spark, corpus)
    keyed_df = documents_df.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "binary(text) AS content"
    )
    segments_df = find_candidate_segments(
        keyed_df, min_bytes=50, block_bytes=16_000, fan_out=512
    )
    assert Counter(row["doc_id"] for row in segments_df.collect()) == {1: 1, 2: 1, 3: 2}

    expected = reference_duplicate_spans(corpus)
    marked = mark_repeats(documents_df, block_bytes=4_000).collect()
    assert Counter((row["doc_id"], row["text"]) for row in marked) == Counter(corpus)
    assert all(
        list(map(tuple, row["repeated_spans"])) == expected[row["doc_id"], row["text"]]
        for row in marked
    )


def test_packets_preserve_records_and_order():
    records = np.arange(1_000) ** 3
    destinations = np.minimum(np.arange(1_000)[::-1] % 400, 2)
    packets = ShuffleRouter(3, fan_out=3).send(records, destinations, sender=7)
    assert packets["stop"].to_pylist() == [0, 1, 2]
    for destination in range(3):
        received, senders, _ = unpack_records(
            packets.slice(destination, 1), records.dtype
        )
        assert np.array_equal(received, records[destinations == destination]) and set(
            senders
        ) == {7}


@pytest.mark.parametrize("size", [14, 200])
def test_all_to_all_shuffle_has_linear_packet_count(spark, size):
    router = ShuffleRouter(size, fan_out=4)
    destinations = np.tile(np.arange(size), 2)
    sent = pa.concat_tables(
        router.send(np.arange(2 * size) + 1_000 * sender, destinations, sender)
        for sender in range(size)
    )
    relayed = router.relay(spark.createDataFrame(sent), np.int64).toArrow()
    assert sent.num_rows <= 4 * size and relayed.num_rows <= 4 * size
    for destination in range(size):
        received = unpack_records(
            relayed.filter(relayed["stop"].to_numpy() == destination), np.int64
        )
        assert received.records.tolist() == [
            1_000 * sender + destination + offset
            for sender in range(size)
            for offset in (0, size)
        ]
        assert np.array_equal(received.senders, received.records // 1_000) and set(
            received.destinations
        ) == {destination}


def test_routing_a_hundred_million_ranges_takes_three_shuffles():
    assert [
        len(ShuffleRouter(size, 512).widths) for size in (0, 1, 512, 513, 10**8)
    ] == [1, 1, 1, 2, 3]


def test_blocks_and_packets_are_each_shuffled_once(spark):
    router = ShuffleRouter(5, fan_out=8)
    blocks_df = spark.range(5).selectExpr("int(id) AS block")
    packets_df = spark.createDataFrame(
        router.send(np.arange(5), np.arange(5), sender=0)
    )
    delivered_df = router.deliver(
        packets_df, blocks_df, lambda _, received: received, PACKET_SCHEMA
    )
    assert (
        delivered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
