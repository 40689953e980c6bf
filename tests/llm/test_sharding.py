"""Test consistent hashing with bounded loads: rows skip only full shards, and adding a shard moves few rows."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wavetally.llm.sharding import HashRing, assign_shards, write_shards


@pytest.fixture(scope="module")
def documents(spark):
    return spark.range(20_003, numPartitions=3).toDF("doc_id")


def assert_contiguous(assignments):
    loads = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return loads


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_assigns_rows_to_first_clockwise_shard_with_capacity(documents, slack):
    assigned_df = assign_shards(documents, 8, slack=slack, virtual_nodes=16)
    rows = collect_sorted_rows(
        assigned_df.select(F.xxhash64("doc_id").alias("point"), "shard", "slot")
    )
    loads = assert_contiguous([row[1:] for row in rows])
    ring = HashRing(8, 16)
    capacity = [
        math.ceil(1.05 * 20_003 / 8) if slack else 2_500 + (shard < 3)
        for shard in range(8)
    ]
    assert len(rows) == 20_003 and all(
        loads[shard] <= capacity[shard] for shard in range(8)
    )
    skipped_shards = set()
    for key_hash, shard, _ in rows:
        start_node = bisect_left(ring.points, key_hash)
        skipped_shards.update(
            takewhile(shard.__ne__, ring.shards[start_node:] + ring.shards)
        )
    assert skipped_shards and all(
        loads[shard] == capacity[shard] for shard in skipped_shards
    )
    assert "Python" not in get_physical_plan(assigned_df)


def test_adding_a_shard_causes_near_minimal_reassignment(documents):
    before, after = (
        dict(collect_sorted_rows(assign_shards(documents, n_shards), "doc_id", "shard"))
        for n_shards in (8, 9)
    )
    assert (
        1 / 9 - 0.001
        < sum(before[doc_id] != after[doc_id] for doc_id in before) / len(before)
        < 0.16
    )


def test_balances_hot_null_and_duplicate_keys_regardless_of_input_order(spark):
    rows = [
        *((None, generate_text(i, 3)) for i in range(300)),
        *((i, None) for i in range(300)),
    ]
    rows += [*[(7, "same")] * 99, (8, generate_text("long", 50_000))]
    results = []
    for input_rows in (rows, rows[::-1]):
        df = with_conflicting_columns(table(spark, input_rows), "shard").withColumn(
            "extra", F.create_map(F.lit(1), "text")
        )
        assigned = collect_and_check_passthrough(assign_shards(df, 7, rows_per_lane=20))
        assert set(
            assert_contiguous(
                [(row["shard"], row["slot"]) for row in assigned]
            ).values()
        ) == {100}
        results.append(
            {
                (row["shard"], row["slot"]): (row["doc_id"], row["text"])
                for row in assigned
            }
        )
    assert results[0] == results[1] and Counter(results[0].values()) == Counter(rows)


def test_written_shards_are_in_slot_order(documents, tmp_path):
    write_shards(
        assign_shards(documents.where("doc_id < 101"), 2), str(tmp_path / "shards")
    )
    for shard, size in enumerate((51, 50)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


@pytest.mark.parametrize(
    ("keys", "slack"), [(range(400), 3.0), ([7] * 400, 0.25)], ids=["spread", "one key"]
)
def test_shard_assignment_matches_sequential_reference(spark, keys, slack):
    """In both cases, the expected assignment is independent of input row order."""
    df = table(spark, [(key, str(i)) for i, key in enumerate(keys)])
    ring = HashRing(8, 16)
    capacity = math.ceil((1 + slack) * len(keys) / 8)
    loads = Counter()
    expected = []
    for key, key_hash in collect_sorted_rows(
        df.select("doc_id", F.xxhash64("doc_id").alias("point"))
    ):
        start_node = bisect_left(ring.points, key_hash)
        shard = next(
            candidate
            for candidate in ring.shards[start_node:] + ring.shards
            if loads[candidate] < capacity
        )
        loads[shard] += 1
        expected.append((key, shard))
    assert collect_sorted_rows(
        assign_shards(df, 8, slack=slack, virtual_nodes=16), "doc_id", "shard"
    ) == sorted(expected)
