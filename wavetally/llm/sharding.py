"""Assign rows to shards using consistent hashing with bounded loads.

Each shard has many virtual nodes on a hash ring. A key maps to the next node clockwise, skipping nodes
whose shards are full. Loads are therefore bounded for any key distribution, and adding a shard
reassigns few rows beyond those the new shard receives.

Rows are never routed individually. They are counted per arc of the ring, overflow is computed from
those counts, and the row number within the arc determines the target shard. Only built-in Spark
functions are used.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.frames import unique_column_name
from wavetally.sources.small import fetch_rows, create_small_dataframe

# Arcs with more rows than this are split into lanes (sub-partitions), which are numbered in separate tasks.
ROWS_PER_LANE = 2_000_000

# An (arc, lane) pair: an arc of the ring and a lane within it.
Cell = tuple[int, int]


class ShardRange(NamedTuple):
    """A cell's row numbers in ``[start, stop)``, with their target shard and first slot."""

    arc: int
    lane: int
    start: int
    stop: int
    shard: int
    first_slot: int


class HashRing:
    """The virtual nodes of all shards in clockwise order. Arc ``i`` is the hash range ending at node ``i``."""

    def __init__(self, n_shards: int, virtual_nodes: int) -> None:
        if min(n_shards, virtual_nodes) < 1:
            raise ValueError(
                "A ring needs at least one shard and one virtual node per shard"
            )
        nodes = sorted(
            (
                int.from_bytes(
                    hashlib.sha256(b"%d/%d" % (shard, node)).digest()[:8], signed=True
                ),
                shard,
            )
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        self.points, self.shards = zip(*nodes)

    def arc_of(self, key: Column) -> Column:
        """Find the arc that a key hashes into, using binary search."""
        points = F.split(F.lit(",".join(map(str, self.points))), ",").cast(
            "array<bigint>"
        )
        steps = [1 << bit for bit in reversed(range(len(self.points).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            is_before_key = F.get(points, index + step - 1) < F.xxhash64(key)
            return F.when(is_before_key, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance) % len(self.points)

    def route(
        self, counts: Mapping[Cell, int], capacities: list[int]
    ) -> Iterator[ShardRange]:
        """Yield the row ranges of each cell with their target shards.

        All unassigned rows advance one node per round. A shard without capacity for all incoming rows
        accepts the same fraction from each cell, and is then full.
        """
        pending = dict(sorted(counts.items()))
        loads = [0] * len(capacities)
        hops = 0
        while pending:
            cells_by_shard = defaultdict(list)
            for arc, lane in pending:
                cells_by_shard[self.shards[(arc + hops) % len(self.shards)]].append(
                    (arc, lane)
                )
            for shard, cells in cells_by_shard.items():
                n_incoming = sum(pending[cell] for cell in cells)
                for cell in cells:
                    n_pending = pending.pop(cell)
                    n_assigned = min(
                        n_pending,
                        (capacities[shard] - loads[shard]) * n_pending // n_incoming,
                    )
                    start = counts[cell] - n_pending
                    if n_assigned:
                        yield ShardRange(
                            *cell, start, start + n_assigned, shard, loads[shard]
                        )
                    if n_assigned < n_pending:
                        pending[cell] = n_pending - n_assigned
                    loads[shard] += n_assigned
                    n_incoming -= n_pending
            hops += 1


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack > 0:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack the counts
    differ by at most one; more slack means fewer rows overflow to another node. The result is
    independent of row order and partitioning. ``df`` is scanned three times, so it must be materialised
    or otherwise deterministic.

    Null is treated as a regular key. Duplicate keys and duplicate rows get distinct slots, and are split
    across shards only if their shard fills up. Empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are overwritten.
    """
    ring = HashRing(n_shards, virtual_nodes)
    arc = ring.arc_of(F.col(key))
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    arc_counts = fetch_rows(
        df.groupBy(arc.alias("arc")).count(), "arcs", len(ring.points)
    )
    lanes_per_arc = {
        row["arc"]: math.ceil(row["count"] / rows_per_lane) for row in arc_counts
    }
    lane_counts_csv = ",".join(
        str(lanes_per_arc.get(arc_index, 1)) for arc_index in range(len(ring.points))
    )
    lane = F.pmod(
        row_hash, F.split(F.lit(lane_counts_csv), ",").cast("array<int>")[arc]
    ).cast("int")

    position_col, row_number_col, route_col = (
        unique_column_name(name, df) for name in ("place", "number", "route")
    )
    # Order by a second hash of the key, so that mostly the same rows overflow on every ring.
    overflow_order = F.xxhash64(F.xxhash64(key))
    hashed_df = df.withColumn(
        position_col,
        F.struct(
            arc.alias("arc"),
            lane.alias("lane"),
            overflow_order.alias("turn"),
            row_hash.alias("content"),
        ),
    )
    cell = [F.col(position_col).arc, F.col(position_col).lane]
    cells = fetch_rows(
        hashed_df.groupBy(f"{position_col}.arc", f"{position_col}.lane").count(),
        "lanes",
        sum(lanes_per_arc.values()),
    )
    counts = {(row["arc"], row["lane"]): row["count"] for row in cells}

    ranges = map(
        ShardRange._asdict,
        ring.route(
            counts, _compute_shard_capacities(sum(counts.values()), n_shards, slack)
        ),
    )
    schema = (
        "arc int, lane int, start bigint, stop bigint, shard int, first_slot bigint"
    )
    routes_df = F.broadcast(
        create_small_dataframe(df.sparkSession, ranges, schema).select(
            F.struct("*").alias(route_col)
        )
    )
    route = F.col(route_col)
    row_number = F.col(row_number_col)
    numbered_df = hashed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*cell).orderBy(position_col)) - 1,
    )
    routed_df = numbered_df.join(
        routes_df,
        [
            cell[0] == route.arc,
            cell[1] == route.lane,
            row_number >= route.start,
            row_number < route.stop,
        ],
    )
    assigned_df = routed_df.withColumns(
        {"shard": route.shard, "slot": route.first_slot + row_number - route.start}
    )
    return assigned_df.drop(position_col, row_number_col, route_col)


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard.

    The number of tasks writing a shard scales with its size. Its files, sorted by name, are in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
