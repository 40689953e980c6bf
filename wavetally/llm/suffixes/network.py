"""Route packets to their destinations through a multi-stage shuffle that keeps rows few and large.

If every block sent a packet directly to every destination, the row count would grow quadratically with
the corpus. Each sender is therefore limited to ``fan_out`` next hops. With more destinations than that,
each shuffle resolves one more digit of the destination id and takes the remaining digits from the sender
id. The relay with that id merges and repacks its input, handling about as much data as one destination.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.analysis.workers import register_pickle_by_value
from wavetally.llm.suffixes.parcels import (
    PACKET_SCHEMA,
    RoutedRecords,
    pack_records,
    unpack_records,
)

# Hops are equally sized and run sequentially within a task. At ``MAX_TASKS``, each task takes more hops.
HOPS_PER_TASK = 4
MAX_TASKS = 200_000


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes packets to ``size`` destinations, numbered from 0."""

    size: int
    fan_out: int

    @property
    def widths(self) -> list[int]:
        """The number of destinations reachable from a single hop after each shuffle. The last is 1."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= self.size)
        base = next(base for base in count(1) if base**n_shuffles >= self.size)
        return [base**n_remaining for n_remaining in reversed(range(n_shuffles))]

    def count_tasks(self, spark: SparkSession) -> int:
        """Return the task count for a stage that processes every destination."""
        target_tasks = max(
            -(-self.size // HOPS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        return max(min(target_tasks, self.size, MAX_TASKS), 1)

    def send(
        self, records: np.ndarray, destinations: np.ndarray, sender: int
    ) -> pa.Table:
        """Pack records into packets for their first hop. Record order is preserved per destination."""
        return pack_records(
            RoutedRecords(
                records, np.full(len(records), sender, np.int32), destinations
            ),
            sender,
            self.widths[0],
        )

    def relay(self, parcels: DataFrame, dtype: np.dtype) -> DataFrame:
        """Forward packets through all but the last shuffle, so that their next hop is their destination."""
        for width in self.widths[1:]:
            parcels = self.answer(parcels, partial(_forward_packets, dtype, width))
        return parcels

    def relay_by_signs(
        self,
        parcels: DataFrame,
        dtype: np.dtype,
        splitters: DataFrame,
        count_passed: Callable[[np.ndarray, list[bytes]], np.ndarray],
    ) -> DataFrame:
        """Like ``relay``, but for range partitioning where senders know only the first digit of the range id.

        ``splitters`` holds the lower bound (``sign``) of each destination (``number``) but the first. A relay gets
        only the splitters between its next hops, and ``count_passed`` counts those at or below each record.
        """
        for width, next_width in pairwise(self.widths):
            level_splitters = splitters.where(
                f"number % {next_width} = 0 AND number % {width} != 0"
            )
            grouped = level_splitters.selectExpr(
                f"number - number % {width} AS first", "sign"
            ).groupBy("first")
            splitter_lists = grouped.agg({"sign": "collect_list"}).toDF(
                "first", "signs"
            )
            repartitioned = splitter_lists.repartition(
                self.count_tasks(splitters.sparkSession), "first"
            )
            hop_splitters = repartitioned.selectExpr(
                f"explode(sequence(first, first + {width - 1})) AS block", "signs"
            )
            parcels = self.deliver(
                parcels,
                hop_splitters,
                partial(_route_by_splitters, dtype, next_width, count_passed),
                PACKET_SCHEMA,
            )
        return parcels

    def answer(
        self, parcels: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Group packets by next hop and apply ``handler`` to each group to produce new packets."""
        grouped = self._deal(parcels, "stop")
        return grouped.applyInArrow(
            lambda key, table: handler(key[0].as_py(), table),
            from_arrow_schema(PACKET_SCHEMA),
        )

    def deliver(
        self,
        parcels: DataFrame,
        blocks: DataFrame,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
        output_schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the rows of each ``block`` with the packets addressed to it and apply ``handler``."""
        cogrouped = self._deal(blocks, "block").cogroup(self._deal(parcels, "stop"))
        return cogrouped.applyInArrow(
            lambda rows, packets: handler(rows, packets),
            from_arrow_schema(output_schema),
        )

    def _deal(self, df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin. Hash partitioning so few keys would cause heavy skew."""
        register_pickle_by_value()
        return df.repartitionById(self.count_tasks(df.sparkSession), id_col).groupBy(
            id_col
        )


def _forward_packets(
    dtype: np.dtype, width: int, stop: int, parcels: pa.Table
) -> pa.Table:
    return pack_records(unpack_records(parcels, dtype), stop, width)


def _route_by_splitters(
    dtype: np.dtype,
    width: int,
    count_passed: Callable,
    shown: pa.Table,
    parcels: pa.Table,
) -> pa.Table:
    if not parcels.num_rows:
        return PACKET_SCHEMA.empty_table()
    routed = unpack_records(parcels, dtype)
    splitters = sorted(
        splitter for group in shown["signs"].to_pylist() for splitter in group
    )
    rerouted = routed._replace(
        destinations=routed.destinations
        + width * count_passed(routed.records, splitters)
    )
    return pack_records(rerouted, parcels["stop"][0].as_py(), width)
