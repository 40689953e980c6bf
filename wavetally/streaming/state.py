"""Maintain one current row per key in Spark's state store and emit a changelog of those rows.

A built-in streaming aggregation emits a row's new value but not its previous one. Aggregates that must
retract an old answer need both, so the merge runs as a small function in ``applyInPandasWithState``.
A batch reads and writes only the entries it affects, regardless of the size of the history.

Rows are passed to Python as JSON lines and are parsed only when two of them share a key.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wavetally.analysis.workers import register_pickle_by_value
from wavetally.session import KEYED_STATE_DEFAULTS, apply_job_defaults
from wavetally.sources.releases import Release
from wavetally.streaming.runner import get_checkpoint_folder

Row = dict[str, Any]

# Number of rows merged at a time before the shuffle, however small the Arrow batches are.
_MIN_ROWS_PER_BATCH = 10_000

_ENTRY_SCHEMA = pa.schema({"entry": pa.string(), "lines": pa.string()})


@dataclass(frozen=True)
class KeyedState:
    """Streaming state that reduces rows of ``schema`` to one per key with an order-independent ``merge``.

    The key consists of the ``entry_keys`` and ``row_keys`` expressions. Rows with the same ``entry_keys``,
    such as all answers of one respondent, share a state store entry, so their number must be bounded.
    """

    schema: StructType
    merge: Callable[[Row, Row], Row]
    entry_keys: Sequence[str]
    row_keys: Sequence[str] = ()

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return each batch's changelog: new current rows with ``sign`` 1, and the rows they replace with -1.

        Rows with the same key are also merged before the shuffle, so hot keys do not cause skew.
        """
        register_pickle_by_value()
        apply_job_defaults(stream.sparkSession, KEYED_STATE_DEFAULTS)
        line = F.concat_ws(
            "\t",
            _serialize_keys(self.row_keys),
            F.to_json(F.struct(*self.schema.names)),
        )
        lines = stream.select(
            _serialize_keys(self.entry_keys).alias("entry"), line.alias("lines")
        )
        entries = lines.mapInArrow(
            self._merge_batches, "entry string, lines string"
        ).groupBy("entry")
        changelog = entries.applyInPandasWithState(
            self._update,
            "lines string",
            "lines string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return self._rows(changelog).selectExpr("row.*", "int(label) AS sign")

    def read(self, release: Release) -> DataFrame:
        """Read each key's current row from the state store, as of the batch that published ``release``."""
        reader = release.spark.read.format("statestore").option(
            "batchId", release.notes["batch_id"]
        )
        entries = reader.load(get_checkpoint_folder(release.root)).select(
            "value.groupState.lines"
        )
        return self._rows(entries).select("row.*")

    def _rows(self, entries: DataFrame) -> DataFrame:
        split_lines = entries.select(
            F.explode(F.split("lines", "\n")).alias("line")
        ).select(F.split("line", "\t"))
        return split_lines.select(
            split_lines[0][0].alias("label"),
            F.from_json(split_lines[0][1], self.schema).alias("row"),
        )

    def _absorb(self, rows: dict[str, str], lines: str) -> dict[str, str]:
        for line in lines.split("\n"):
            key, row = line.split("\t")
            rows[key] = (
                json.dumps(self.merge(json.loads(rows[key]), json.loads(row)))
                if key in rows
                else row
            )
        return rows

    def _merge_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keyed_lines = (
            pair
            for batch in batches
            for pair in zip(batch["entry"].to_pylist(), batch["lines"].to_pylist())
        )
        for chunk in batched(keyed_lines, _MIN_ROWS_PER_BATCH):
            entries: dict[str, dict[str, str]] = defaultdict(dict)
            for entry_key, line in chunk:
                self._absorb(entries[entry_key], line)
            yield pa.record_batch(
                [
                    list(entries),
                    [
                        _serialize_labelled_rows(rows.items())
                        for rows in entries.values()
                    ],
                ],
                schema=_ENTRY_SCHEMA,
            )

    def _update(
        self, _entry_key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_rows = self._absorb({}, state.get[0]) if state.exists else {}
        new_rows = dict(old_rows)
        for pdf in pdfs:
            for lines in pdf["lines"].tolist():
                self._absorb(new_rows, lines)
        changed_keys = [
            key
            for key, row in new_rows.items()
            if key not in old_rows or not _json_rows_equal(row, old_rows[key])
        ]
        if changed_keys:
            state.update((_serialize_labelled_rows(new_rows.items()),))
        retractions = [("-1", old_rows[key]) for key in changed_keys if key in old_rows]
        changes = _serialize_labelled_rows(
            [*retractions, *(("1", new_rows[key]) for key in changed_keys)]
        )
        # The worker buffers all output and all entries, changed or not, until it has a full Arrow batch of rows.
        # Pad with nulls so that an entry counts as the number of rows it holds, which keeps that buffer small.
        yield pd.DataFrame({"lines": [changes or None, *[None] * (len(new_rows) - 1)]})


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per value of the ``key`` column, in the first batch containing it. Null counts as a value.

    On a stream, Spark's ``dropDuplicates`` shuffles every duplicate to the task that owns its key. Nearby
    duplicates are therefore dropped before the shuffle, so hot keys do not cause skew.
    """
    register_pickle_by_value()
    return stream.mapInArrow(
        partial(_deduplicate_batches, key), stream.schema
    ).dropDuplicates([key])


def _deduplicate_batches(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        yield batch.take(np.unique(codes, return_index=True)[1])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``_MIN_ROWS_PER_BATCH`` rows. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MIN_ROWS_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _serialize_keys(keys: Sequence[str]) -> Column:
    return (
        F.to_json(F.array(*(F.expr(key).cast("string") for key in keys)))
        if keys
        else F.lit("")
    )


def _serialize_labelled_rows(labelled_rows: Iterable[tuple[str, str]]) -> str:
    """Serialize (label, row) pairs using tabs and newlines, which are safe delimiters because JSON escapes them."""
    return "\n".join(map("\t".join, labelled_rows))


def _json_rows_equal(left: str, right: str) -> bool:
    return left == right or json.loads(left) == json.loads(right)
