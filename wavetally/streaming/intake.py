"""Ingest uploaded lines as they arrive and monitor data collection.

A duplicate may arrive weeks after the original line, so no watermark can safely expire its id. All line
ids stay in the state store, and each batch looks up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_divide,
    utc_date,
)
from wavetally.operators.uploads import ROUTING_CONDITIONS, validate_lines
from wavetally.sources.releases import Draft, Release
from wavetally.sources.small import fetch_rows, in_session, create_small_dataframe
from wavetally.streaming.runner import publish_batches
from wavetally.streaming.state import deduplicate_stream

# A line is late if the delay between the sender's export and its arrival exceeds this threshold.
LATE_THRESHOLD_MICROS = MICROS_PER_DAY


def ingest_lines(
    lines: DataFrame, indicators: DataFrame, years: Sequence[int], folder: str
) -> DataStreamWriter:
    """Deduplicate and validate lines, appending each with its verdict to the ``accepted`` or ``quarantine`` table."""
    routing_cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in ROUTING_CONDITIONS.items()
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        validated = validate_lines(
            with_columns(batch, received_day=utc_date("received_at")), indicators, years
        )
        draft.append_splits(validated, F.expr(f"CASE {routing_cases} END"))
        for name in ROUTING_CONDITIONS.keys() - draft.tables.keys():
            draft.append(
                name, create_small_dataframe(draft.spark, [], validated.schema)
            )

    return publish_batches(deduplicate_stream(lines, "line_id"), folder, process_batch)


def intake_by_day(ingested: Release) -> DataFrame:
    """Count ingested lines and distinct uploads by arrival day and verdict."""
    by_day = ingested.read(*ROUTING_CONDITIONS).groupBy("received_day", "verdict")
    return by_day.agg(
        *aliased_columns(n_lines="count(*)", n_uploads="count(DISTINCT upload_id)")
    )


def track_activity(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the ``activity`` table: counts of lines, uploads, schools and late arrivals per export day.

    Distinct counts are not additive, so each batch also appends its totals per day, upload and
    school to ``senders``. Only the days that a batch affects are recomputed, however old they are.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        aggregations = aliased_columns(
            n_lines="count(*)",
            n_late=f"count_if(delay > {LATE_THRESHOLD_MICROS})",
            max_delay="max(delay)",
        )
        # The micro-batch's own session ignores the rebalance hint, so every task would write a file for every day.
        senders = (
            in_session(batch, lines.sparkSession)
            .groupBy("export_day", "upload_id", "school_id")
            .agg(*aggregations)
        )
        appended = draft.append(
            "senders",
            senders.hint("rebalance", "export_day"),
            partition_by=["export_day"],
        )
        affected_days = [
            row["export_day"]
            for row in fetch_rows(appended.select("export_day").distinct(), "days")
        ]
        is_affected = F.col("export_day").isin(affected_days)
        recomputed = (
            draft.read("senders")
            .where(is_affected)
            .groupBy("export_day")
            .agg(
                *aliased_columns(
                    n_lines="sum(n_lines)",
                    n_uploads="count(DISTINCT upload_id)",
                    n_schools="count(DISTINCT school_id)",
                    n_late="sum(n_late)",
                    max_delay_seconds=floor_divide("max(max_delay)", MICROS_PER_SECOND),
                )
            )
        )
        unchanged = (
            [draft.read("activity").where(~is_affected)] if "activity" in draft else []
        )
        draft.write("activity", stack([recomputed, *unchanged]))

    lines_with_delay = lines.selectExpr(
        "line_id",
        "upload_id",
        "school_id",
        f"{utc_date('exported_at')} AS export_day",
        "unix_micros(received_at) - unix_micros(exported_at) AS delay",
    )
    return publish_batches(
        deduplicate_stream(lines_with_delay, "line_id"), folder, process_batch
    )
