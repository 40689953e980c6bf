"""Maintain the current answers and their fact tables from a stream of uploaded lines.

The state store holds the latest line for each answer. A newer version retracts everything the old one
contributed, so the facts are maintained through a tally that accumulates each batch's signed changes.
They are derived from it by the same code as in the batch build, including exact medians. The cost of a
batch therefore depends on its own lines plus the tally, which has one row per distinct value, not per answer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from wavetally.frames import with_columns, stack
from wavetally.functions.sql import is_in
from wavetally.operators import facts
from wavetally.operators.items import CODED_TYPES
from wavetally.operators.micro import TALLIED_COLUMNS, to_tally_rows, consolidate_tally
from wavetally.operators.statistics import (
    STATISTICS,
    all_statistics,
    summary_statistics,
)
from wavetally.operators.uploads import VERSION_COLUMNS, accepted_answers
from wavetally.schemas import INDICATOR_KEY, MICRO
from wavetally.sources.releases import Draft, Release
from wavetally.streaming.runner import publish_batches
from wavetally.streaming.state import KeyedState

# A state store entry costs about as much as a hundred lines, so up to ten consecutive ids share one.
_STATE_GROUP_KEY = ("survey_year", "regexp_replace(respondent_id, '[0-9]$', '')")


def _latest_lines_state(columns: Sequence[str]) -> KeyedState:
    """Build the state that holds ``columns`` of each answer's highest-version line, regardless of arrival order."""
    schema = StructType(
        [
            *(MICRO[name] for name in columns),
            *(StructField(name, LongType()) for name in VERSION_COLUMNS),
        ]
    )
    return KeyedState(
        schema,
        partial(max, key=itemgetter(*VERSION_COLUMNS)),
        _STATE_GROUP_KEY,
        ["respondent_id", "indicator_id"],
    )


def _answer_changes(answers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _with_timestamps(
        _latest_lines_state(columns).changes(
            with_columns(answers, exported_at="unix_micros(exported_at)")
        )
    )


def _with_timestamps(lines: DataFrame) -> DataFrame:
    return with_columns(lines, exported_at="timestamp_micros(exported_at)")


def keep_current_answers(
    lines: DataFrame, indicators: DataFrame, years: Sequence[int], folder: str
) -> DataStreamWriter:
    """Upsert the accepted lines into the stored answers, which ``read_current_answers`` returns.

    Each batch also appends a changelog to the ``answer_changes`` table for downstream consumers:
    new answers have ``sign`` 1, and the answers they replace have -1.
    """

    def process_batch(changes: DataFrame, draft: Draft) -> None:
        draft.append("answer_changes", changes)

    return publish_batches(
        _answer_changes(accepted_answers(lines, indicators, years), MICRO.names),
        folder,
        process_batch,
    )


def read_current_answers(release: Release) -> DataFrame:
    """Read the microdata maintained by ``keep_current_answers``, including each row's version columns."""
    return _with_timestamps(_latest_lines_state(MICRO.names).read(release))


def add_to_tally(
    draft: Draft, deltas: DataFrame, *extra_count_columns: str
) -> DataFrame:
    """Merge a batch's signed counts and any ``extra_count_columns`` into the draft's ``tally`` table and return it."""
    existing = [draft.read("tally")] if "tally" in draft else []
    draft.write(
        "tally", consolidate_tally(stack([deltas, *existing]), *extra_count_columns)
    )
    return draft.read("tally")


def _publish_tally_summary(
    answers: DataFrame,
    folder: str,
    table_name: str,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """After each batch, overwrite ``table_name`` with a summary of the current answers' tally."""

    def process_batch(changes: DataFrame, draft: Draft) -> None:
        draft.write(
            table_name, summarise(add_to_tally(draft, to_tally_rows(changes, "sign")))
        )

    return publish_batches(
        _answer_changes(answers, ["respondent_id", *TALLIED_COLUMNS]),
        folder,
        process_batch,
    )


def _select_overall_answers(
    lines: DataFrame, indicators: DataFrame, years: Sequence[int], indicator_filter: str
) -> DataFrame:
    """Return the accepted answers for indicators matching ``indicator_filter``, with null region and denominator."""
    indicator_ids = F.broadcast(
        indicators.where(indicator_filter).select("indicator_id")
    )
    answers = accepted_answers(
        lines.join(indicator_ids, "indicator_id"), indicators, years
    )
    return with_columns(
        answers, region_code="int(NULL)", enrollment_denominator="double(NULL)"
    )


def keep_indicator_facts(
    lines: DataFrame, indicators: DataFrame, years: Sequence[int], folder: str
) -> DataStreamWriter:
    """Maintain the ``indicator_facts`` table, with every statistic overall and by region."""
    return _publish_tally_summary(
        accepted_answers(lines, indicators, years),
        folder,
        "indicator_facts",
        lambda tally: all_statistics(tally, indicators, is_stored=True).select(
            *INDICATOR_KEY, *STATISTICS
        ),
    )


def keep_distribution(
    lines: DataFrame, indicators: DataFrame, years: Sequence[int], folder: str
) -> DataStreamWriter:
    """Maintain the ``distribution`` table of answers to rating and yes/no items."""
    return _publish_tally_summary(
        _select_overall_answers(
            lines, indicators, years, is_in("stat_type", CODED_TYPES)
        ),
        folder,
        "distribution",
        lambda tally: facts.answer_distribution(tally, indicators),
    )


def maintain_headlines(
    lines: DataFrame,
    indicators: DataFrame,
    published_topics: DataFrame,
    years: Sequence[int],
    folder: str,
) -> DataStreamWriter:
    """Maintain the ``headlines`` table, comparing the latest of ``years``, as it streams in, with the previous one.

    ``published_topics`` is a static DataFrame with the topic scores of that previous year.
    """
    prev_year, curr_year = sorted(years)[-2:]
    baseline = published_topics.where(f"survey_year = {prev_year}")

    def summarise(tally: DataFrame) -> DataFrame:
        topics = facts.topic_scores(summary_statistics(tally, indicators))
        return facts.headlines(stack([topics, baseline]), years)

    answers = _select_overall_answers(
        lines, indicators, [curr_year], "include_topic_mean = 'Y'"
    )
    return _publish_tally_summary(answers, folder, "headlines", summarise)
