"""Store microdata as one table per respondent type and wave, and upsert uploads into it.

Each table, CSV or Parquet, is bucketed by respondent id across its part files. A merge shuffles the
uploads into those buckets and streams the existing rows directly from the old files into the new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally import schemas
from wavetally.config import RESPONDENTS
from wavetally.errors import ValidationError
from wavetally.frames import stack
from wavetally.functions.sql import is_in, literal
from wavetally.operators.items import Questionnaire, group_into_questionnaires
from wavetally.operators.micro import microdata
from wavetally.operators.uploads import (
    answer_lookup,
    count_matches,
    match_in_buckets,
    merge_report,
)
from wavetally.session import apply_job_defaults, run_concurrently
from wavetally.sources.buckets import BucketSpec, bucket_filter, schedule_writes
from wavetally.sources.releases import Draft, Release, current_release
from wavetally.sources.scratch import ZSTD_PARQUET_OPTIONS, scratch_folder
from wavetally.sources.small import (
    fetch_rows,
    checkpoint_and_free_shuffle,
    with_shuffle_cleanup,
    create_small_dataframe,
)
from wavetally.study import Study

_TABLE_PREFIX = "micro_"
_BUCKET_COLUMN = "respondent_id"


def micro_table_name(respondent: str | None, year: int) -> str:
    """Return the microdata table name for a respondent type and wave, such as ``micro_student_2021``."""
    return re.sub(r"\W", "_", f"{_TABLE_PREFIX}{respondent}_{year}")


def micro_table_names(release: Release, respondent: str | None = None) -> list[str]:
    """List a release's microdata tables, optionally filtered by respondent type."""
    prefix = f"{_TABLE_PREFIX}{respondent}_" if respondent else _TABLE_PREFIX
    return sorted(name for name in release.tables if name.startswith(prefix))


def read_microdata(release: Release, respondent: str | None = None) -> DataFrame:
    """Read the tables listed by ``micro_table_names`` into a single DataFrame."""
    names = micro_table_names(release, respondent)
    return (
        release.read(*names)
        if names
        else create_small_dataframe(release.spark, [], schemas.MICRO)
    )


def write_microdata(
    study: Study,
    draft: Draft,
    respondents: Sequence[str] = RESPONDENTS,
    format: str = "csv",
    on_written: Callable[[Questionnaire], None] = lambda questionnaire: None,
) -> list[str]:
    """Clean each non-empty raw file, write it to its own table, and return the table names.

    Forms are bucketed before they are unpivoted, which avoids shuffling one row per answer.
    ``on_written`` is called with each questionnaire as soon as its table is written.
    """

    def write_table(
        questionnaire: Questionnaire, forms: DataFrame, buckets: BucketSpec
    ) -> str:
        name = micro_table_name(questionnaire.respondent, questionnaire.survey_year)
        draft.write(
            name,
            microdata(buckets.gather(forms), questionnaire.items),
            format,
            buckets=buckets,
        )
        on_written(questionnaire)
        return name

    def plan_write(
        questionnaire: Questionnaire,
    ) -> tuple[int, Callable[[], str]] | None:
        n_forms = study.sources.raw_file(
            questionnaire.respondent, questionnaire.survey_year
        ).count()
        if not n_forms:
            return None
        buckets = BucketSpec.for_rows(
            study.spark, _BUCKET_COLUMN, n_forms * len(questionnaire.items)
        )
        return buckets.n_rows, partial(
            write_table,
            questionnaire,
            study.located_forms(questionnaire.items),
            buckets,
        )

    questionnaires = group_into_questionnaires(
        study.prepare(respondents, schools=True).items(respondents)
    )
    return schedule_writes(
        study.spark,
        filter(
            None,
            run_concurrently(
                study.spark, [partial(plan_write, q) for q in questionnaires]
            ),
        ),
    )


def append_microdata(rows: DataFrame, draft: Draft) -> None:
    """Append newly cleaned rows to the table for their respondent type and wave."""
    draft.append_splits(
        rows, F.expr(f"concat('{_TABLE_PREFIX}', respondent, '_', survey_year)")
    )


def publish_microdata(study: Study, folder: str, format: str = "csv") -> Release:
    """Publish only the microdata, as CSV for handover or as Parquet for merging uploads."""
    draft = Draft(study.spark, folder)
    write_microdata(study, draft, format=format, on_written=study.done_with)
    return draft.publish()


class Split(NamedTuple):
    """The materialized answers for one respondent type and wave, with their row count."""

    rows: DataFrame
    n_rows: int


@dataclass(frozen=True)
class SplitAnswers:
    """Microdata rows, both as a single DataFrame and as splits keyed by target table name."""

    rows: DataFrame
    splits: dict[str, Split]


@contextmanager
def split_answers(answers: DataFrame) -> Iterator[SplitAnswers]:
    """Materialize answers in a partitioned scratch table, so each split scans only its own partition."""
    spark = answers.sparkSession
    apply_job_defaults(spark)
    micro = with_shuffle_cleanup(answers.selectExpr(*schemas.MICRO.names))
    with scratch_folder(spark) as scratch_dir:
        micro.write.options(**ZSTD_PARQUET_OPTIONS).partitionBy(
            "respondent", "survey_year"
        ).parquet(f"{scratch_dir}/answers")
        staged = spark.read.schema(schemas.MICRO).parquet(f"{scratch_dir}/answers")
        rows = staged.selectExpr(*schemas.MICRO.names)
        splits = {}
        for split in fetch_rows(
            rows.groupBy("respondent", "survey_year").count(), "splits"
        ):
            respondent, year = split["respondent"], split["survey_year"]
            partition_filter = (
                f"respondent <=> {literal(respondent)} AND survey_year = {year}"
            )
            splits[micro_table_name(respondent, year)] = Split(
                rows.where(partition_filter), split["count"]
            )
        yield SplitAnswers(rows, splits)


def write_splits(answers: SplitAnswers, draft: Draft) -> None:
    """Write each split as a CSV table."""
    splits = answers.splits.items()
    schedule_writes(
        draft.spark,
        [
            (split.n_rows, partial(_write_split, draft, name, split, "csv"))
            for name, split in splits
        ],
    )


def _write_split(draft: Draft, name: str, split: Split, format: str) -> None:
    buckets = BucketSpec.for_rows(draft.spark, _BUCKET_COLUMN, split.n_rows)
    draft.write(name, buckets.gather(split.rows), format, buckets=buckets)


def publish_answers(answers: DataFrame, folder: str) -> Release:
    """Publish cleaned answers as the only microdata tables in ``folder``."""
    draft = Draft(answers.sparkSession, folder)
    with split_answers(answers) as split:
        write_splits(split, draft)
    return draft.publish()


def make_answer_joiner(
    release: Release, name: str, answers: Split, target_buckets: BucketSpec
) -> Callable[[str], DataFrame]:
    """Return a function that joins a table to its incoming answers with a given join type.

    ``left_semi`` returns the rows that the answers replace, and ``left_anti`` returns the rest.
    If the table's bucket count matches ``target_buckets``, it is joined without being shuffled.
    Skewed buckets, caused for example by placeholder or null ids, are instead read by multiple tasks
    and joined to a small lookup of the answers in those buckets.
    """
    stored_buckets, (folder, *_) = release.buckets(name), release.folders(name)
    if stored_buckets is None or stored_buckets.count != target_buckets.count:
        return partial(answer_lookup(answers.rows).join, release.read(name))
    skewed_buckets = stored_buckets.crowded(release.spark, folder)
    table = stored_buckets.load(
        release.spark, folder, schemas.MICRO, release.tables[name].format
    )
    joiners = [
        partial(
            match_in_buckets,
            table.where(f"NOT {bucket_filter(skewed_buckets)}"),
            stored_buckets,
            *answers,
        )
    ]
    if skewed_buckets:
        skewed_lookup = answer_lookup(
            answers.rows.where(is_in(stored_buckets.number, skewed_buckets))
        )
        joiners.append(
            partial(
                skewed_lookup.join,
                release.read(name).where(bucket_filter(skewed_buckets)),
            )
        )
    return lambda how: stack(join(how) for join in joiners)


def write_upserted_tables(
    answers: DataFrame, base_release: Release, draft: Draft
) -> DataFrame:
    """Upsert the latest answers into the microdata of ``base_release`` and return the merge report.

    Only tables with incoming answers are written to the draft; the rest are carried over unchanged.
    """
    existing_names = micro_table_names(base_release)
    format = (
        base_release.tables[existing_names[0]].format if existing_names else "parquet"
    )
    draft.keep(base_release, existing_names)
    spark = draft.spark
    empty_df = create_small_dataframe(draft.spark, [], schemas.MICRO)

    def upsert_split(name: str, split: Split) -> DataFrame:
        if name not in base_release:
            _write_split(draft, name, split, format)
            return empty_df
        old_buckets = base_release.buckets(name) or BucketSpec(
            _BUCKET_COLUMN, 0, base_release.read(name).count()
        )
        new_buckets = old_buckets.grown(spark, split.n_rows)
        join_answers = make_answer_joiner(base_release, name, split, new_buckets)
        unchanged = join_answers("left_anti").select(*schemas.MICRO.names)
        same_bucket_count = new_buckets.count == old_buckets.count
        merged = (
            unchanged.union(new_buckets.gather(split.rows))
            if same_bucket_count
            else new_buckets.gather(unchanged.union(split.rows))
        )
        draft.write(name, merged, format, buckets=new_buckets)
        return join_answers("left_semi")

    def estimate_rows(name: str, split: Split) -> int:
        return split.n_rows + (
            base_release.expected_rows(name) if name in base_release else 0
        )

    with split_answers(answers) as uploaded:
        replaced = schedule_writes(
            spark,
            [
                (estimate_rows(*split), partial(upsert_split, *split))
                for split in uploaded.splits.items()
            ],
        )
        match_counts = count_matches(stack([empty_df, *replaced]), uploaded.rows)
        return checkpoint_and_free_shuffle(
            merge_report(match_counts, read_microdata(draft))
        )


def merge_uploads(answers: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest answers into a folder written by ``publish_microdata`` and return the merge report.

    Rewritten tables are published atomically, so a merge can be retried after an interruption, or
    repeated, without losing or duplicating rows.
    """
    base_release = current_release(answers.sparkSession, folder, settle=True)
    if base_release.tables.keys() != set(micro_table_names(base_release)):
        raise ValidationError(
            f"{folder} holds more than microdata; use apply_corrections on it"
        )
    draft = Draft(base_release.spark, folder)
    report = write_upserted_tables(answers, base_release, draft)
    draft.publish()
    return report
