"""Impact analysis of rule changes and uploads on the published metrics."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.sql import is_in
from wavetally.operators import facts, micro
from wavetally.operators.items import Item
from wavetally.operators.joins import LookupTable
from wavetally.operators.reconcile import reconcile_tables
from wavetally.operators.statistics import (
    STATISTICS,
    all_statistics,
    summary_statistics,
)
from wavetally.operators.uploads import answer_lookup
from wavetally.schemas import INDICATOR_KEY, TOPIC_KEY
from wavetally.session import run_concurrently
from wavetally.sources.scratch import pin, scratch_folder
from wavetally.study import Study

# Rule kinds that record an editorial judgment about an item rather than a fact about the source files.
EDITORIAL_KINDS = ("reverse", "misfit", "data_issue", "base_align")


def _get_rating_items(study: Study) -> list[Item]:
    return study.items(where=lambda item: item.stat_type == "likert")


def rule_change_impact(
    study: Study, kinds: Collection[str] = EDITORIAL_KINDS
) -> DataFrame:
    """Compare each topic's headline before and after applying the decision rules of the given ``kinds``.

    Rules affect how answers are cleaned and scored, not which variables are read, so the raw
    counts are computed once and each version applies its own cleaning to them.
    """
    versions = {
        "before": Study(study.sources, kinds, study.definitions.overrides),
        "after": study,
    }
    run_concurrently(study.spark, [study.prepare, lambda: versions["before"].catalog])
    raw_counts = pin(study.raw_counts(_get_rating_items(study)))

    def build_headlines(name: str, version: Study) -> DataFrame:
        tally = micro.clean_counts(raw_counts, _get_rating_items(version))
        topic_scores = facts.topic_scores(
            summary_statistics(tally, version.catalog.indicators)
        )
        return with_columns(
            facts.headlines(topic_scores, study.years), version=f"'{name}'"
        )

    metric_columns = {"value": "curr_value", "delta": "delta", "rank": "abs_delta_rank"}
    pivot_exprs = {
        f"{metric}_{name}": f"max(if(version = '{name}', {column}, NULL))"
        for metric, column in metric_columns.items()
        for name in versions
    }
    status_expr = "if(count(*) = 2, 'both', concat('only_', max(version)))"
    headlines = stack(
        build_headlines(name, version) for name, version in versions.items()
    )
    return headlines.groupBy(*TOPIC_KEY).agg(
        *aliased_columns(status=status_expr, **pivot_exprs)
    )


def get_replaced_microdata(study: Study, answers: DataFrame) -> DataFrame:
    """Return the microdata rows that the current ``answers`` (already stored or pinned) would replace.

    Only the forms of respondents with an upload are unpivoted and matched at the answer level.
    Answers for waves outside the study replace nothing and are filtered out before the joins.
    """
    join_keys = ("respondent_id", "respondent", "survey_year")
    items = study.items()
    answers = answers.where(is_in("survey_year", study.years))
    respondent_lookup = LookupTable(
        pin(answers.select(*join_keys).distinct()), join_keys
    )
    forms = respondent_lookup.join(study.located_forms(items), "left_semi")
    return answer_lookup(answers).join(
        micro.microdata(forms, items, "case_no"), "left_semi"
    )


def upload_impact(study: Study, answers: DataFrame) -> DataFrame:
    """Return every indicator fact value that would change if the current ``answers`` were merged.

    The merged microdata is never materialized. Its tally is computed incrementally as the published
    tally, minus the replaced rows, plus the new answers.
    """
    indicators = study.prepare(schools=True).catalog.indicators
    projected_answers = answers.select(
        "respondent", "respondent_id", *micro.TALLIED_COLUMNS
    )

    def merge_tally(published_tally: DataFrame, staged_answers: DataFrame) -> DataFrame:
        retractions = micro.to_tally_rows(
            get_replaced_microdata(study, staged_answers), "-1"
        )
        return pin(
            micro.consolidate_tally(
                stack(
                    [published_tally, retractions, micro.to_tally_rows(staged_answers)]
                )
            )
        )

    def compute_statistics(tally: DataFrame) -> DataFrame:
        return pin(
            all_statistics(tally, indicators, is_stored=True).select(
                *INDICATOR_KEY, *STATISTICS
            )
        )

    with scratch_folder(study.spark) as scratch_dir:
        # Stage the answers as Parquet, which takes far less space than a checkpoint.
        staging_path = f"{scratch_dir}/answers"
        tally, _ = run_concurrently(
            study.spark,
            [
                lambda: study.stored_tally(study.items()).whole,
                lambda: projected_answers.write.parquet(staging_path),
            ],
        )
        staged_answers = study.spark.read.schema(projected_answers.schema).parquet(
            staging_path
        )
        stats_tables = run_concurrently(
            study.spark,
            [
                lambda: compute_statistics(tally),
                lambda: compute_statistics(merge_tally(tally, staged_answers)),
            ],
        )
    mismatches = reconcile_tables(*stats_tables, INDICATOR_KEY, STATISTICS)
    return with_columns(
        mismatches, problem="replace(problem, 'recomputed', 'merged')"
    ).withColumnRenamed("recomputed_value", "merged_value")
