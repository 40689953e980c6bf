"""Build the dimension and fact tables of the star schema and write them sorted by key.

Most of these tables have a few hundred rows and use the Spark session for small tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wavetally.operators import dimensions, facts
from wavetally.operators.captions import CodeLabels
from wavetally.operators.items import Item
from wavetally.operators.micro import StoredTally
from wavetally.operators.rules import topic_notes
from wavetally.operators.statistics import all_statistics, summary_statistics
from wavetally.session import run_concurrently
from wavetally.sources.releases import Draft, Release
from wavetally.sources.small import materialize_small, checkpoint_summary
from wavetally.study import Study

SORT_ORDERS = {**dimensions.SORT_ORDERS, **facts.SORT_ORDERS}


@dataclass(frozen=True)
class FactBuilder:
    """Builds fact tables using reference data from a study or a delivery."""

    indicators: DataFrame
    value_labels: DataFrame
    topic_notes: DataFrame
    captions: CodeLabels
    years: Sequence[int]

    @classmethod
    def of_study(cls, study: Study) -> FactBuilder:
        notes = topic_notes(study.definitions.rules)
        catalog = study.catalog
        return cls(
            catalog.indicators, catalog.value_labels, notes, study.captions, study.years
        )

    @classmethod
    def of_delivery(cls, delivery: Release) -> FactBuilder:
        indicators, code_labels = run_concurrently(
            delivery.spark,
            [
                lambda: materialize_small(delivery.read("dim_indicator"), "indicators"),
                lambda: CodeLabels.from_code_lists(delivery.read("code_lists")),
            ],
        )
        value_labels = delivery.read("dim_value_label")
        notes = delivery.read("topic_notes")
        return cls(indicators, value_labels, notes, code_labels, delivery.years)

    def indicator_fact(self, statistics: DataFrame) -> DataFrame:
        return facts.format_fact_table(statistics, "fact_indicator_wave", self.captions)

    def distribution_fact(self, tally: DataFrame) -> DataFrame:
        distribution = facts.answer_distribution(tally, self.indicators)
        labelled = facts.label_distribution(
            distribution, self.indicators, self.value_labels
        )
        return facts.format_fact_table(labelled, "fact_indicator_dist", self.captions)

    def topic_fact(self, scores: DataFrame) -> DataFrame:
        with_notes = facts.attach_topic_notes(scores, self.topic_notes)
        return facts.format_fact_table(with_notes, "fact_topic_wave", self.captions)

    def headline_fact(self, scores: DataFrame) -> DataFrame:
        with_notes = facts.attach_topic_notes(
            facts.headlines(scores, self.years), self.topic_notes
        )
        return facts.format_fact_table(with_notes, "fact_headline", self.captions)

    def all_facts(self, tally: StoredTally) -> dict[str, DataFrame]:
        """Build all five fact tables, keyed by table name."""
        statistics = checkpoint_summary(
            all_statistics(tally.whole, self.indicators, is_stored=True)
        )
        indicator_fact = self.indicator_fact(statistics)
        scores = facts.topic_scores(statistics)
        return {
            "fact_indicator_wave": indicator_fact,
            "fact_indicator_wave_region": facts.filter_regional_rows(indicator_fact),
            "fact_indicator_dist": self.distribution_fact(tally.coded),
            "fact_topic_wave": self.topic_fact(scores),
            "fact_headline": self.headline_fact(scores),
        }


def fact_tables(study: Study) -> dict[str, DataFrame]:
    """Build a study's five fact tables from its raw files without materializing the microdata."""
    study.prepare(schools=True, captions=True)
    return FactBuilder.of_study(study).all_facts(study.stored_tally(study.items()))


def item_statistics(study: Study, items: Sequence[Item]) -> DataFrame:
    """Compute ``all_statistics`` for the given items."""
    return all_statistics(
        study.stored_tally(items).whole, study.catalog.indicators, is_stored=True
    )


def topic_scores(study: Study, year: int | None = None) -> DataFrame:
    """Compute topic scores for one or all waves, reading only the items included in topic means."""
    items = study.items(
        where=lambda item: item.in_topic_mean and year in (None, item.survey_year)
    )
    tally = study.tally(items, by_region=False)
    return facts.topic_scores(summary_statistics(tally, study.catalog.indicators))


def build_code_dimensions(study: Study) -> dict[str, DataFrame]:
    """Build the three dimension tables derived from the code lists."""
    code_lists = study.definitions.small.code_lists
    return {
        "dim_category": dimensions.build_category_dimension(code_lists),
        "dim_wave": dimensions.wave_dimension(code_lists, study.captions),
        "dim_region": dimensions.region_dimension(code_lists),
    }


def build_catalog_dimensions(study: Study) -> dict[str, DataFrame]:
    """Build the seven dimension tables that depend only on the definitions."""
    catalog = study.catalog.small
    return {
        **build_code_dimensions(study),
        "dim_topic": dimensions.build_topic_dimension(catalog.indicators),
        "dim_indicator": catalog.indicators,
        "dim_value_label": catalog.value_labels,
        "dim_cross_respondent": study.definitions.small.cross_respondent,
    }


def build_school_dimension(study: Study) -> DataFrame:
    """Build the school dimension table."""
    forms = study.select_forms(study.items())
    return dimensions.school_dimension(study.schools, forms, study.captions)


def sort_for_publishing(name: str, table: DataFrame) -> DataFrame:
    """Sort a star schema table by its keys; return any other table unchanged."""
    return table.orderBy(*SORT_ORDERS[name]) if name in SORT_ORDERS else table


def write_tables(
    draft: Draft, tables: Mapping[str, DataFrame], format: str = "csv"
) -> None:
    """Write tables concurrently, sorting star schema tables by their keys."""

    def write_table(name: str, table: DataFrame) -> None:
        draft.write(name, sort_for_publishing(name, table), format)

    run_concurrently(
        draft.spark, [partial(write_table, *entry) for entry in tables.items()]
    )
