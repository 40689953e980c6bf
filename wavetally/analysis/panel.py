"""Track schools across the latest two waves. Individuals cannot be tracked: their IDs are reissued."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.analysis import scores
from wavetally.config import PEOPLE
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import accurate_sum, round_exact
from wavetally.operators.items import Item
from wavetally.operators.joins import attach_group_aggregates
from wavetally.schemas import TOPIC_KEY
from wavetally.sources.scratch import pin
from wavetally.study import Study

DECIMALS = 6

# Standard normal critical value for a two-sided test at the 5% level.
CRITICAL_VALUE = 1.96


def _round_columns(df: DataFrame, *columns: str) -> DataFrame:
    return with_columns(
        df, **{column: round_exact(column, DECIMALS) for column in columns}
    )


def get_headline_items(study: Study) -> list[Item]:
    """Return the scored items of headline-eligible topics in the latest two waves."""
    years = study.years[-2:]
    topic_items = study.items(
        PEOPLE, lambda item: item.in_topic_mean and item.survey_year in years
    )
    excluded_topics = {
        (item.topic_code, item.respondent)
        for item in topic_items
        if item.comparable == "N"
    }
    return [
        item
        for item in topic_items
        if item.is_scored and (item.topic_code, item.respondent) not in excluded_topics
    ]


class SchoolPanel:
    """School-level panel analyses of the headline topics.

    The raw files are read once, into ``totals``. Aggregates that are broadcast-joined back to the
    schools have one row per item or topic.
    """

    def __init__(self, study: Study) -> None:
        self.items = get_headline_items(study)
        self.prev_year, self.curr_year = study.years[-2:]
        self._study = study

    @cached_property
    def totals(self) -> DataFrame:
        return pin(scores.school_totals(self._study, self.items))

    @cached_property
    def scored_schools(self) -> DataFrame:
        """The distinct IDs of schools with a score on any topic, including non-headline topics."""
        totals = scores.school_totals(self._study, scores.get_scored_items(self._study))
        return pin(totals.where("array_max(counts) > 0").select("school_id").distinct())

    @cached_property
    def item_scores(self) -> DataFrame:
        return scores.item_scores(self.totals, self.items)

    def _prev(self, column: str) -> str:
        return f"if(survey_year = {self.prev_year}, {column}, NULL)"

    def _curr(self, column: str) -> str:
        return f"if(survey_year = {self.curr_year}, {column}, NULL)"

    def change(self, score_col: str) -> str:
        """Build a SQL aggregate over a topic's items: the current wave's mean minus the previous wave's."""
        return f"(avg({self._curr(score_col)}) - avg({self._prev(score_col)}))"

    def school_changes(self) -> DataFrame:
        """Compare each school's change with the school average, for topics it answered in both waves."""
        by_school = self.item_scores.groupBy(
            "school_id", "respondent", "topic_code"
        ).agg(
            *aliased_columns(
                prev_score=f"avg({self._prev('score')})",
                curr_score=f"avg({self._curr('score')})",
                prev_answers=f"sum({self._prev('n_answers')})",
                curr_answers=f"sum({self._curr('n_answers')})",
                delta=self.change("score"),
            )
        )
        changes = by_school.where("delta IS NOT NULL")
        with_average = attach_group_aggregates(
            changes, TOPIC_KEY, average=f"{accurate_sum('delta')} / count(*)"
        )
        comparison = with_average.selectExpr(
            *changes.columns, "delta - average AS delta_vs_average"
        )
        return _round_columns(comparison, "delta", "delta_vs_average")

    def balanced_changes(self) -> DataFrame:
        """Compute each topic's change for the balanced panel (schools in both waves) and for all schools.

        The difference, ``mix_effect``, is due to schools entering and leaving the sample.
        """
        school_window = f"OVER (PARTITION BY school_id, {', '.join(TOPIC_KEY)})"
        flagged_scores = with_columns(
            self.item_scores,
            in_panel=f"min(survey_year) {school_window} < max(survey_year) {school_window}",
            is_first=f"slot = min(slot) {school_window}",
        )

        def weighted_mean_expr(weight: str) -> str:
            return f"try_divide({accurate_sum('score', weight)}, sum({weight}))"

        by_item = flagged_scores.groupBy(*TOPIC_KEY, "survey_year", "slot").agg(
            *aliased_columns(
                n_panel_schools="count_if(in_panel AND is_first)",
                panel_score=weighted_mean_expr("if(in_panel, n_answers, NULL)"),
                all_score=weighted_mean_expr("n_answers"),
            )
        )
        metrics = {
            "panel_prev": f"avg({self._prev('panel_score')})",
            "panel_curr": f"avg({self._curr('panel_score')})",
            "panel_delta": self.change("panel_score"),
            "all_delta": self.change("all_score"),
            "mix_effect": f"{self.change('all_score')} - {self.change('panel_score')}",
        }
        by_topic = by_item.groupBy(*TOPIC_KEY).agg(
            *aliased_columns(n_panel_schools="sum(n_panel_schools)", **metrics)
        )
        return _round_columns(by_topic.where("n_panel_schools > 0"), *metrics)

    def significance(self) -> DataFrame:
        """Test each topic's change for significance, with standard errors clustered by school.

        Uses the linearised (sandwich) estimator: a school's influence on the change is its
        influence on the item means in the current wave minus that in the previous wave.
        """
        by_item = self.item_scores.groupBy(*TOPIC_KEY, "survey_year", "slot").agg(
            *aliased_columns(
                item_answers="sum(n_answers)",
                item_score=f"{accurate_sum('score', 'n_answers')} / sum(n_answers)",
            )
        )
        n_items = f"count(*) OVER (PARTITION BY {', '.join(TOPIC_KEY)}, survey_year)"
        weights = by_item.selectExpr(
            "slot",
            "item_score",
            f"if(survey_year = {self.curr_year}, 1, -1) / {n_items} / item_answers AS weight",
        )
        by_school = (
            self.item_scores.join(F.broadcast(weights), "slot")
            .groupBy("school_id", *TOPIC_KEY)
            .agg(
                *aliased_columns(
                    in_panel="min(survey_year) < max(survey_year)",
                    share="sum(weight * n_answers * score)",
                    influence="sum(weight * n_answers * (score - item_score))",
                )
            )
        )
        by_topic = by_school.groupBy(*TOPIC_KEY).agg(
            *aliased_columns(
                has_panel="bool_or(in_panel)",
                n_schools="count(*)",
                delta=accurate_sum("share"),
                standard_error="sqrt(try_divide(count(*), count(*) - 1) * sum(pow(influence, 2)))",
            )
        )
        return with_columns(
            _round_columns(
                by_topic.where("has_panel").drop("has_panel"), "delta", "standard_error"
            ),
            significant=f"""coalesce(
                standard_error > 0 AND abs(delta) > {CRITICAL_VALUE}D * standard_error, false)""",
        )
