"""Link and compare students and their parents. Their shared id is a valid join key only within a wave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavetally.analysis.scores import get_scored_items, topic_score
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import accurate_sum, percent, round_exact
from wavetally.functions.sql import array_of, is_in, literal
from wavetally.operators.cleaning import cleaned_answer
from wavetally.operators.items import Item
from wavetally.operators.ranks import rank_values
from wavetally.study import Study

FAMILY_RESPONDENTS = ("student", "parent")
SPENDING_BANDS = 4

# Score differences below this tolerance are floating-point noise from summation order.
_SCORE_TOLERANCE = 1e-9


def link_families(students: DataFrame, parents: DataFrame) -> DataFrame:
    """Return one row per wave and student id, with the latest student and parent forms.

    Both inputs need ``survey_year``, ``stuid`` and ``case_no``. Non-key columns, including ``case_no``,
    are renamed to ``student_<column>`` or ``parent_<column>``. Uses an aggregation instead of
    a join so that heavily duplicated ids cannot cause row fan-out.
    """
    prefixed_forms, agg_exprs = [], {}
    for respondent, forms in zip(FAMILY_RESPONDENTS, (students, parents), strict=True):
        value_cols = [
            name for name in forms.columns if name not in ("survey_year", "stuid")
        ]
        alias_exprs = [f"{name} AS {respondent}_{name}" for name in value_cols]
        prefixed_forms.append(
            forms.where("stuid IS NOT NULL").selectExpr(
                "survey_year", "stuid", *alias_exprs
            )
        )
        agg_exprs[f"n_{respondent}_forms"] = f"count({respondent}_case_no)"
        agg_exprs |= {
            f"{respondent}_{name}": f"max_by({respondent}_{name}, {respondent}_case_no)"
            for name in value_cols
        }
    return with_columns(
        stack(prefixed_forms)
        .groupBy("survey_year", "stuid")
        .agg(*aliased_columns(**agg_exprs)),
        status="""CASE
            WHEN n_parent_forms = 0 THEN 'student_only'
            WHEN n_student_forms = 0 THEN 'parent_only'
            ELSE 'both'
        END""",
    )


def student_parent_link(students: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the student-parent match status and whether both forms report the same school."""
    link_inputs = [
        forms.select("survey_year", "stuid", "case_no", "schid")
        for forms in (students, parents)
    ]
    return link_families(*link_inputs).selectExpr(
        *("survey_year", "stuid", "status", "n_student_forms", "n_parent_forms"),
        *(
            "student_case_no",
            "parent_case_no",
            "student_schid = parent_schid AS same_school",
        ),
    )


def id_reuse_check(students: DataFrame, years: Sequence[int]) -> DataFrame:
    """Check whether ids identify the same students in the latest two years by comparing reported sex.

    If ids were reassigned, ``same_sex_pct`` is close to ``chance_pct`` rather than 100.
    """
    previous_case_no, latest_case_no = (
        f"if(survey_year = {year}, case_no, NULL)" for year in years[-2:]
    )
    ids = (
        students.where(f"stuid IS NOT NULL AND {is_in('survey_year', years[-2:])}")
        .groupBy("stuid")
        .agg(
            *aliased_columns(
                in_before=f"count({previous_case_no}) > 0",
                in_after=f"count({latest_case_no}) > 0",
                sex_before=f"max_by(sex, {previous_case_no})",
                sex_after=f"max_by(sex, {latest_case_no})",
            )
        )
    )
    is_comparable = "sex_before IN (1, 2) AND sex_after IN (1, 2)"
    n_compared = f"count_if({is_comparable})"
    p_before, p_after = (
        f"try_divide(count_if({is_comparable} AND {sex_col} = 1), {n_compared})"
        for sex_col in ("sex_before", "sex_after")
    )
    return ids.selectExpr(
        f"count_if(in_before) AS n_ids_{years[-2]}",
        f"count_if(in_after) AS n_ids_{years[-1]}",
        "count_if(in_before AND in_after) AS n_reused",
        f"{n_compared} AS n_compared",
        f"{percent(f'count_if({is_comparable} AND sex_before = sex_after)', n_compared)} AS same_sex_pct",
        f"100 * ({p_before} * {p_after} + (1 - {p_before}) * (1 - {p_after})) AS chance_pct",
    )


def _get_complete_families(
    study: Study, select_exprs: dict[tuple[str, int], list[str]]
) -> DataFrame:
    """Return families with both forms, applying ``select_exprs`` to each (respondent, year) raw file."""

    def load_forms(respondent: str) -> DataFrame:
        return stack(
            study.sources.raw_file(respondent, year).selectExpr(
                "survey_year", "stuid", "case_no", *select_exprs[respondent, year]
            )
            for year in study.years
        )

    return link_families(*map(load_forms, FAMILY_RESPONDENTS)).where("status = 'both'")


def _filter_items(items: Sequence[Item], respondent: str, year: int) -> list[Item]:
    return [
        item
        for item in items
        if (item.respondent, item.survey_year) == (respondent, year)
    ]


def student_parent_agreement(study: Study) -> DataFrame:
    """Measure agreement between paired student and parent scores per shared topic and wave."""
    items = get_scored_items(study, FAMILY_RESPONDENTS)
    topic_sets = [
        {item.topic_code for item in items if item.respondent == respondent}
        for respondent in FAMILY_RESPONDENTS
    ]
    shared_topics = sorted(set.intersection(*topic_sets) - {None})

    def build_score_exprs(respondent: str, year: int) -> list[str]:
        file_items = _filter_items(items, respondent, year)
        return [
            f"{topic_score([item for item in file_items if item.topic_code == topic])} AS score_{idx}"
            for idx, topic in enumerate(shared_topics)
        ]

    select_exprs = {
        (respondent, year): build_score_exprs(respondent, year)
        for respondent in FAMILY_RESPONDENTS
        for year in study.years
    }
    topic_structs = array_of(
        f"struct({literal(topic)}, student_score_{idx} AS student, parent_score_{idx} AS parent)"
        for idx, topic in enumerate(shared_topics)
    )
    array_type = "ARRAY<STRUCT<topic_code: STRING, student: DOUBLE, parent: DOUBLE>>"
    pairs = (
        _get_complete_families(study, select_exprs)
        .selectExpr("survey_year", f"inline(CAST({topic_structs} AS {array_type}))")
        .where("student IS NOT NULL AND parent IS NOT NULL")
    )
    has_variance = " AND ".join(
        f"max({respondent}) - min({respondent}) > {_SCORE_TOLERANCE}D"
        for respondent in FAMILY_RESPONDENTS
    )
    pearson_expr = "try_divide(covar_pop(student, parent), stddev_pop(student) * stddev_pop(parent))"
    return pairs.groupBy("topic_code", "survey_year").agg(
        *aliased_columns(
            n_pairs="count(*)",
            student_mean="avg(student)",
            parent_mean="avg(parent)",
            mean_abs_gap="avg(abs(student - parent))",
            correlation=f"if({has_variance}, {pearson_expr}, NULL)",
        )
    )


def _aggregate_by_spending(study: Study, test_items: Sequence[Item]) -> DataFrame:
    """Return the family count ``n`` and each test's score count and sum per year and spending ``value``."""
    cost_items = study.items(
        ["parent"], lambda item: item.is_cost and item.stat_type == "continuous"
    )
    select_exprs, agg_exprs = {}, {}
    for year in study.years:
        cost_exprs = [
            f"coalesce({cleaned_answer(item)}, 0)"
            for item in _filter_items(cost_items, "parent", year)
        ]
        select_exprs["parent", year] = [f"{' + '.join(['0D', *cost_exprs])} AS outlay"]
        select_exprs["student", year] = []
    for idx, test_item in enumerate(test_items):
        select_exprs["student", test_item.survey_year].append(
            f"{cleaned_answer(test_item)} AS score_{idx}"
        )
        agg_exprs[f"n_scored_{idx}"] = f"count(student_score_{idx})"
        agg_exprs[f"score_sum_{idx}"] = f"sum(student_score_{idx})"
    return (
        _get_complete_families(study, select_exprs)
        .groupBy("survey_year", *aliased_columns(value=round_exact("parent_outlay", 2)))
        .agg(*aliased_columns(n="count(*)", **agg_exprs))
    )


def spending_score_gradient(study: Study) -> DataFrame:
    """Aggregate student test scores by parental spending band: 0 for no spending, 1-4 for quartiles of the rest.

    The quartiles are exact, and families with equal spending fall in the same band.
    """
    test_items = study.items(["student"], lambda item: item.stat_type == "score100")
    by_spending = _aggregate_by_spending(study, test_items)
    ranked = rank_values(
        by_spending, ["survey_year"], {"n_without": "if(value = 0, n, 0)"}
    )
    quartile_expr = (
        f"1 + {SPENDING_BANDS} * (n_below - n_without) div (n_total - n_without)"
    )
    test_structs = array_of(
        f"""struct({literal(test_item.indicator_id)}, {test_item.survey_year}, sum(n_scored_{idx}),
            try_divide(sum(score_sum_{idx}), sum(n_scored_{idx})))"""
        for idx, test_item in enumerate(test_items)
    )
    array_type = "ARRAY<STRUCT<indicator_id: STRING, year: INT, n_scored: BIGINT, mean_score: DOUBLE>>"
    bands = ranked.groupBy(
        "survey_year", *aliased_columns(band=f"int(if(value = 0, 0, {quartile_expr}))")
    ).agg(
        *aliased_columns(
            n_families="sum(n)",
            mean_outlay=f"{accurate_sum('value', 'n')} / sum(n)",
            tests=f"CAST({test_structs} AS {array_type})",
        )
    )
    return (
        bands.selectExpr("*", "inline(tests)")
        .where("year = survey_year")
        .select(
            *("survey_year", "band", "indicator_id"),
            *("n_families", "mean_outlay", "n_scored", "mean_score"),
        )
    )
