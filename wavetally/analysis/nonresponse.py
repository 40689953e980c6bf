"""Assess nonresponse bias. The published figures themselves are unweighted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.analysis import logistic, scores
from wavetally.analysis.families import link_families
from wavetally.analysis.workers import register_pickle_by_value
from wavetally.config import CITY, REGISTRY, RURAL
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.sql import array_of, is_in
from wavetally.operators import schools
from wavetally.operators.forms import double_array_expr
from wavetally.session import run_concurrently
from wavetally.sources.scratch import pin
from wavetally.study import Study

MARGINS = ("region_code", "grade", "sex")
MAX_RAKING_ITERATIONS = 200
RAKING_TOLERANCE = 1e-9

# Schools for which the registry has pupil counts on every raking margin.
_IN_SAMPLING_FRAME = f"enrollment IS NOT NULL AND region_code IN ({CITY}, {RURAL})"

# The terms of the parent response model. The test score is centred to keep the fit well scaled.
RESPONSE_TERMS = (
    "1",
    "(student_score - 50) / 50",
    "int(student_sex = 2)",
    "int(student_grade = 2)",
    "int(student_grade = 3)",
    f"int(region_code <=> {RURAL})",
)


def _in_sample(prefix: str = "") -> str:
    return f"{is_in(f'{prefix}grade', schools.GRADES)} AND {is_in(f'{prefix}sex', schools.SEXES)}"


def rake(
    levels: Sequence[np.ndarray],
    sample_counts: np.ndarray,
    population_counts: np.ndarray,
) -> np.ndarray:
    """Compute cell weights by iterative proportional fitting (Deming and Stephan, 1940).

    ``levels`` gives each cell's level on every margin. Levels with zero total weight are skipped.
    """
    weights = np.ones(len(sample_counts))
    is_sampled = sample_counts > 0
    for _ in range(MAX_RAKING_ITERATIONS):
        prev_weights = weights.copy()
        for level in levels:
            weighted_totals = np.bincount(level, weights * sample_counts)[level]
            target_totals = np.bincount(level, population_counts)[level]
            is_adjustable = is_sampled & (weighted_totals > 0)
            weights[is_adjustable] *= (
                target_totals[is_adjustable] / weighted_totals[is_adjustable]
            )
        if (abs(weights - prev_weights) <= RAKING_TOLERANCE * prev_weights).all():
            break
    return weights


def raking_weights(study: Study) -> DataFrame:
    """Compute student weights that match the registry's marginal totals by region, grade and sex.

    Forms with the same region, grade and sex share a weight, so the fit needs only their counts:
    twelve cells per wave.
    """
    registry = with_columns(
        schools.latest_registry_records(study.sources.raw_table(REGISTRY), study.waves),
        region_code=schools.registry_code(schools.CODE_VARIABLES["region_code"]),
        enrollment=schools.enrollment_total(),
    )
    counts_expr = array_of(
        f"struct({grade} AS grade, {sex} AS sex, {variable} AS pupils)"
        for (grade, sex), variable in schools.PUPIL_VARIABLES.items()
    )
    population = registry.where(_IN_SAMPLING_FRAME).selectExpr(
        "survey_year", "region_code", f"inline({counts_expr})"
    )
    by_school = (
        study.sources.raw_table("student")
        .where(_in_sample())
        .groupBy(
            "survey_year",
            *aliased_columns(school_id="schid", grade="int(grade)", sex="int(sex)"),
        )
        .agg(*aliased_columns(n_students="count(*)"))
    )
    sample = by_school.join(
        registry.where(_IN_SAMPLING_FRAME), ["school_id", "survey_year"]
    )
    cells = (
        stack([population, sample.select("survey_year", *MARGINS, "n_students")])
        .groupBy("survey_year", *MARGINS)
        .agg(
            *aliased_columns(
                n_students="coalesce(sum(n_students), 0)", pupils="sum(pupils)"
            )
        )
    )

    def rake_wave(wave: pa.Table) -> pa.Table:
        wave = wave.sort_by([(margin, "ascending") for margin in MARGINS])
        levels = [wave[margin].to_numpy() for margin in MARGINS]
        weights = rake(levels, wave["n_students"].to_numpy(), wave["pupils"].to_numpy())
        return wave.drop_columns("pupils").append_column("weight", pa.array(weights))

    register_pickle_by_value()
    schema = "survey_year int, region_code int, grade int, sex int, n_students bigint, weight double"
    return (
        cells.groupBy("survey_year")
        .applyInArrow(rake_wave, schema)
        .where("n_students > 0")
    )


def weighted_topic_scores(study: Study) -> DataFrame:
    """Compute each student topic's weighted and unweighted score over the raked forms.

    ``bias`` is the unweighted score (the method used for published figures) minus the weighted one.
    """
    items = scores.get_scored_items(
        study.prepare(["student"], schools=True), ["student"]
    )
    forms = study.attach_schools(
        study.cleaned_forms(items, "grade", "sex").where(_in_sample())
    )
    cells = scores.item_scores(
        scores.answer_totals(forms.where(_IN_SAMPLING_FRAME), items, *MARGINS), items
    )
    by_item = (
        cells.join(F.broadcast(raking_weights(study)), ["survey_year", *MARGINS])
        .groupBy("topic_code", "survey_year", "slot")
        .agg(
            *aliased_columns(
                plain="sum(score * n_answers) / sum(n_answers)",
                weighted="try_divide(sum(score * n_answers * weight), sum(n_answers * weight))",
            )
        )
    )
    return by_item.groupBy("topic_code", "survey_year").agg(
        *aliased_columns(
            unweighted_score="avg(plain)",
            weighted_score="avg(weighted)",
            bias="avg(plain - weighted)",
        )
    )


def parent_response_model(study: Study) -> DataFrame:
    """Predict each student's parent response probability with one logistic model per wave."""
    year_filter = is_in("survey_year", study.years)
    key_cols = ("survey_year", "stuid", "case_no")
    students = study.sources.raw_table("student").where(year_filter)
    families = link_families(
        students.selectExpr(
            *key_cols, "schid", "sex", "grade", "cc_conversion AS score"
        ),
        study.sources.raw_table("parent").where(year_filter).select(*key_cols),
    )
    eligible = families.where(
        f"{_in_sample('student_')} AND student_score BETWEEN 0 AND 100"
    )
    with_schools = study.attach_schools(
        eligible.withColumnsRenamed(
            {"student_schid": "school_id", "student_case_no": "case_no"}
        )
    )
    key_and_label_cols = ("survey_year", "stuid", "status = 'both' AS label")
    training_df = pin(
        with_schools.selectExpr(
            *key_and_label_cols, f"{double_array_expr(RESPONSE_TERMS)} AS terms"
        )
    )

    def fit_predict(year: int) -> DataFrame:
        wave_df = training_df.where(f"survey_year = {year}")
        probability_expr = logistic.probability(
            logistic.fit(wave_df, len(RESPONSE_TERMS))
        )
        return wave_df.selectExpr(
            "survey_year",
            "stuid",
            "label AS has_parent",
            f"{probability_expr} AS probability",
        )

    return stack(
        run_concurrently(
            study.spark, [partial(fit_predict, year) for year in study.years]
        )
    )
