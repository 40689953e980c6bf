"""Test reports that cannot be expressed in SQL against brute-force references or known results."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    copy_study,
    expected_rows,
    collect_sorted_rows,
    get_sample_folder,
    run_statement,
)
from wavetally import Study
from wavetally.analysis import bootstrap, clusters, logistic
from wavetally.analysis.moments import Moments
from wavetally.analysis.panel import SchoolPanel
from wavetally.queries.registry import REPORTS
from wavetally.sources.small import create_small_dataframe

BATTERY_KEY = ["topic_code", "respondent", "survey_year"]


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_sample_folder()


def run_indexed_report(spark, name, folder, *index):
    report_pdf = REPORTS[name](spark, folder).toPandas()
    return report_pdf.set_index(list(index), verify_integrity=True).sort_index()


def table(name, folder):
    return run_statement(name, folder).to_pandas()


def close(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-8, nan_ok=True)


def iter_complete_forms(folder):
    for key, answers in table("battery_answers", folder).groupby(BATTERY_KEY):
        forms = answers.pivot(
            index="case_no", columns="indicator_id", values="value"
        ).dropna()
        yield key[2], forms, answers.query("reverse_item == 'Y'").indicator_id.unique()


def with_overall(micro):
    return pd.concat([micro.assign(region_code=0), micro.dropna(subset="region_code")])


def test_rule_change_impact(spark, folder):
    key = ["topic_code", "respondent"]
    metrics = ["curr_value", "delta", "abs_delta_rank"]
    lenient_filters = {
        "decision_rules": "kind NOT IN ('reverse', 'misfit', 'data_issue', 'base_align')"
    }
    before, after = (
        run_statement("fact_headline", folder, filters)
        .to_pandas()
        .set_index(key)[metrics]
        for filters in (lenient_filters, None)
    )
    actual = run_indexed_report(spark, "rule_change_impact", folder, *key)
    assert set(actual.index) == {*before.index, *after.index}
    for name, version in {"before": before, "after": after}.items():
        columns = [f"{metric}_{name}" for metric in ("value", "delta", "rank")]
        assert actual[columns].to_numpy() == close(
            version.reindex(actual.index).to_numpy()
        )
        assert list(actual.status.isin(["both", f"only_{name}"])) == list(
            actual.index.isin(version.index)
        )


def test_constant_sums_are_detected_despite_rounding_errors():
    """The first two columns sum to 0.7, and the third is always 0.1."""
    values = np.random.default_rng(9).random(1_000)
    forms = np.column_stack(
        [np.ones(1_000), values, 0.7 - values, np.full(1_000, 0.1), values**2]
    )
    moments = Moments(range(4), forms.T @ forms)
    assert list(moments.spreads > 0) == [True, True, False, True]
    assert moments.spread_of_sum(np.array([1, 1, 1, 0], dtype=object)) == 0
    assert [
        i for i, corr in moments.rest_correlations([1, 1, 1, 1]).items() if corr is None
    ] == [2, 3]
    assert moments.rest_correlations([1, -1, 0, 0]) == close({0: 1, 1: 1})


def test_scale_purification(spark, folder, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    actual = run_indexed_report(
        spark, "scale_purification", folder, "indicator_id", "survey_year"
    )
    expected = {}
    for year, forms, reversed_ids in iter_complete_forms(folder):
        forms[reversed_ids] *= -1
        for step in range(1, forms.shape[1]):
            rest_scores = forms.rsub(forms.sum(axis=1), axis=0)
            nonconstant = forms.columns[
                (forms.nunique() > 1) & (rest_scores.nunique() > 1)
            ]
            correlations = (
                forms[nonconstant]
                .corrwith(rest_scores[nonconstant])
                .reindex(forms.columns)
                .astype(float)
            )
            expected |= {
                (item, year): [math.nan, corr] for item, corr in correlations.items()
            }
            worst_item = correlations.round(12).fillna(-2).idxmin()
            if forms.shape[1] == 2 or correlations[worst_item] >= 0.3:
                break
            expected[worst_item, year][0] = step
            forms = forms.drop(columns=worst_item)
    assert set(actual.index) == set(expected)
    assert actual.dropped_round.notna().any()
    for key, expected_values in expected.items():
        assert list(actual.loc[key, ["dropped_round", "item_rest_r"]]) == close(
            expected_values
        )


def test_topic_factor_loadings(spark, folder):
    actual = run_indexed_report(
        spark, "topic_factor_loadings", folder, "survey_year", "indicator_id"
    )
    assert len(actual) == sum(
        forms.shape[1] for _, forms, _ in iter_complete_forms(folder)
    )
    for year, forms, _ in iter_complete_forms(folder):
        rows = actual.loc[year].loc[forms.columns]
        assert (rows.n_forms == len(forms)).all()
        if (forms.nunique() < 2).any():
            assert rows.loading.isna().all() and rows.explained_share.isna().all()
            continue
        _, singular_values, components = np.linalg.svd(
            (forms - forms.mean()) / forms.std(ddof=0), full_matrices=False
        )
        loadings = (
            components[0]
            * np.sign(components[0, 0])
            * singular_values[0]
            / math.sqrt(len(forms))
        )
        assert rows.loading.to_numpy() == close(loadings)
        assert rows.explained_share.iloc[0] == close(np.mean(loadings**2))


def test_score_regression(spark, folder):
    actual = run_indexed_report(
        spark, "score_regression", folder, "indicator_id", "survey_year", "term"
    )
    outcome_ids = (
        table("dim_indicator", folder).query("stat_type == 'score100'").indicator_id
    )
    answers = table("answers_cleaned", folder).merge(outcome_ids)
    scores = table("respondent_topic_scores", folder).query("respondent == 'student'")
    for (indicator_id, year), results in answers.groupby(
        ["indicator_id", "survey_year"]
    ):
        wave_scores = scores[scores.survey_year == year]
        predictors = wave_scores.pivot(
            index="case_no", columns="topic_code", values="score"
        )
        data = predictors.assign(
            intercept=1.0, outcome=results.set_index("case_no").value
        ).dropna()
        outcome = data.pop("outcome")
        coefficients, (residual_ss,), *_ = np.linalg.lstsq(data, outcome)
        rows = actual.loc[indicator_id, year]
        assert rows.coefficient.to_dict() == close(
            dict(zip(data.columns, coefficients, strict=True))
        )
        assert (rows.n_forms == len(data)).all()
        assert rows.r_squared.iloc[0] == close(
            1 - residual_ss / (outcome.var(ddof=0) * len(data))
        )


def test_regression_with_collinear_predictors_has_null_coefficients(
    spark, odd_folder, tmp_path
):
    collinear_sql = (
        "SELECT * REPLACE (a_calm3 AS a_calm1, a_calm3 AS a_calm2) FROM student_answers"
    )
    folder = copy_study(odd_folder, tmp_path / "study", student_answers=collinear_sql)
    actual = run_indexed_report(
        spark, "score_regression", folder, "survey_year", "indicator_id", "term"
    )
    assert actual.loc[2021, ["coefficient", "r_squared"]].isna().all(axis=None)
    assert actual.loc[2025].coefficient.notna().all()


def raking_frame(folder):
    schools = table("school_attributes", folder).merge(table("registry_rows", folder))
    schools = schools.dropna(subset="enrollment").query("region_code in (1, 2)")
    students_sql = """SELECT case_no, survey_year, schid AS school_id, grade, sex FROM student_answers
        WHERE grade IN (1, 2, 3) AND sex IN (1, 2)"""
    return schools, expected_rows(students_sql, folder).to_pandas().merge(schools)


def test_raking_weights(spark, folder):
    margins = ["region_code", "grade", "sex"]
    actual = run_indexed_report(
        spark, "raking_weights", folder, "survey_year", *margins
    )
    schools, forms = raking_frame(folder)
    for year, sample in forms.groupby("survey_year"):
        population = pd.DataFrame(
            (school.region_code, grade, sex, count)
            for school in schools[schools.survey_year == year].itertuples()
            for (grade, sex), count in zip(
                product((1, 2, 3), (1, 2)), school.pupils, strict=True
            )
        ).set_axis([*margins, "count"], axis=1)
        weights = pd.Series(1.0, sample.index)
        for margin in margins * 40:
            target_totals = sample[margin].map(
                population.groupby(margin)["count"].sum()
            )
            weights *= target_totals / weights.groupby(sample[margin]).transform("sum")
        expected = (
            sample.assign(weight=weights).groupby(margins).weight.agg(["size", "first"])
        )
        assert actual.loc[year].to_numpy() == close(expected.to_numpy())


def test_weighted_topic_scores(spark, folder):
    actual = run_indexed_report(
        spark, "weighted_topic_scores", folder, "topic_code", "survey_year"
    )
    forms = raking_frame(folder)[1].merge(
        REPORTS["raking_weights"](spark, folder).toPandas()
    )
    answers = (
        table("scored_answers", folder).query("respondent == 'student'").merge(forms)
    )
    by_item = answers.eval("product = score * weight").groupby(
        ["topic_code", "survey_year", "indicator_id"]
    )
    means = {
        "plain": by_item.score.mean(),
        "weighted": by_item["product"].sum() / by_item.weight.sum(),
    }
    expected = pd.DataFrame(means).groupby(["topic_code", "survey_year"]).mean()
    assert list(actual.index) == list(expected.index)
    assert actual[["unweighted_score", "weighted_score"]].to_numpy() == close(
        expected.to_numpy()
    )
    assert actual.bias.to_numpy() == close(
        (expected.plain - expected.weighted).to_numpy()
    )


def test_parent_response_model_is_the_maximum_likelihood_fit(spark, folder):
    actual = run_indexed_report(
        spark, "parent_response_model", folder, "survey_year", "stuid"
    ).reset_index()
    eligible_sql = """SELECT survey_year, case_no AS student_case_no, schid AS school_id, sex, grade,
            cc_conversion FROM student_answers
        WHERE survey_year IN (2021, 2025) AND sex IN (1, 2) AND grade IN (1, 2, 3)
            AND cc_conversion BETWEEN 0 AND 100"""
    students = table("student_parent_link", folder).merge(
        expected_rows(eligible_sql, folder).to_pandas()
    )
    rows = students.merge(table("school_attributes", folder), how="left").merge(actual)
    assert len(rows) == len(actual) == len(students)
    assert (rows.has_parent == (rows.status == "both")).all()
    for _, wave in rows.groupby("survey_year"):
        dummies = [
            wave.sex == 2,
            wave.grade == 2,
            wave.grade == 3,
            wave.region_code == 2,
        ]
        design_matrix = np.column_stack(
            [np.ones(len(wave)), wave.cc_conversion, *dummies]
        )
        log_odds = np.log(wave.probability / (1 - wave.probability)).to_numpy()
        assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == close(
            log_odds
        )
        assert design_matrix.T @ (wave.has_parent - wave.probability) / len(
            wave
        ) == close(np.zeros(6))


def test_parent_response_model_handles_empty_parent_answers(
    spark, odd_folder, tmp_path
):
    folder = copy_study(
        odd_folder, tmp_path / "study", parent_answers="FROM parent_answers LIMIT 0"
    )
    probabilities = run_indexed_report(
        spark, "parent_response_model", folder, "survey_year", "stuid"
    ).probability
    assert len(probabilities) and probabilities.between(0, 1e-6).all()


def test_logistic_fit_converges_when_only_binned_data_is_separable(spark):
    """The classes overlap only in the two middle rows, which share a bin. The last term is redundant."""
    scores = np.array([-0.5, -0.02, -0.001, 0.001, 0.02, 0.5])
    labels = np.array([0, 0, 1, 0, 1, 1])
    design_matrix = np.column_stack([np.ones(6), scores, np.ones(6)])
    rows = [
        {"label": bool(label), "terms": terms}
        for label, terms in zip(labels, design_matrix, strict=True)
    ]
    coefficients = logistic.fit(
        create_small_dataframe(spark, rows, "label boolean, terms array<double>"), 3
    )
    assert design_matrix.T @ (
        labels - 1 / (1 + np.exp(-design_matrix @ coefficients))
    ) == close(np.zeros(3))


@pytest.fixture(scope="module")
def crowded(odd_folder, tmp_path_factory):
    """Scale up the odd study with enough students and distinct scores to put the sketches in estimation mode."""
    students_sql = """SELECT s.* REPLACE (
            case_no * 200 + copy AS case_no, case_no * 200 + copy AS stuid,
            cc_conversion + copy / 7 AS cc_conversion)
        FROM student_answers s, range(200) copies(copy)"""
    folder = copy_study(
        odd_folder,
        tmp_path_factory.mktemp("crowded") / "study",
        student_answers=students_sql,
    )
    indicators = table("dim_indicator", folder)[
        ["indicator_id", "topic_code", "stat_type", "display_scope"]
    ]
    return folder, with_overall(table("micro_publish", folder).merge(indicators))


def test_approximate_quantiles_are_within_rank_error_bounds(spark, crowded):
    folder, micro = crowded
    key = ["indicator_id", "survey_year", "region_code"]
    actual = run_indexed_report(spark, "approx_quantiles", folder, *key)
    groups = micro.query("stat_type in ('continuous', 'score100')").groupby(key)
    assert len(actual) == len(groups)
    for group_key, rows in groups:
        values = np.sort(rows.value.dropna())
        n_valid, *estimates = actual.loc[group_key]
        assert n_valid == len(values)
        if not n_valid:
            assert np.isnan(estimates).all()
            continue
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            rank_bounds = [
                math.floor((quantile - 0.002) * n_valid),
                math.ceil((quantile + 0.002) * n_valid) + 1,
            ]
            low, high = values[np.clip(rank_bounds, 1, len(values)) - 1]
            assert low <= estimate <= high


def test_approximate_counts_are_exact_at_low_cardinality_and_otherwise_within_tolerance(
    spark, crowded
):
    folder, micro = crowded
    key = [*BATTERY_KEY, "region_code"]
    answers = micro.query("display_scope != 'hidden'").dropna(subset="value")
    expected = answers.groupby(key).agg(
        {"value": "size", "respondent_id": "nunique", "school_id": "nunique"}
    )
    actual = run_indexed_report(spark, "approx_respondent_counts", folder, *key)
    assert list(actual.index) == list(expected.index)
    assert list(actual.n_answers) == list(expected.value)
    assert list(actual.approx_schools) == list(expected.school_id)
    errors = abs(actual.approx_respondents.to_numpy() - expected.respondent_id)
    assert errors.any()
    assert (
        errors
        <= np.where(expected.respondent_id > 2**14, 0.05 * expected.respondent_id, 0)
    ).all()


def reference_bootstrap(folder, topics, n_replicates):
    answers = table("scored_answers", folder).dropna(subset="school_id")
    by_school = answers.groupby(["school_id", *BATTERY_KEY, "indicator_id"]).score
    sums, counts = (
        by_school.agg(agg_func).unstack("school_id", fill_value=0)
        for agg_func in ("sum", "size")
    )
    n_schools = sums.shape[1]
    draws = (
        np.random.default_rng(5)
        .multinomial(n_schools, np.full(n_schools, 1 / n_schools), n_replicates)
        .T
    )
    wave_means = (sums @ draws / (counts @ draws)).groupby(BATTERY_KEY).mean()
    deltas = (
        (wave_means.xs(2025, level=2) - wave_means.xs(2021, level=2))
        .loc[topics]
        .round(6)
    )
    in_top5 = deltas.abs().rank(method="min", ascending=False) <= 5
    return deltas.std(axis=1), in_top5.mean(axis=1)


def check_bootstrap(actual, folder):
    observed = table("balanced_panel_change", folder).set_index(
        ["topic_code", "respondent"]
    )
    expected_sd, expected_share = reference_bootstrap(folder, actual.index, 10_000)
    assert actual.delta.to_dict() == close(observed.all_delta.to_dict())
    assert actual.delta_sd.to_numpy() == pytest.approx(
        expected_sd.to_numpy(), rel=0.15, abs=1e-6
    )
    assert actual.top5_share.to_numpy() == pytest.approx(
        expected_share.to_numpy(), abs=0.07
    )


def test_bootstrap_matches_reference(spark, folder):
    check_bootstrap(
        run_indexed_report(
            spark, "headline_rank_bootstrap", folder, "topic_code", "respondent"
        ),
        folder,
    )


def test_multi_block_bootstrap_matches_reference_and_is_deterministic(spark):
    folder = get_sample_folder("sf0.01")
    panel = SchoolPanel(Study.from_folder(spark, folder))
    first_df, second_df = (
        bootstrap.headline_rank_bootstrap(panel, schools_per_block=70) for _ in range(2)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    check_bootstrap(first_df.toPandas().set_index(["topic_code", "respondent"]), folder)


def test_bootstrap_with_two_schools_per_block_matches_reference(study, odd_folder):
    actual_df = bootstrap.headline_rank_bootstrap(
        SchoolPanel(study), schools_per_block=2
    )
    check_bootstrap(
        actual_df.toPandas().set_index(["topic_code", "respondent"]), odd_folder
    )


def check_clusters(actual, profiles):
    """Assert the k-means invariants and return the within-cluster sum of squares."""
    assert list(actual.index) == list(profiles.index)
    assert list(actual.cluster_no.unique()) == list(
        range(1, actual.cluster_no.nunique() + 1)
    )
    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == close(
        distances[np.arange(len(actual)), actual.cluster_no - 1]
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    return (actual.distance**2).sum()


def run_clustering(spark, points):
    profiles = pd.DataFrame(points).rename_axis(index="school_id", columns="topic_code")
    scores = (
        profiles.stack()
        .rename("score")
        .reset_index()
        .assign(survey_year=np.int32(2025))
    )
    assignments_df = clusters.cluster_schools(spark.createDataFrame(scores))
    return assignments_df.toPandas().set_index("school_id").sort_index(), profiles


def test_school_clusters_satisfy_kmeans_invariants(spark, folder):
    actual = run_indexed_report(
        spark, "school_profile_clusters", folder, "survey_year", "school_id"
    )
    scores = table("school_topic_scores", folder).query("respondent == 'student'")
    for year, wave in scores.groupby("survey_year"):
        profiles = wave.pivot(
            index="school_id", columns="topic_code", values="score"
        ).dropna()
        check_clusters(actual.loc[year], profiles)
        assert actual.loc[year].cluster_no.max() == 4


def test_clustering_finds_global_optimum_for_small_input(spark):
    points = np.random.default_rng(6).uniform(0, 100, (8, 3))
    memberships = np.eye(4)[list(product(range(4), repeat=len(points)))].transpose(
        0, 2, 1
    )
    explained_ss = (
        ((memberships @ points) ** 2).sum(axis=2) / memberships.sum(axis=2).clip(1)
    ).sum(axis=1)
    assert check_clusters(*run_clustering(spark, points)) == close(
        (points**2).sum() - explained_ss.max()
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    actual, _ = run_clustering(spark, [[1.0, 2.0], [5.0, 5.0], [1.0, 2.0]])
    assert list(actual.cluster_no) == [1, 2, 1]


def test_empty_cluster_is_reseeded(spark):
    profiles_df = spark.createDataFrame(
        [(1, [0.0]), (2, [1.0]), (3, [9.0])], "school_id long, profile array<double>"
    )
    assert collect_sorted_rows(
        clusters.refine_clusters(profiles_df, np.array([[2.0], [99.0]]))
    ) == [(1, 1, 0.5), (2, 1, 0.5), (3, 2, 0)]


def test_clustering_detects_small_outlier_cluster_in_large_input(spark):
    rng = np.random.default_rng(7)
    blob_sizes = {(40, 40): 2_500, (46, 40): 2_500, (43, 46): 1_300, (100, 0): 6}
    blobs = [rng.normal(centre, 2, (size, 2)) for centre, size in blob_sizes.items()]
    ground_truth_ss = sum(((blob - blob.mean(axis=0)) ** 2).sum() for blob in blobs)
    assert check_clusters(*run_clustering(spark, np.vstack(blobs))) <= ground_truth_ss


def test_clusters_are_independent_of_row_order(spark, odd_folder, tmp_path):
    reordered_folder = copy_study(
        odd_folder,
        tmp_path / "study",
        student_answers="FROM student_answers ORDER BY 1",
    )
    assert_same_rows(
        *(
            REPORTS["school_profile_clusters"](spark, path)
            for path in (odd_folder, reordered_folder)
        )
    )
