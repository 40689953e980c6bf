"""Analyses beyond the dashboard: school panels, student-parent links, scales and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.analysis import (
    batteries,
    bootstrap,
    clusters,
    families,
    linking,
    nonresponse,
    regression,
    scores,
)
from wavetally.analysis.panel import SchoolPanel
from wavetally.sources.inputs import Sources
from wavetally.study import Study


def school_topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic scores per school and wave."""
    return scores.school_topic_scores(Study.from_folder(spark, folder))


def school_panel_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each school's change on every headline topic with the average across schools."""
    return SchoolPanel(Study.from_folder(spark, folder)).school_changes()


def balanced_panel_change(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each headline using only the schools that responded in both waves."""
    return SchoolPanel(Study.from_folder(spark, folder)).balanced_changes()


def headline_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each headline change with its standard error, clustered by school."""
    return SchoolPanel(Study.from_folder(spark, folder)).significance()


def headline_rank_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap schools to estimate how often each topic ranks among the five largest changes."""
    return bootstrap.headline_rank_bootstrap(
        SchoolPanel(Study.from_folder(spark, folder))
    )


def school_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster schools by student topic scores to form peer groups for comparison."""
    return clusters.cluster_schools(
        scores.school_topic_scores(Study.from_folder(spark, folder), ["student"])
    )


def respondent_topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic scores for every student, parent and teacher form."""
    return scores.respondent_topic_scores(Study.from_folder(spark, folder))


def school_variance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's between-school variance share, which shows whether comparing schools is meaningful."""
    return scores.school_variance_share(
        scores.respondent_topic_scores(Study.from_folder(spark, folder))
    )


def student_parent_link(spark: SparkSession, folder: str) -> DataFrame:
    """Link student and parent forms within each wave, and identify unmatched respondents."""
    sources = Sources.from_folder(spark, folder)
    return families.student_parent_link(
        sources.raw_table("student"), sources.raw_table("parent")
    )


def id_reuse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether student IDs that appear in two waves refer to the same people."""
    study = Study.from_folder(spark, folder)
    return families.id_reuse_check(study.sources.raw_table("student"), study.years)


def student_parent_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between students and their own parents on shared topics."""
    return families.student_parent_agreement(Study.from_folder(spark, folder))


def spending_score_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize student test scores by parental spending."""
    study = Study.from_folder(spark, folder).prepare(families.FAMILY_RESPONDENTS)
    return families.spending_score_gradient(study)


def item_rest_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each rating item with the rest of its topic to detect reversed and misfitting items."""
    return batteries.item_rest_correlation(Study.from_folder(spark, folder))


def scale_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Cronbach's alpha for each published topic score, per wave."""
    return batteries.scale_reliability(Study.from_folder(spark, folder))


def scale_purification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items to drop, one at a time, until each topic is internally consistent."""
    return batteries.scale_purification(Study.from_folder(spark, folder))


def topic_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first principal component of each topic's items to check whether the topic should be split."""
    return batteries.topic_factor_loadings(Study.from_folder(spark, folder))


def item_response_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Link both waves to one latent scale per topic, and flag differential item functioning."""
    return linking.item_response_linking(Study.from_folder(spark, folder))


def raking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rake student weights to the registry totals by region, grade and sex."""
    return nonresponse.raking_weights(Study.from_folder(spark, folder))


def weighted_topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare student topic scores with and without raking weights to assess the effect of weighting."""
    return nonresponse.weighted_topic_scores(Study.from_folder(spark, folder))


def parent_response_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the response propensity of each student's parent to identify under-represented groups."""
    return nonresponse.parent_response_model(Study.from_folder(spark, folder))


def score_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress test scores on attitudes, fitting one linear model per score and wave."""
    return regression.score_regression(Study.from_folder(spark, folder))
