"""Build streaming jobs by name for a study and an inbox folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wavetally import schemas
from wavetally.config import PEOPLE, SCHOOL
from wavetally.plans.star import topic_scores
from wavetally.sources.small import materialize_small
from wavetally.streaming import answers, fieldwork, intake
from wavetally.streaming.runner import read_inbox
from wavetally.study import Study

_CATALOG_JOB_BUILDERS = {
    "ingest": intake.ingest_lines,
    "current-answers": answers.keep_current_answers,
    "indicator-facts": answers.keep_indicator_facts,
    "distribution": answers.keep_distribution,
}

UPLOAD_JOBS = (*_CATALOG_JOB_BUILDERS, "headlines", "activity")
FORM_JOBS = ("cleaning", "incident-rates")
JOB_NAMES = (*UPLOAD_JOBS, *FORM_JOBS)


def build_upload_job(
    name: str, study: Study, lines: DataFrame, folder: str, years: Sequence[int]
) -> DataStreamWriter:
    """Build one of ``UPLOAD_JOBS`` on a stream of uploaded lines, which may belong to any of ``years``."""
    if name == "activity":
        return intake.track_activity(lines, folder)
    if name == "headlines":
        published_topics = materialize_small(
            topic_scores(study, sorted(years)[-2]), "topics"
        )
        return answers.maintain_headlines(
            lines, study.catalog.indicators, published_topics, years, folder
        )
    return _CATALOG_JOB_BUILDERS[name](lines, study.catalog.indicators, years, folder)


def build_inbox_job(
    name: str, study: Study, inbox: str, folder: str, years: Sequence[int]
) -> DataStreamWriter:
    """Build the named job on an inbox containing either uploads or one subfolder of forms per respondent type."""

    def read_forms(respondent: str) -> DataFrame:
        schema = study.sources.raw_table(respondent).schema
        return read_inbox(study.spark, f"{inbox}/{respondent}", schema)

    if name == "cleaning":
        return fieldwork.clean_forms(
            study, {respondent: read_forms(respondent) for respondent in PEOPLE}, folder
        )
    if name == "incident-rates":
        return fieldwork.maintain_incident_rates(study, read_forms(SCHOOL), folder)
    lines = read_inbox(study.spark, inbox, schemas.INPUTS["micro_uploads"])
    return build_upload_job(name, study, lines, folder, years)
