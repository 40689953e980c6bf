"""Queries that replay a study's stored rows through the streaming jobs and return the final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally import schemas
from wavetally.config import PEOPLE, SCHOOL
from wavetally.frames import aliased_columns
from wavetally.functions.numeric import accurate_sum
from wavetally.plans.microdata import read_microdata
from wavetally.queries._support import UPLOAD_YEARS
from wavetally.sources.releases import Release, current_release
from wavetally.sources.scratch import create_process_scratch_folder, pin, scratch_folder
from wavetally.streaming import answers, fieldwork, intake
from wavetally.streaming.jobs import build_upload_job
from wavetally.streaming.replay import ReplaySource, replay
from wavetally.study import Study


def _replay_uploads(spark: SparkSession, folder: str, job: str, output: str) -> Release:
    study = Study.from_folder(spark, folder)
    replay(
        {
            "lines": ReplaySource(
                study.sources.table("micro_uploads"),
                study.sources.location("micro_uploads"),
            )
        },
        "upload_id",
        lambda streams: build_upload_job(
            job, study, streams["lines"], output, UPLOAD_YEARS
        ),
    )
    return current_release(spark, output)


def _recorded_forms(study: Study, respondent: str) -> ReplaySource:
    return ReplaySource(
        study.sources.raw_table(respondent),
        study.sources.listed(respondent, study.years[0]).location,
    )


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lines accepted and quarantined by the intake stream, by arrival date and validation result."""
    with scratch_folder(spark) as output:
        return pin(
            intake.intake_by_day(_replay_uploads(spark, folder, "ingest", output))
        )


def stream_upload_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily upload activity in event time: lines, files, schools and late arrivals."""
    with scratch_folder(spark) as output:
        return pin(_replay_uploads(spark, folder, "activity", output).read("activity"))


def stream_current_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current answers after processing a stream of revised and late uploads."""
    release = _replay_uploads(
        spark, folder, "current-answers", create_process_scratch_folder(spark)
    )
    return answers.read_current_answers(release).select(
        *schemas.MICRO.names, "line_id", "exported_at"
    )


def stream_indicator_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each indicator's counts, mean and headline value, updated as corrections stream in."""
    with scratch_folder(spark) as output:
        facts = _replay_uploads(spark, folder, "indicator-facts", output).read(
            "indicator_facts"
        )
        metric_columns = ("n_valid", "n_missing", "mean", "sd", "headline_value")
        return pin(facts.select(*schemas.INDICATOR_KEY, *metric_columns))


def stream_answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coded item's answer distribution, updated as corrections stream in."""
    with scratch_folder(spark) as output:
        return pin(
            _replay_uploads(spark, folder, "distribution", output).read("distribution")
        )


def stream_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked headlines comparing the streamed wave with the last published wave."""
    with scratch_folder(spark) as output:
        headlines = _replay_uploads(spark, folder, "headlines", output).read(
            "headlines"
        )
        metric_columns = (
            "prev_value",
            "curr_value",
            "mean_n_valid",
            "delta",
            "delta_pct",
        )
        return pin(
            headlines.select(
                *schemas.TOPIC_KEY, *metric_columns, "direction", "abs_delta_rank"
            )
        )


def stream_incident_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return incident rates and conflicts between school forms, updated as the forms stream in."""
    study = Study.from_folder(spark, folder).prepare([SCHOOL], schools=True)
    with scratch_folder(spark) as output:
        replay(
            {SCHOOL: _recorded_forms(study, SCHOOL)},
            "case_no",
            lambda forms: fieldwork.maintain_incident_rates(
                study, forms[SCHOOL], output
            ),
        )
        return pin(current_release(spark, output).read("incident_rates"))


def stream_answer_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for the microdata written by the stream that cleans person-level forms."""
    study = Study.from_folder(spark, folder).prepare(PEOPLE, schools=True)
    with scratch_folder(spark) as output:
        replay(
            {respondent: _recorded_forms(study, respondent) for respondent in PEOPLE},
            "case_no",
            lambda forms: fieldwork.clean_forms(study, forms, output),
        )
        totals = aliased_columns(
            n_rows="count(*)",
            n_valid="count(value)",
            n_tagged="count(missing_fix)",
            value_sum=accurate_sum("value"),
        )
        microdata = read_microdata(current_release(spark, output))
        return pin(microdata.groupBy(*schemas.INDICATOR_KEY).agg(*totals))
