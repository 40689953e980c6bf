"""Helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import UPLOAD_WAVES
from wavetally.operators import uploads
from wavetally.plans.delivery import publish_delivery
from wavetally.plans.star import write_tables
from wavetally.sources.releases import Draft, Release
from wavetally.sources.scratch import create_process_scratch_folder, scratch_folder
from wavetally.study import Study

UPLOAD_YEARS = [wave.year for wave in UPLOAD_WAVES]


@contextmanager
def scratch_delivery(study: Study) -> Iterator[Release]:
    """Publish a study's full delivery to a scratch folder for the duration of a ``with`` block."""
    with scratch_folder(study.spark) as output_dir:
        with study.last_job():
            delivery = publish_delivery(study, output_dir)
        yield delivery


def publish_to_scratch(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Release:
    """Publish sorted star schema tables to a scratch folder that lasts until the process exits."""
    draft = Draft(spark, create_process_scratch_folder(spark))
    write_tables(draft, tables, "parquet")
    return draft.publish()


def write_and_read_back(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write one star schema table in its sort order and read it back."""
    return publish_to_scratch(spark, {name: table}).read(name)


def latest_uploaded_answers(study: Study) -> DataFrame:
    """Return the latest accepted answers from a study's uploads."""
    raw_uploads = study.sources.table("micro_uploads")
    accepted = uploads.accepted_answers(
        raw_uploads, study.catalog.indicators, UPLOAD_YEARS
    )
    return uploads.latest_answers(accepted)
