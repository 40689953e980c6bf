"""Shared test fixtures: a single SparkSession and the test studies."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_study import write_edge_case_study
from tests.support import local_session
from tests.tiny_study import write_tiny_study
from wavetally import Release, Study, current_release
from wavetally.plans.delivery import publish_delivery


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_study(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_study(tmp_path_factory.mktemp("empty"), with_answers=False)


@pytest.fixture(scope="session")
def study(spark: SparkSession, odd_folder: str) -> Study:
    return Study.from_folder(spark, odd_folder)


@pytest.fixture(scope="session")
def published(study: Study, tmp_path_factory: pytest.TempPathFactory) -> Release:
    """A full delivery of the edge-case study, for read-only tests."""
    return publish_delivery(study, str(tmp_path_factory.mktemp("published")))


@pytest.fixture(scope="session")
def tiny_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tiny_study(tmp_path_factory.mktemp("tiny"))


@pytest.fixture(scope="session")
def tiny_study(spark: SparkSession, tiny_folder: str) -> Study:
    return Study.from_folder(spark, tiny_folder)


@pytest.fixture(scope="session")
def tiny_delivery(
    tiny_study: Study, tmp_path_factory: pytest.TempPathFactory
) -> Release:
    """A full delivery of the tiny study, for read-only tests."""
    return publish_delivery(tiny_study, str(tmp_path_factory.mktemp("tiny-delivery")))


@pytest.fixture
def delivery(published: Release, tmp_path: Path) -> Release:
    """A writable copy of ``published``, for tests that publish additional releases."""
    return current_release(
        published.spark, str(shutil.copytree(published.root, tmp_path / "copy"))
    )


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for one test.

    Keys are unset on teardown, so use it only for those the session leaves at their defaults.
    """
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
