"""Spark pipelines that turn raw multi-wave school survey responses into indicator tables for a dashboard."""

from wavetally.config import Wave, waves_of
from wavetally.operators.overrides import ScaleOverrides
from wavetally.session import session_builder
from wavetally.sources.inputs import RawFile, Sources
from wavetally.sources.releases import Release, current_release
from wavetally.study import Study

__all__ = [
    "RawFile",
    "Release",
    "ScaleOverrides",
    "Sources",
    "Study",
    "Wave",
    "current_release",
    "session_builder",
    "waves_of",
]
