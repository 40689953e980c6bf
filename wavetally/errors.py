"""Exceptions raised for data problems rather than programming errors."""


class WavetallyError(Exception):
    """Base class for all wavetally data errors."""


class SourceError(WavetallyError):
    """A source is missing or lacks a required column."""


class TooLargeError(WavetallyError):
    """A table that must stay small exceeds its size limit."""


class ValidationError(WavetallyError):
    """A validation check failed and processing cannot continue."""
