"""PCA whitening: centre embeddings, project them onto their principal components, and scale to unit variance."""

from wavetally.llm.whitening.covariance import Moments, centred_moments, is_sound
from wavetally.llm.whitening.deviation import exact_deviation
from wavetally.llm.whitening.projection import (
    Whitening,
    fit_whitening,
    identity_error,
    whiten,
)

__all__ = [
    "Moments",
    "Whitening",
    "centred_moments",
    "exact_deviation",
    "fit_whitening",
    "identity_error",
    "is_sound",
    "whiten",
]
