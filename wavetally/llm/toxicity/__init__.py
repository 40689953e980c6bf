"""Score toxicity with a linear classifier trained using weak supervision."""

from wavetally.llm.toxicity.training import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

__all__ = ["ToxicityModel", "drop_toxic", "fit_toxicity", "score_toxicity"]
