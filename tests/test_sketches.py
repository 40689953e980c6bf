"""Test that distinct-count sketches are built without exploding to one row per form and topic."""

from __future__ import annotations

from tests.support import get_physical_plan
from wavetally.analysis.sketches import approximate_respondent_counts


def test_respondent_sketches_are_aggregated_before_exploding_topics(study):
    plan = get_physical_plan(approximate_respondent_counts(study))
    assert plan.index("Generate inline(topics") < plan.index("partial_theta_sketch_agg")
