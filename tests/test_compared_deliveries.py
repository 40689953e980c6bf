"""Tests that comparing two deliveries keeps only one on disk at a time."""

from __future__ import annotations

from contextlib import contextmanager

from wavetally.queries import delivery as reports


def test_first_delivery_is_deleted_before_second_is_built(
    spark, odd_folder, published, monkeypatch
):
    events = []

    @contextmanager
    def fake_scratch_delivery(_study):
        events.append("written")
        yield published
        events.append("removed")

    monkeypatch.setattr(reports, "scratch_delivery", fake_scratch_delivery)
    assert reports.delivery_scale_overrides(spark, odd_folder).isEmpty()
    assert events == ["written", "removed"] * 2
