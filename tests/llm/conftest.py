"""Shared fixtures for the corpus operator tests."""

import pytest

from corate.scale import lookup, sizing


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    """Disable broadcast joins and force the join strategies used for large or skewed data."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 20)
