"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import pytest

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so small tables use the same shuffle joins as large ones."""
    monkeypatch.setattr("partcast.llm.documents.BROADCAST_ROWS", -1)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(_BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE coalescing so small tables span all shuffle partitions, as large ones do."""
    spark.conf.set(_COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(_COALESCE_PARTITIONS_KEY)
