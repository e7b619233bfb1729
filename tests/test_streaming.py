"""Tests for streaming jobs with late, duplicate and out-of-order events, and for crash recovery."""

import os
import re
from pathlib import Path

import pytest

from orderloom.schema import CHANGE_SCHEMA, RETURNS_LOG_SCHEMA
from orderloom.streaming.orders import CurrentOrders, EnrichedOrders
from orderloom.streaming.return_matches import ReturnMatches
from orderloom.streaming.sales import HourlyRevenue


def simulate_crash_before_commit(job, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    commit_files = list(Path(job.folder).glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commit_files
    for path in commit_files:
        path.unlink()


@pytest.mark.parametrize(
    "kind", [EnrichedOrders, CurrentOrders, HourlyRevenue, ReturnMatches]
)
def test_output_is_empty_before_first_batch(spark, tmp_path, kind):
    assert kind(spark, str(tmp_path)).read().isEmpty()
