"""Each deterministic job equals its reference SQL on small landed tables."""

from __future__ import annotations

import pytest

from barwise.plans import (
    ingest_jobs,
)
from barwise.plans.reference_sql import load
from tests.conftest import duck, sorted_rows


def test_layout_b_round_trip(spark, small_dir):
    got = ingest_jobs.csv_layout_b(spark, small_dir).collect()
    expected = duck(small_dir).execute(load("bar_values")).fetchall()
    assert sorted_rows(got) == sorted_rows(expected)
