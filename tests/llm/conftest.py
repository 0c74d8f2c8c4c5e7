"""Helpers for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def same_rows():
    """Compare a DataFrame with expected tuples, in any order."""
    def check(df, expected):
        assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(expected, key=repr)
    return check
