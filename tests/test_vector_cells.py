"""Neighbour search by cells against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from paperlake.functions.vectors import block_counts

FIELDS = "id string, vec array<double>"


def blobs(groups: int, members: int, spread: float, size: int = 24) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(groups, size)), members, axis=0) + spread * rng.normal(size=(groups * members, size))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def table(spark, points):
    return spark.createDataFrame([(f"p{i:04d}", [float(x) for x in v]) for i, v in enumerate(points)], FIELDS)


def test_few_probes_are_not_cut_into_many_blocks():
    assert block_counts(160_000, 160_000) == (6, 6)
    rows, columns = block_counts(10_000, 160_000)
    assert rows <= 2 and rows * columns >= 36
    assert block_counts(5, 7) == (1, 1)
