"""Batches of rows inside tasks."""

from __future__ import annotations

import pyarrow as pa

from paperlake.functions.batches import in_pieces


def test_large_batches_are_taken_in_pieces():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(10))}), pa.RecordBatch.from_pydict({"n": [10]})]
    assert [piece["n"] for piece in in_pieces(batches, 4)] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9], [10]]
