"""Batches of rows inside tasks, and calls of a caller's model on batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def per_text_on_failure(model: Callable[[list], list], texts: list) -> list:
    """``model(texts)``; if that fails, each text alone, with None for those that fail again."""
    try:
        return list(model(texts))
    except Exception:
        if len(texts) <= 1:
            return [None] * len(texts)
        return [per_text_on_failure(model, [text])[0] for text in texts]


def in_pieces(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[dict[str, list]]:
    """The columns of at most ``rows`` rows at a time as Python values, which take many times the memory of the batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pydict()
