"""Periodic runs of words, found with suffix trees.

A run is a stretch that repeats its first ``period`` words over and over. By
the runs theorem, each one shows at a position whose suffix is followed, after
one period, by the next smaller suffix, in one of two orders of the words.
Ukkonen's trees of the text and of its reversal answer in constant time how
far two positions agree to the right and to the left, which extends such a
pair to the whole run.

Only stretches that repeat short word groups at close range can hold a run, so
trees are built for those alone; a scan of every whole text finds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_BLOCK = 16


class RangeMin:
    """The smallest value in any range of an array, in constant time and linear memory."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = np.append(values, np.full(-len(values) % _BLOCK, values.max()))
        grid = self.values.reshape(-1, _BLOCK)
        self.head = np.minimum.accumulate(grid, axis=1).ravel()
        self.tail = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        self.levels = [grid.min(axis=1)]
        while 2 << len(self.levels) - 1 <= len(grid):
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest of ``values[first]`` to ``values[last]``, both included."""
        left, right = first // _BLOCK, last // _BLOCK
        least = np.minimum(self.tail[first], self.head[last])
        for level, values in enumerate(self.levels):
            size = 1 << level
            wide = np.flatnonzero((right - left - 1 >= size) & (right - left - 1 < 2 * size))
            inner = np.minimum(values[left[wide] + 1], values[right[wide] - size])
            least[wide] = np.minimum(least[wide], inner)
        near = np.flatnonzero(left == right)
        least[near] = self.values[first[near]]
        for step in range(1, _BLOCK):
            least[near] = np.minimum(least[near], self.values[np.minimum(first[near] + step, last[near])])
        return least


class SuffixTree:
    """Ukkonen's suffix tree of numbers from 1 up; a closing 0 is added.

    ``common(i, j)`` is the number of equal values from places i and j on: the
    depth of the lowest common ancestor of two leaves. The Euler tour behind it
    keeps one entry for each step from leaf to leaf.
    """

    def __init__(self, values: list[int]) -> None:
        self.text = [*values, 0]
        self.width = max(self.text) + 1
        self._grow()
        starts, partings = self._tour(falling=False)
        self.rank = np.empty(len(starts), np.int64)
        self.rank[starts] = np.arange(len(starts))
        self._least = RangeMin(np.array(partings, np.int64))

    def _grow(self) -> None:
        text, width, size = self.text, self.width, len(self.text)
        edges: dict[int, int] = {}
        begin, end, link = [0], [0], [0]
        node = edge = length = waiting = 0
        for place, value in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = place
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    branch = node
                else:
                    span = end[child] - begin[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    middle = begin[child] + length
                    if text[middle] == value:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    edges[key] = branch = len(begin)
                    begin.append(begin[child])
                    end.append(middle)
                    link.append(0)
                    begin[child] = middle
                    edges[branch * width + text[middle]] = child
                    edges[branch * width + value] = len(begin)
                begin.append(place)
                end.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - waiting + 1
        self.spans = (np.array(end) - np.array(begin)).tolist()
        keys = np.fromiter(edges, np.int64, len(edges))
        self.parents, self.values = np.divmod(keys, width)
        self.nodes = np.fromiter(edges.values(), np.int64, len(edges))

    def _tour(self, falling: bool) -> tuple[list[int], list[int]]:
        """Suffix starts in order, and the depth at which each one parts from the suffix before it.

        ``falling`` turns the order of values around, but for the closing 0.
        """
        by_value = np.where(self.values > 0, self.width - self.values, 0) if falling else self.values
        order = np.lexsort((by_value, self.parents))
        children = self.nodes[order].tolist()
        first = np.searchsorted(self.parents[order], np.arange(len(self.spans) + 1)).tolist()
        starts, partings, spans, size = [], [], self.spans, len(self.text)
        open_ = [(0, 0, 0)]
        while open_:
            node, depth, parting = open_.pop()
            begin, end = first[node], first[node + 1]
            if begin == end:
                starts.append(size - depth)
                partings.append(parting)
                continue
            for child in children[end - 1:begin:-1]:
                open_.append((child, depth + spans[child], depth))
            child = children[begin]
            open_.append((child, depth + spans[child], parting))
        return starts, partings

    def falling_rank(self) -> np.ndarray:
        rank = np.empty(len(self.text), np.int64)
        rank[self._tour(falling=True)[0]] = np.arange(len(self.text))
        return rank

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        one, other = self.rank[one], self.rank[other]
        return self._least(np.minimum(one, other) + 1, np.maximum(one, other))


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, which is smallest, the next place of smaller rank."""
    values, found, open_ = rank.tolist(), [0] * len(rank), []
    for place, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = place
        open_.append(place)
    return np.array(found[:-1], np.int64)


def runs_in(words: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows ``(start, period, length)`` of all runs in a list of word numbers."""
    values = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    size, place, found = len(values), np.arange(len(values)), []
    ahead, back = SuffixTree(values), SuffixTree(values[::-1])
    for rank in (ahead.rank, ahead.falling_rank()):
        root_end = _next_smaller(rank)
        period = root_end - place
        start = place - back.common(size - place, size - root_end)
        length = root_end + ahead.common(place, root_end) - start
        found.append(np.stack([start, period, length], axis=1)[length >= np.maximum(least_words, least_repeats * period)])
    return np.unique(np.concatenate(found), axis=0)


def _suspects(words: np.ndarray, least_words: int, least_repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches that together hold every run with a free word on either side.

    All groups of ``gram`` words that start after a run's first period were
    seen one period before or later. So a run covers neighbouring places whose
    group came up before within a distance that the number of places bounds.
    """
    gram = min(4, *(max(least_words, least_repeats * q) - q for q in range(1, least_words + 1)))
    size = len(words) - gram + 1
    if size < 2:
        return
    names = sum(words[i:i + size].astype(np.uint64) * _MIXERS[i] for i in range(gram))
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    distance = np.full(size, len(words))
    distance[order[1:][same]] = np.diff(order)[same]
    near = distance < len(words)
    # Each pass only drops places that can't belong to a run; a few get rid of nearly all.
    for _ in range(8):
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        begin, end = edges[::2], edges[1::2]
        longest = (end - begin + gram - 1) // (least_repeats - 1)
        far = distance[near] > np.repeat(longest, end - begin)
        if not far.any():
            break
        near[np.flatnonzero(near)[far]] = False
    edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        longest = (end - begin + gram - 1) // (least_repeats - 1)
        yield max(0, begin - longest - 1), min(len(words), end + gram)


def find_runs(words: list[bytes], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Rows ``(start, period, length)`` of all runs of a text, in order."""
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    found = set()
    for begin, end in _suspects(numbered, least_words, least_repeats):
        for start, period, length in runs_in(numbered[begin:end], least_words, least_repeats).tolist():
            # What reaches a cut may go on behind it; such a run lies whole in another stretch.
            if (start or not begin) and (start + length < end - begin or end == len(words)):
                found.add((begin + start, period, length))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch], least_words: int, least_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_runs, collapsed = [], []
        for text in batch.column("text").cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            runs = find_runs(words, least_words, least_repeats)
            if runs:
                kept = np.ones(len(words), bool)
                for start, period, length in runs:
                    kept[start + period:start + length] = False
                words = compress(words, kept)
            all_runs.append([{"start": s, "length": n, "period": p} for s, p, n in runs])
            collapsed.append(b" ".join(words))
        yield pa.record_batch({"id": batch.column("id"), "runs": pa.array(all_runs, _ARROW_RUNS),
                               "collapsed": pa.array(collapsed, pa.large_binary()).cast(pa.large_string()).cast(pa.string())})


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6,
                  least_repeats: int = 4) -> DataFrame:
    """All periodic runs of words in every text, and the text with each run cut to one period.

    Words are separated by ASCII white space and compared byte by byte. A run
    is as long as it can be, has at least ``least_words`` words and repeats its
    smallest period ``least_repeats`` times or more (2 at least). Returns
    ``id_col``, ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``: the words that no run repeats, joined by single
    spaces.

    A null or empty text has no runs and collapses to an empty one. Null and
    repeated ids are allowed: each row gives one row. Other columns are
    ignored. Texts are handled one at a time; a long periodic stretch takes
    some hundred bytes of memory for each of its words.
    """
    if least_repeats < 2 or least_words < 2:
        raise ValueError("a run has at least two words and two repeats")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: _scan(batches, least_words, least_repeats),
                           f"id {id_type}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digest(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the one repeated most often, and digests of all runs and of the rest.

    ``exponent_milli`` is length over period in thousandths. Ties go to the
    smallest start, then period. Documents without runs have nulls there.
    """
    def by_exponent(a, b):
        more = b["length"] * a["period"] - a["length"] * b["period"]
        place = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            a["period"] - b["period"])
        return F.signum(place).cast("int")

    best = F.get(F.array_sort("runs", by_exponent), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
