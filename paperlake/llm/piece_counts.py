"""Word-piece token counts without building the pieces.

Greedy longest-match splitting normally backtracks. Here a trie over the
vocabulary carries failure links: where no longer match goes on, the link
leads to the state that the rest of the word would have reached, and a stored
number says how many pieces were closed on the way. Every byte of a word is
then read once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm import bytescan
from paperlake.session import read_table

_code = np.arange(256)
_SPACE = (_code == 32) | (_code >= 9) & (_code <= 13)
_WORD = (_code >= 128) | np.isin(_code, [*range(48, 58), *range(65, 91), *range(97, 123)])
# Few words left at some length are finished one by one.
FEW = 16


@dataclass
class PieceAutomaton:
    """States are trie nodes; 0 starts a word, 1 continues one, and -1 means no piece fits."""

    edges: np.ndarray  # sorted, state * 256 + byte
    targets: np.ndarray
    link: np.ndarray
    popped: np.ndarray
    _table: dict[int, int] | None = None

    def step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        key = state * 256 + byte
        at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
        return np.where(self.edges[at] == key, self.targets[at], -1)

    def lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each word; 0 where the vocabulary can't spell it."""
        order = np.argsort(starts - ends, kind="stable")
        starts, size = starts[order], (ends - starts)[order]
        state, count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for i in range(int(size[0]) if len(size) else 0):
            live = np.arange(np.searchsorted(-size, -i, "left"))
            if len(live) <= FEW and size[0] - i > FEW:
                for word in live:
                    rest = data[starts[word] + i:starts[word] + size[word]].tobytes()
                    state[word], count[word] = self._finish(int(state[word]), int(count[word]), rest)
                break
            self._advance(state, count, live, data[starts[live] + i].astype(np.int64))
        while len(open_ := np.flatnonzero(state > 1)):
            count[open_] += self.popped[state[open_]]
            state[open_] = self.link[state[open_]]
        result = np.empty(len(order), np.int64)
        result[order] = np.where(state < 0, 0, count)
        return result

    def _finish(self, state: int, count: int, rest: bytes) -> tuple[int, int]:
        if self._table is None:
            self._table = dict(zip(self.edges.tolist(), self.targets.tolist()))
        for byte in rest:
            while state >= 0 and (to := self._table.get(state * 256 + byte)) is None:
                count += int(self.popped[state])
                state = int(self.link[state])
            if state < 0:
                break
            state = to
        return state, count

    def _advance(self, state: np.ndarray, count: np.ndarray, live: np.ndarray, byte: np.ndarray) -> None:
        on = state[live] >= 0
        live, byte = live[on], byte[on]
        while len(live):
            to = self.step(state[live], byte)
            state[live[to >= 0]] = to[to >= 0]
            live, byte = live[to < 0], byte[to < 0]
            count[live] += self.popped[state[live]]
            state[live] = self.link[state[live]]
            on = state[live] >= 0
            live, byte = live[on], byte[on]


def build_automaton(first: set[bytes], later: set[bytes]) -> PieceAutomaton:
    """The automaton of pieces that may start a word and pieces that may continue one."""
    children: list[dict[int, int]] = [{}, {}]
    whole = [False, False]
    for root, pieces in ((0, first), (1, later)):
        for piece in sorted(pieces - {b""}):
            node = root
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = True
    link, popped = np.full(len(children), -1, np.int64), np.zeros(len(children), np.int64)
    level = [0, 1]
    while level:
        following = []
        for parent in level:
            for byte, node in children[parent].items():
                following.append(node)
                if whole[node]:
                    link[node], popped[node] = 1, 1
                    continue
                state, n = link[parent], popped[parent]
                while state >= 0 and byte not in children[state]:
                    n += popped[state]
                    state = link[state]
                if state >= 0:
                    link[node], popped[node] = children[state][byte], n
        level = following
    edges = np.array(sorted((node * 256 + byte, to) for node, own in enumerate(children) for byte, to in own.items()))
    edges = edges.reshape(-1, 2) if len(edges) else np.array([[-1, -1]])
    return PieceAutomaton(edges[:, 0].copy(), edges[:, 1].copy(), link, popped)


def read_pieces(path: str) -> tuple[set[bytes], set[bytes]]:
    """Pieces that start and that continue words, from a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return ({p[1:].encode() for p in pieces if p[0] == "▁"}, {p.encode() for p in pieces if p[0] != "▁"})


def _counts(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    automaton: PieceAutomaton = shared.value
    for batch in batches:
        for row, data, offsets in bytescan.text_blocks(batch.column("text")):
            rows = len(offsets) - 1
            starts, ends, doc = bytescan.words_of(data, offsets, _WORD)
            names = bytescan.span_hashes(bytescan.prefix_hashes(data), starts, ends)
            _, one, same = np.unique(names, return_index=True, return_inverse=True)
            pieces = automaton.lengths(data, starts[one], ends[one])[same]
            marks = np.diff(np.append(0, np.cumsum(~(_WORD | _SPACE)[data]))[offsets])

            def total(of: np.ndarray) -> np.ndarray:
                return np.bincount(doc, weights=of, minlength=rows).astype(np.int64)

            yield pa.record_batch({
                "id": batch.column("id").slice(row, rows), "n_words": total(np.ones(len(doc))) + marks,
                "n_tokens": total(np.maximum(pieces, 1)) + marks, "n_unknown": total(pieces == 0)})


def count_pieces(docs: DataFrame, first: set[bytes], later: set[bytes], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Word-piece tokens of every text under a vocabulary of ``first`` and ``later`` pieces.

    Words are runs of ASCII letters and digits and of signs beyond ASCII;
    every other sign except white space is a word of one token. A word splits
    into the longest piece that starts it, then the longest that goes on, and
    so forth. A word that can't be split so is one unknown token. Returns
    ``id_col``, ``n_words``, ``n_tokens`` and ``n_unknown``.

    A null text has no words. Null and repeated ids are allowed. Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(first, later))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(lambda it: _counts(it, shared), f"id {id_type}, n_words long, n_tokens long, n_unknown long"
                           ).withColumnRenamed("id", id_col)


def piece_count_report(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; ``vocabulary`` defaults to a model in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(read_table(spark, folder, "documents"), *read_pieces(path))
