"""Byte-level BPE encoding that encodes text shared by documents once.

A rolling hash cuts texts where their content says so, so that copied passages
fall into the same chunks wherever they stand. The chunks that stand in most
places are encoded once and handed to all tasks. Documents take their tokens
from there and encode the rest where it stands, which costs less than moving
texts to the tokens of rarer chunks.

Tokens near a cut may differ from those of the whole text. Each join is
therefore repaired: the text around it is encoded anew, from a place known to
begin a word of the whole text, and further until a word begins at the same
place as in the next piece. As a byte-level tokenizer looks only ahead to find
words, both agree from there on, and the result is that of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paperlake.llm import bytescan
from paperlake.session import read_table

# A cut follows each 32 bytes whose hash begins with ten zero bits: about one in 1,024 places.
WINDOW, ZERO_BITS = 32, 10
# Chunks of other sizes are encoded where they stand.
LEAST_CHUNK, MOST_CHUNK = 128, 4096
# So many chunks are encoded once. Their tokens take 8 MB as a rule and 128 MB at most.
MOST_COMMON = 8192
# Texts are encoded so many bytes at a time; longer ones in parts that are joined like chunks.
PART_BYTES = 1 << 20
REPAIR_BYTES = 32

# How byte-level tokenizers split a text into words, and the letters of which all Unicode versions say the same: Latin,
# Greek, Cyrillic, punctuation, Japanese, Chinese and Korean. A text with others is split by the tokenizer itself.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
OTHER_LETTERS = re.compile("[^\0-\u0557\u2000-\u2063\u20a0-\u20bf\u3041-\u3096\u30a0-\u30ff\u4e00-\u9fef\uac00-\ud7a3]")
# Words whose tokens a worker keeps, and the longest of them.
MOST_WORDS, LONGEST_WORD = 200_000, 40

# In tokens kept for joining, the top bit marks those that begin a word.
_BEGINS = np.uint32(1 << 31)
_TOKEN = np.uint32((1 << 31) - 1)


def token_bytes(definition: str) -> list[bytes]:
    """The bytes behind each token of a byte-level vocabulary."""
    # These vocabularies write visible Latin-1 signs as they are and the other bytes, in order, from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    signs = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    spelling = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, number in vocabulary.items():
        known = all(sign in signs for sign in token)
        spelling[number] = bytes(signs[sign] for sign in token) if known else token.encode()
    return spelling


class Coder(dict):
    """A byte-level tokenizer that remembers the tokens of words and joins those of pieces."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = np.array([len(token) for token in token_bytes(definition)], np.int64)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.margin = 8 + 2 * max((len(token.encode()) for token in added), default=0)
        self.by_itself = re.compile("|".join([OTHER_LETTERS.pattern, *map(re.escape, added)]))
        split = json.loads(definition)["pre_tokenizer"] or {}
        self.usual_words = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]

    def __missing__(self, word: str) -> bytes:
        tokens = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
        tokens[0] |= _BEGINS
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = tokens.tobytes()
        return tokens.tobytes()

    def marked(self, text: bytes) -> np.ndarray:
        """Tokens of a text, those that begin a word marked."""
        letters = text.decode()
        if self.usual_words and not self.by_itself.search(letters):
            return np.frombuffer(b"".join(map(self.__getitem__, WORDS.findall(letters))), np.uint32)
        found = self.tokenizer.encode(letters, add_special_tokens=False)
        tokens, words = np.array(found.ids, np.uint32), np.array(found.word_ids, np.int64)
        tokens[np.diff(words, prepend=-1) != 0] |= _BEGINS
        return tokens

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """First byte of each marked token."""
        sizes = self.sizes[tokens & _TOKEN]
        return np.cumsum(sizes) - sizes

    def join(self, text: bytes, pieces: list[np.ndarray]) -> np.ndarray:
        """Tokens of ``text`` from the marked tokens of the pieces that it was cut into."""
        if len(pieces) == 1:
            return pieces[0] & _TOKEN
        tokens = np.concatenate(pieces)
        places = self.places(tokens)
        words = np.flatnonzero(tokens >= _BEGINS).tolist()
        begins = places[words].tolist()
        order = {place: i for i, place in enumerate(begins)}
        result, word = [], 0
        for end in np.append(places, len(text))[np.cumsum([len(piece) for piece in pieces])].tolist():
            if begins[word] >= end:
                continue  # a repair has run past this piece
            if end == len(text):
                result.append(tokens[words[word]:])
                break
            # From `word` on, the piece agrees with the whole text, except for the words that its end may have changed.
            stop = max(word, bisect_right(begins, end - self.margin) - 2)
            result.append(tokens[words[word]:words[stop]])
            done, reach, word = begins[stop], REPAIR_BYTES, None
            while word is None:
                last = _letter_start(text, end + reach)
                repair = self.marked(text[done:last])
                starts = done + self.places(repair)
                sure = starts[repair >= _BEGINS].tolist()
                if last < len(text):
                    sure = sure[:max(0, bisect_right(sure, last - self.margin) - 1)]
                shared = next((place for place in sure if place >= end and place in order), None)
                if shared is not None:
                    result.append(repair[:bisect_left(starts.tolist(), shared)])
                    word = order[shared]
                elif last == len(text):
                    return np.concatenate([*result, repair]) & _TOKEN
                reach *= 2
        return np.concatenate(result) & _TOKEN


def _letter_start(text: bytes, place: int) -> int:
    while place < len(text) and text[place] & 0xC0 == 0x80:
        place += 1
    return min(place, len(text))


@lru_cache(maxsize=2)
def _coder(definition: str) -> Coder:
    return Coder(definition)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and fingerprint of all chunks of a block of texts that may be shared."""
    prefix = bytescan.prefix_hashes(data)
    windows = max(0, len(data) - WINDOW)
    cuts = np.flatnonzero(bytescan.span_hashes(prefix, slice(0, windows), slice(WINDOW, WINDOW + windows))
                          < np.uint64(1 << 64 - ZERO_BITS)) + WINDOW
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    row = np.searchsorted(offsets, cuts, "right") - 1
    bounds = np.union1d(cuts[cuts - WINDOW >= offsets[row]], offsets)
    begins, ends = bounds[:-1], bounds[1:]
    fit = (ends - begins >= LEAST_CHUNK) & (ends - begins <= MOST_CHUNK)
    begins, ends = begins[fit], ends[fit]
    return begins, ends, bytescan.mix(bytescan.span_hashes(prefix, begins, ends))


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in bytescan.text_blocks(batch.column("text")):
            names, n = np.unique(_chunks(data, offsets)[2], return_counts=True)
            yield pa.record_batch({"name": names.view(np.int64), "n": n.astype(np.int64)})


def _chunks_named(batches: Iterator[pa.RecordBatch], names: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The text of each chunk with one of the ``names``, once for each block of texts."""
    for batch in batches:
        for _, data, offsets in bytescan.text_blocks(batch.column("text")):
            begins, ends, own = _chunks(data, offsets)
            own, one = np.unique(own, return_index=True)
            one, own = one[np.isin(own, names)], own[np.isin(own, names)]
            chunks = [data[i:j].tobytes() for i, j in zip(begins[one].tolist(), ends[one].tolist())]
            yield pa.record_batch({"name": own.view(np.int64), "chunk": pa.array(chunks, pa.binary())})


def _encode_chunks(batches: Iterator[pa.RecordBatch], definition: Broadcast) -> Iterator[pa.RecordBatch]:
    coder = _coder(definition.value)
    for batch in batches:
        tokens = [coder.marked(chunk.as_py()).tobytes() for chunk in batch.column("chunk")]
        yield pa.record_batch({"chunk": batch.column("chunk"), "tokens": pa.array(tokens, pa.binary())})


def _encode_text(coder: Coder, text: bytes, places: list[tuple[int, int]], common: dict[bytes, np.ndarray]) -> bytes:
    """Tokens of a text; ``places`` says where common chunks may stand."""
    pieces, done = [], 0
    for begin, end in [*places, (len(text), len(text))]:
        tokens = common.get(text[begin:end])
        if tokens is None and begin < len(text):
            continue
        while done < begin:
            stop = min(begin, _letter_start(text, done + PART_BYTES))
            pieces.append(coder.marked(text[done:stop]))
            done = stop
        if tokens is not None:
            pieces.append(tokens)
        done = end
    return coder.join(text, pieces).tobytes() if text else b""


def _encode_documents(batches: Iterator[pa.RecordBatch], definition: Broadcast, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    coder, (names, chunks) = _coder(definition.value), shared.value
    common = {chunk: np.frombuffer(tokens, np.uint32) for chunk, tokens in chunks.items()}
    for batch in batches:
        for first, data, offsets in bytescan.text_blocks(batch.column("text")):
            begins, ends, own = _chunks(data, offsets)
            found = np.isin(own, names)
            begins, ends = begins[found], ends[found]
            cuts = np.searchsorted(begins, offsets).tolist()
            tokens = []
            for row, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                here = slice(cuts[row], cuts[row + 1])
                places = list(zip((begins[here] - start).tolist(), (ends[here] - start).tolist()))
                tokens.append(_encode_text(coder, data[start:stop].tobytes(), places, common))
            yield pa.record_batch({"id": batch.column("id").slice(first, len(tokens)), "tokens": pa.array(tokens, pa.binary())})


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """BPE tokens of every whole text, the same as the tokenizer itself gives for it.

    ``definition`` is the JSON text of a byte-level tokenizer of the tokenizers
    library whose words depend only on the text that follows, as with the usual
    split pattern; it must have no normalizer. Strings of special tokens in a
    text become those tokens; none are added. Returns ``id_col`` and
    ``tokens``: the ids as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Null and repeated ids are allowed: each
    row gives one row. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    coder = context.broadcast(definition)
    counts = docs.mapInArrow(_names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).filter("n > 1")
    most = counts.orderBy(F.desc("n"), "name").limit(MOST_COMMON).collect()
    names = np.array([row.name for row in most], np.int64).view(np.uint64)
    chunks = (docs.mapInArrow(lambda it: _chunks_named(it, names), "name long, chunk binary")
              .groupBy("name").agg(F.min("chunk").alias("chunk"))
              .mapInArrow(lambda it: _encode_chunks(it, coder), "chunk binary, tokens binary"))
    shared = context.broadcast((names, {bytes(row.chunk): bytes(row.tokens) for row in chunks.toLocalIterator()}))
    return docs.mapInArrow(lambda it: _encode_documents(it, coder, shared),
                           f"id {docs.schema['id'].dataType.simpleString()}, tokens binary").withColumnRenamed("id", id_col)


def _decode(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    spelling = shared.value
    for batch in batches:
        for part in (batch.slice(first, 256) for first in range(0, len(batch), 256)):
            tokens = (np.frombuffer(own.as_py() or b"", "<u4").tolist() for own in part.column("tokens"))
            texts = [b"".join(map(spelling.__getitem__, own)).decode("utf-8", "replace") for own in tokens]
            yield part.append_column("text", pa.array(texts, pa.string()))


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the ``text`` behind its ``tokens``, special tokens included.

    Bytes that form no letter become U+FFFD. No tokens, or null, give an empty
    text. A column ``text`` that is already there is replaced.
    """
    shared, encoded = encoded.sparkSession.sparkContext.broadcast(token_bytes(definition)), encoded.drop("text")
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(lambda it: _decode(it, shared), f"{fields}, text string")


def round_trip_report(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document and digests of its tokens and of the text decoded from them.

    ``tokenizer`` defaults to a file in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokens = encode_texts(read_table(spark, folder, "documents"), definition)
    return decode_tokens(tokens, definition).select(
        "doc_id", F.expr("length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
