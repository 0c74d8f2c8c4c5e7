"""Joined BPE tokens against the tokenizer itself. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paperlake.llm import shared_bpe
from paperlake.llm.shared_bpe import Coder, decode_tokens, encode_texts

PARTS = ["'", "'re", "'ll", "r", "e", " ", "  ", "\n", "\t ", "word", " the", "Ünï", "日本", "🙂", "12", "...", "<|", "<|endoftext|>",
         "<|endoftext", "|>", "é", " ", " ' ", "x" * 40, " " * 40, "<|endoftext|><|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_cut_anywhere_join_to_the_tokens_of_the_text(definition, rng):
    coder, plain = Coder(definition), Tokenizer.from_str(definition)
    for _ in range(1500):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 60)))
        cuts = sorted({0, len(text), *(rng.randint(0, len(text)) for _ in range(rng.randint(0, 6)))})
        pieces = [coder.marked(text[i:j].encode()) for i, j in zip(cuts, cuts[1:])]
        assert coder.join(text.encode(), pieces).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_words_split_like_the_tokenizer_for_every_known_letter(definition):
    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    letters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    letters = [letter for letter in letters if not shared_bpe.OTHER_LETTERS.match(letter)]
    assert len(letters) > 30_000
    for before in "a1- ":
        text = "".join(f"{before}{letter}\n" for letter in letters)
        assert shared_bpe.WORDS.findall(text) == [text[i:j] for _, (i, j) in split(text)]


def test_tokens_and_texts_of_documents(spark, rng, definition, monkeypatch):
    monkeypatch.setattr(shared_bpe, "MOST_COMMON", 3)
    passages = ["".join(rng.choices(PARTS, k=400)) for _ in range(12)]
    texts = ["".join(rng.choice(PARTS) + rng.choice([*passages, "", ""]) for _ in range(rng.randint(0, 4))) for _ in range(150)]
    texts += [None, "", passages[0], passages[0], "a" * 3_000_000, "<|endoftext|>"]
    rows = [(i if i % 9 else None, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    plain = Tokenizer.from_str(definition)
    found = decode_tokens(encode_texts(docs.repartition(5), definition), definition).collect()
    result = sorted(((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), r.text) for r in found), key=repr)
    expected = [(i, plain.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    expected = [(i, ids, plain.decode(ids, skip_special_tokens=False)) for i, ids in expected]
    assert result == sorted(expected, key=repr)
    assert all(text == (own or "") for (_, _, text), own in zip(expected, texts))


def test_broken_letters_and_empty_tables(spark, definition):
    plain = Tokenizer.from_str(definition)
    ids = plain.encode("🙂日", add_special_tokens=False).ids
    broken = [ids[1:], ids[:-1], ids[:1] * 3, []]
    rows = [(i, np.array(part, "<u4").tobytes()) for i, part in enumerate(broken)] + [(4, None)]
    found = dict(decode_tokens(spark.createDataFrame(rows, "i int, tokens binary"), definition).select("i", "text").collect())
    assert found == {i: plain.decode(part, skip_special_tokens=False) for i, part in enumerate(broken)} | {4: ""}
    empty = spark.createDataFrame([], "doc_id long, text string").withColumn("key", F.lit(1))
    assert decode_tokens(encode_texts(empty, definition), definition).collect() == []
