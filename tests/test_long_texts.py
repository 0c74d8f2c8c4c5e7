"""Per-text work on very long texts: topic-word windows and sentence ranking, against brute-force versions."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperlake.functions.text import clean_text
from paperlake.operators import topics as tp


@pytest.mark.parametrize("window", [1, 3, 7, 50])
def test_shared_windows_match_a_count_of_every_window(window):
    rng = random.Random(window)
    for n in (1, 2, 6, 30, 45):
        tokens = [rng.choice("abcde") for _ in range(n)]
        n_windows = max(1, n - window + 1)
        windows = [set(tokens[i:i + window]) for i in range(n_windows)]
        words = sorted(set(tokens))
        pairs = np.array([(i, j) for i in range(len(words)) for j in range(len(words))]).T
        places = [np.array([i for i, t in enumerate(tokens) if t == w]) for w in words]
        got = tp.shared_windows(places, pairs, window, n_windows)
        assert got.tolist() == [sum(words[i] in w and words[j] in w for w in windows) for i, j in pairs.T]


def test_coherence_is_higher_for_words_that_stand_together(spark):
    texts = [("a", ["cat", "dog", "x"] * 40), ("b", ["sun", "y", "z"] * 40), ("c", ["sea"] + ["q"] * 150), ("d", None), ("e", [])]
    docs = spark.createDataFrame(texts * 3, "paper_id string, tokens array<string>")
    words = spark.createDataFrame([(0, 1, "cat"), (0, 2, "dog"), (1, 1, "sun"), (1, 2, "sea"), (2, 1, "unseen")],
                                  "topic int, rank int, term string")
    got = {r.topic: r.coherence for r in tp.topic_coherence(words, docs, window=10).collect()}
    assert got[0] == pytest.approx(1.0) and got[1] < 0.5
    assert got[-1] == pytest.approx((got[0] + got[1] + got[2]) / 3)


def dense_weights(sentences):
    shared = np.array([[len(set(a) & set(b)) for b in sentences] for a in sentences], float)
    logs = np.log([max(len(s), 1) for s in sentences])
    total = logs[:, None] + logs[None, :]
    return np.where(total > 0, shared / np.where(total > 0, total, 1), 0)


def test_cleaning_time_grows_with_the_length_of_a_word(spark):
    # Made-up text: without an address, every character of a run used to be tried as the start of one.
    docs = spark.createDataFrame([("a" * 300_000 + " b@c end",)], "text string")
    started = time.monotonic()
    assert docs.select(F.length(clean_text(F.col("text")))).first()[0] == 300_004
    assert time.monotonic() - started < 30


def test_addresses_are_cut_out_whole(spark):
    # Made-up addresses.
    texts = {"x a@b@ y": "x y", "@a@ z": "a z", "@@b x": "x", "a@ @b": "a b", "q@w http://a@b.c z": "z", "$1 a@b $2": "1 2", "plain": "plain"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in docs.select("text", clean_text(F.col("text"))).collect()} == texts
