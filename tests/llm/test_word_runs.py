"""Periodic runs of words against a search for every period. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paperlake.llm.word_runs import find_runs, periodic_runs, run_digest


def every_run(words, least_words, least_repeats):
    found = set()
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start:start + length - d] == words[start + d:start + length] for d in range(1, q))
            if length >= max(least_words, least_repeats * q) and not smaller:
                found.add((start, q, length))
            i += 1
    return sorted(found)


def made_up_words(rng):
    letters, words = "abcdefgh"[:rng.choice([1, 2, 3, 8])], []
    for _ in range(rng.randint(0, 8)):
        unit = rng.choices(letters, k=rng.randint(1, 6))
        words += (unit * 12)[:rng.randint(1, 40)] if rng.random() < 0.5 else rng.choices(letters, k=4)
    return words


@pytest.mark.parametrize(("least_words", "least_repeats"), [(6, 4), (2, 2), (7, 3)])
def test_runs_equal_a_full_search(rng, least_words, least_repeats):
    for _ in range(300):
        words = [w.encode() for w in made_up_words(rng)]
        assert find_runs(words, least_words, least_repeats) == every_run(words, least_words, least_repeats)


def test_rows_of_texts(spark, rng, same_rows):
    texts = [" \n".join(made_up_words(rng)) for _ in range(60)] + [None, "", " ", "  " * 9, "x " * 50_000]
    rows = [(i if i % 7 else None, text, "extra") for i, text in enumerate(texts)] + [(1, texts[1], "again")]
    expected = []
    for i, text, _ in rows:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = every_run(words, 6, 4) if len(words) < 1000 else [(0, 1, len(words))]
        repeated = {k for s, q, length in runs for k in range(s + q, s + length)}
        expected.append((i, [(s, length, q) for s, q, length in runs],
                         " ".join(w for k, w in enumerate(words) if k not in repeated)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    same_rows(periodic_runs(docs).select("doc_id", "runs", "collapsed"), [
        (i, runs, text) for i, runs, text in expected])


def test_the_run_repeated_most_often_leads(spark):
    texts = [(1, "a b " * 4 + "c " * 8 + "d " * 8), (2, "a b c"), (3, None)]
    found = {r.doc_id: r for r in run_digest(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:6] == (3, 8, 8, 1, 8000)
    assert tuple(found[2])[:6] == (2, 0, None, None, None, None)
    assert found[3].runs_sha256 == found[3].collapsed_sha256 == found[2].runs_sha256


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string").withColumn("id", F.lit(1))
    assert run_digest(docs).collect() == []
