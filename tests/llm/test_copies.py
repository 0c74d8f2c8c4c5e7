"""Exact copies, near copies and repeated text against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paperlake.llm.exact_copies import exact_copies
from paperlake.llm.repeated_text import remove_repeated_text
from paperlake.llm.shingle_join import near_duplicate_components

ROW = "doc_id long, text string"


@pytest.mark.parametrize("capacity", [1, 10_000])
def test_exact_copies(spark, rng, same_rows, capacity):
    base = ["a b", "a  b", "", "x\ty", "x y ", "x y", "ü" * 3000]
    rows = [(i, rng.choice(base)) for i in range(150)] + [(None, "a b"), (300, None), (None, "only"), (301, "\x1c")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    docs = spark.createDataFrame(rows, ROW).repartition(4).withColumn("key", F.lit("extra"))
    same_rows(exact_copies(docs, capacity=capacity), expected)


def removed_by_force(rows, length):
    """Every byte under a string that starts earlier, found by listing all strings."""
    rows, seen = [(i, (t or "").encode()) for i, t in rows], {}
    for i, data in rows:
        for x in range(len(data) - length + 1):
            place, string = (i is not None, i, x), data[x:x + length]
            seen[string] = min(seen.get(string, place), place)
    for i, data in rows:
        gone = [False] * len(data)
        for x in range(len(data) - length + 1):
            if seen[data[x:x + length]] < (i is not None, i, x):
                gone[x:x + length] = [True] * length
        spans = [m.span() for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        yield i, len(data), bytes(b for b, g in zip(data, gone) if not g), [{"start": a, "end": b} for a, b in spans]


@pytest.mark.parametrize("length", [10, 100])
def test_repeated_text(spark, rng, same_rows, length):
    words = ["ab", "ü", "cde", "xy z", "q", "longerword", "\n"]
    base = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(10)]
    rows = []
    for i in range(40):
        text = rng.choice(base)
        at = rng.randint(0, len(text))
        rows.append((i, text[:at] + rng.choice(["", "!", "zz"]) + text[at + rng.randint(0, 3):] + "a" * rng.choice([0, 700])))
    rows += [(None, base[1]), (200, None), (201, ""), (202, "-" * 1500), (203, base[2]), (203, base[2])]
    found = remove_repeated_text(spark.createDataFrame(rows, ROW).repartition(3).withColumn("name", F.lit(1)), length=length)
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), [s.asDict() for s in r.removed]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(removed_by_force(rows, length), key=repr)


def cut_texts(found):
    return [(r.doc_id, r.n_bytes, bytes(r.kept), [s.asDict() for s in r.removed]) for r in found.collect()]


@pytest.mark.parametrize("texts", [["a" * 200], ["a" * 200] * 2, ["a" * 611], ["a" * 355] * 2, ["x" + " and" * 60 + "y"],
                                   ["=" * 120 + "-" * 120, "-" * 130]])
def test_text_that_repeats_itself(spark, texts):
    rows = list(enumerate(texts))
    found = remove_repeated_text(spark.createDataFrame(rows, ROW))
    assert sorted(cut_texts(found), key=repr) == sorted(removed_by_force(rows, 100), key=repr)


def test_repeated_text_in_rows_that_share_an_id(spark, rng):
    a, b, c = ("".join(rng.choices("abcdefgh ", k=k)) for k in (300, 150, 400))
    rows = [(None, a + b), (None, b), (None, b), (None, None), (1, c + a), (1, c[:200]), (1, a[100:] + c), (2, b + c), (3, "é" + c[50:]),
            (3, "e" * 150), (4, "e" * 130)]
    found = remove_repeated_text(spark.createDataFrame(rows, ROW).coalesce(1))
    assert sorted(cut_texts(found), key=repr) == sorted(removed_by_force(rows, 100), key=repr)


def components_by_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = set(zip(*[found[k:] for k in range(words)])) or ({tuple(found)} if found else set())
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sorted(sets):
        for b in (b for b in sets if b < a and sets[a]):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [(i, len(sets[i]), root(i)) for i in sets]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_copies(spark, rng, same_rows, words, percent):
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "a\x1cb", "A"]
    base = [rng.choices(vocabulary, k=rng.choice([0, 1, 3, 4, 5, 9, 30, 60, 150])) for _ in range(12)]
    rows = []
    for i in range(200):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            if text:
                text[rng.randrange(len(text))] = rng.choice(vocabulary) + str(rng.randint(0, 3))
        rows.append((i * 7 % 1000, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(5001, None), (5002, ""), (5003, " \t")]
    docs = spark.createDataFrame(rows, ROW).repartition(3).withColumn("token", F.lit("extra"))
    same_rows(near_duplicate_components(docs, words=words, percent=percent), components_by_force(rows, words, percent))


def test_empty_tables(spark):
    none = spark.createDataFrame([], ROW)
    for job in (exact_copies, remove_repeated_text, near_duplicate_components):
        assert job(none).collect() == []
