"""Benchmark phrases, mixing, boilerplate lines, token counts and toxicity. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from paperlake.llm.phrase_index import contamination, near_matches, phrase_probes, positional_index
from paperlake.llm.piece_counts import count_pieces
from paperlake.llm.site_lines import remove_site_boilerplate
from paperlake.llm.source_mix import mix_sources
from paperlake.llm.toxicity import score_toxicity

ROW = "doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_phrases(spark, rng, same_rows):
    vocabulary = ["the", "of", "a1", "é", "zq", "w7", "k", "mm", "pp", "Xx"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([3, 12, 13, 14, 20, 35, 35, 40])]
    items += [(50, None), (51, ".."), (52, "é " * 15)]
    rows = []
    for i in range(100):
        words = rng.choices(vocabulary, k=rng.choice([0, 2, 30, 200]))
        item, at = (rng.choice(items)[1] or "").split(), rng.randint(0, len(words))
        words[at:at] = item[rng.randint(0, 5):][:rng.choice([0, 9, 13, 40])]
        rows.append((i, rng.choice([" ", "-", ", "]).join(words)))
    rows += [(200, None), (None, items[5][1]), (201, items[4][1].upper())]
    expected = []
    for i, text in rows:
        words, hit, found = words_of(text), set(), set()
        for item, phrase in ((item, words_of(phrase)) for item, phrase in items):
            size = min(13, len(phrase))
            windows = {tuple(phrase[k:k + size]) for k in range(len(phrase) - size + 1)} if phrase else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        expected.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    docs = spark.createDataFrame(rows, ROW).withColumn("words", F.lit("extra"))
    same_rows(contamination(docs, spark.createDataFrame(items, "item_id long, text string")).select(
        "doc_id", "n_words", "n_hit", F.array_sort("items"), "contaminated"), expected)


def test_benchmark_phrases_in_rows_and_items_that_share_an_id(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(20)) for c in "pq")
    items = spark.createDataFrame([(1, first), (1, second), (None, "u v w"), (None, "v u w")], "item_id long, text string")
    texts = [(7, first), (7, first), (None, second), (None, second), (None, "p0 q1 " + first), (None, "p1 " * 30), (8, "v u w")]
    found = contamination(spark.createDataFrame(texts, ROW), items).select("doc_id", "n_words", "n_hit")
    expected = [(7, 20, 20)] * 2 + [(None, 20, 20)] * 2 + [(None, 22, 20), (None, 30, 0), (8, 3, 3)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_near_matches_allow_moved_words(spark):
    docs = spark.createDataFrame([(1, "red x x fox y runs"), (2, "red " + "x " * 60 + "fox runs")], "id long, text string")
    items = spark.createDataFrame([(7, ["red", "fox", "runs"])], "item long, words array<string>")
    index = positional_index(docs, items.select(F.explode("words").alias("term")))
    found = near_matches(index, phrase_probes(items, index, window=13, probes=3)).select("id", "item").distinct()
    assert [tuple(r) for r in found.collect()] == [(1, 7)]


def test_mix_follows_weights_within_the_cap(spark, rng):
    rows = [(i, rng.choice(["b"] * 4 + ["a", "ä", None, "z"]), "x " * rng.randint(0, 40)) for i in range(2000)]
    docs = spark.createDataFrame(rows + [(None, "q", None)], "doc_id long, source string, text string")
    source, sizes, taken, targets = {i: s for i, s, _ in rows} | {None: "q"}, Counter(), Counter(), {}
    first, again = (mix_sources(d).collect() for d in (docs, docs.repartition(5)))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    for r in first:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.repeats
        targets[source[r.doc_id]] = r.target
        assert 0 <= r.repeats <= 3
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    weights = {s: i % 3 + 1 for i, s in enumerate(["a", "b", "q", "z", "ä", None])}
    free = {targets[s] / weights[s] for s in targets if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(free) - min(free) < 1e-6
    assert all(targets[s] / weights[s] <= max(free) + 1e-6 for s in targets)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)


def test_a_large_document_does_not_end_the_draw(spark, rng):
    """One source has a text far larger than its target; wherever the draw meets it, shorter ones fill the target."""
    sizes = [("a", 50_000)] + [("a", rng.randint(1, 40)) for _ in range(1000)] + [("b", 2000)] * 500
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate(sizes)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 70.0)], "source string, weight double")
    for seed in range(3):
        own = [r for r in mix_sources(docs, weights, seed=seed).collect() if sizes[r.doc_id][0] == "a"]
        assert 10_000 < own[0].target < 18_000
        assert abs(own[0].target - sum(r["size"] * r["repeats"] for r in own)) <= 20


def test_boilerplate_lines(spark, rng, same_rows):
    lines = [f"L{i}" for i in range(30)]
    rows = [(i, f"s{rng.randint(0, 14)}" if i % 17 else None, rng.choice(["\n", "\r\n"]).join(
        rng.choice(["", " "]) + rng.choice(lines[:rng.choice([3, 30])]) if rng.random() < 0.9 else ""
        for _ in range(rng.randint(0, 8)))) for i in range(250)] + [(None, "s1", "L1\nq"), (400, "s2", None)]
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in re.split("\r?\n", text or ""):
            sites[line.strip(" ")] |= {site} - {None}
    common = {line for line, of in sites.items() if len(of) >= 10} - {""}
    expected = []
    for i, _, text in rows:
        kept = [line for line in (text or "").split("\n") if line.rstrip("\r").strip(" ") not in common]
        expected.append((i, None if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    same_rows(remove_site_boilerplate(docs, least_sites=10).select("doc_id", "text", "n_removed"), expected)


def test_piece_counts(spark, rng, same_rows):
    first = {b"a", b"ab", b"abc", "é".encode(), b"b", b"x1"}
    later = {b"b", b"cd", b"c", b"d", b"abcd", "é".encode(), b"bc"}

    def pieces(word):
        at = n = 0
        while at < len(word):
            at = next((j for j in range(len(word), at, -1) if word[at:j] in (later if at else first)), 0)
            if not at:
                return 0
            n += 1
        return n

    rows = [(i, rng.choice([" ", "\n", ", "]).join("".join(rng.choices("abcdéx1", k=rng.choice([1, 2, 3, 5, 9, 300])))
                                                   for _ in range(9))) for i in range(200)]
    rows += [(None, None), (5, ""), (6, "ab" + "cd" * 5000)]
    expected = []
    for i, text in rows:
        words = [pieces(w.encode()) for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
        marks = (text or "").count(",")
        expected.append((i, len(words) + marks, sum(max(n, 1) for n in words) + marks, words.count(0)))
    same_rows(count_pieces(spark.createDataFrame(rows, ROW), first, later), expected)


def test_toxicity_on_held_out_texts(spark, rng):
    neutral, insults = [f"word{i}" for i in range(200)], ["numskull", "dimwit", "blockhead"]
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        rows.append((i, " ".join(rng.choices(neutral, k=30) + rng.choices(insults, k=3) * toxic), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], ROW)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (2, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    held_out = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_of_an_empty_table_and_with_labels_of_other_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], ROW)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100, 160)], "doc_id long, label int")
    assert score_toxicity(docs.limit(0), labels).collect() == []
    assert score_toxicity(docs.limit(0), labels.limit(0)).collect() == []
    assert {r.score for r in score_toxicity(docs, labels).collect()} == {0.5}
