"""Authors, passages, the digest and the reading list, against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from paperlake.operators import authors
from paperlake.operators import reading_list as rl
from paperlake.plans import corpus, inputs, reading, search


def brute_authors(papers):
    own, near, group = defaultdict(list), defaultdict(set), {}
    for names, cited in papers:
        team = {n for n in names or [] if n}
        for a in team:
            own[a].append(cited or 0)
            near[a] |= team - {a}
    for a in sorted(own):
        todo = [] if a in group else [a]
        while todo:
            b = todo.pop()
            if b not in group:
                group[b] = a
                todo += near[b]
    sizes = defaultdict(int)
    for name in group.values():
        sizes[name] += 1
    return {(a, len(c), sum(c), max([h for h in range(1, len(c) + 1) if sum(x >= h for x in c) >= h], default=0),
             len(near[a]), group[a], sizes[group[a]]) for a, c in own.items()}


def test_authors_match_a_walk_over_shared_papers(spark, tables):
    rows = [(["A", "B", "A"], 3), (["B", "C"], None), (["D"], 0), ([None, "", "E"], 9), ([], 4), (None, 1), (["a", "A "], 2), (["B", "A"], 3)]
    docs = spark.createDataFrame(rows, "authors array<string>, citation_count int")
    assert {tuple(r) for r in authors.map_authors(docs).collect()} == brute_authors(rows)
    assert authors.map_authors(docs.limit(0)).isEmpty()
    landed = [(r.authors, r.citation_count) for r in corpus.ingest_scholar(spark, tables["sf0.01"]).collect()]
    got = [tuple(r) for r in corpus.map_authors(spark, tables["sf0.01"]).collect()]
    assert set(got) == brute_authors(landed) and len(got) == len(set(got))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digest_matches_plain_arithmetic(spark, tables, folder):
    root = tables[folder]
    vectors, known = defaultdict(set), {r.category: r.keywords for r in inputs.taxonomy(spark, root).collect()}
    for r in inputs.minilm(spark, root).collect():
        if r.embedding is not None:
            vectors[r.paper_id].add(tuple(r.embedding))
    units = {p: np.array(*v) / np.linalg.norm(*v) for p, v in vectors.items() if len(v) == 1 and any(*v)}
    papers = {r.paper_id: r for r in corpus.dedup_by_priority(spark, root).collect() if r.paper_id in units}
    members = defaultdict(set)
    for r in inputs.labels(spark, root).collect():
        if r.category in known and r.labelled_by != "fallback" and r.paper_id in papers:
            members[r.category].add(r.paper_id)
    want = {}
    for category, ids in members.items():
        centre = np.mean([units[p] for p in ids], axis=0)
        scores = {p: round(float(units[p] @ centre / np.linalg.norm(centre)), 9) for p in ids}
        for year in {papers[p].year for p in ids}:
            own = sorted((p for p in ids if papers[p].year == year), key=lambda p: (-scores[p], p))
            for i, p in enumerate(own[:5]):
                text = " ".join(re.findall(r"[^\W_]+", f"{papers[p].title} {papers[p].abstract}".lower()))
                held = {k for k in known[category] if k and f" {' '.join(re.findall(r'[^\W_]+', k.lower()))} " in f" {text} "}
                want[category, year, i + 1] = (p, pytest.approx(scores[p], abs=2e-9), len(own), sorted(held))
    got = {(r.category, r.year, r["rank"]): (r.paper_id, r.score, r.n_papers, r.keywords)
           for r in reading.research_digest(spark, root).collect()}
    assert got == want != {}


def test_reading_list_learns_from_decisions(spark, tables, tmp_path):
    table = reading.rank_reading_list(spark, tables["sf0.01"], str(tmp_path / "out"))
    rows = table.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.include_probability, r.origin, r.paper_id))
    undecided = spark.read.parquet(f"{tables['sf0.01']}/screened_papers.parquet").filter("label is null").count()
    assert len(rows) == undecided + inputs.papers(spark, tables["sf0.01"]).count()
    tested = spark.read.parquet(str(tmp_path / "out" / "accuracy")).first()
    assert tested.papers > 10 and tested.accuracy >= 0.9


def test_reasons_are_words_that_speak_for_the_label(spark):
    decided = [(f"shared {w} word{i}", label) for i in range(20) for w, label in (("Graph", "include"), ("cooking", "exclude"))]
    model = rl.learn_decisions(spark.createDataFrame(decided, "text string, label string"))
    texts = spark.createDataFrame([("b", "1", "graph GRAPH shared"), ("a", "2", "Cooking"), ("a", "1", None), ("a", "3", "graph")],
                                  "origin string, paper_id string, text string")
    rows = rl.rank_reading_list(model, texts).orderBy("rank").collect()
    assert [(r.origin, r.paper_id) for r in rows] == [("a", "3"), ("b", "1"), ("a", "1"), ("a", "2")]
    assert [r.because for r in rows] == [["graph"], ["graph"], [], ["cooking"]] and math.isclose(
        rows[0].include_probability, rows[1].include_probability)
    assert {r.include_probability for r in rl.rank_reading_list(model, texts, wanted="never").collect()} == {0.0}
