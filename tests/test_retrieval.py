"""Search operators against brute-force Python versions on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
import regex

from paperlake.functions.porter import porter_stem
from paperlake.functions.text import ENGLISH_STOP_WORDS
from paperlake.functions.vectors import exact_top_k
from paperlake.operators import retrieval as rt
from paperlake.operators.text import search_terms
from paperlake.session import cut_lineage

STOP = {w.lower() for w in ENGLISH_STOP_WORDS}

DOCS = [
    ("p1", "Neural ranking", "Neural ranking models rank documents. Ranking matters."),
    ("p2", "Sparse retrieval", "BM25 is a sparse retrieval function for ranking."),
    ("p3", "", ""),                                  # empty paper still counts in N
    ("p4", None, "Graphs of citations; graph mining, GRAPH theory."),
    ("p5", "Ranking ranking ranking", None),
    ("p6", "Café résumé", "Unicode words: naïve café, über-fast retrieval!"),
    ("p7", "Connections", "Connected connecting connection connections."),
]
QUERIES = [
    (1, "neural ranking"),
    (2, "graph graph retrieval"),                    # repeated term counts twice
    (3, "unknownword"),                              # no match: no rows
    (4, None),                                       # null query: no rows
    (5, "the of and"),                               # only stop words
    (6, "connect CAFÉ"),
]


def terms_of(text: str) -> list[str]:
    toks = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return [porter_stem(t) for t in toks if t not in STOP]


def brute_bm25(k: int = 10, k1: float = 1.5, b: float = 0.75):
    docs = {pid: terms_of(f"{t or ''} {a or ''}") for pid, t, a in DOCS}
    n = len(docs)
    avgdl = sum(len(v) for v in docs.values()) / n
    df = {}
    for terms in docs.values():
        for t in set(terms):
            df[t] = df.get(t, 0) + 1
    raw = {t: math.log((n - d + 0.5) / (d + 0.5)) for t, d in df.items()}
    mean_raw = sum(raw.values()) / len(raw)
    idf = {t: (0.25 * mean_raw if v < 0 else v) for t, v in raw.items()}
    out = {}
    for qid, q in QUERIES:
        if q is None:
            continue
        scores = {}
        for pid, terms in docs.items():
            dl = len(terms)
            s, hit = 0.0, False
            for qt in terms_of(q):
                tf = terms.count(qt)
                if tf:
                    hit = True
                    s += idf[qt] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))
            if hit:
                scores[pid] = s
        ranked = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]
        out[qid] = ranked
    return out


def test_porter_examples_from_the_paper():
    pairs = {"caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat",
             "agreed": "agre", "plastered": "plaster", "motoring": "motor", "sing": "sing",
             "conflated": "conflat", "hopping": "hop", "falling": "fall", "filing": "file",
             "happy": "happi", "relational": "relat", "conditional": "condit",
             "digitizer": "digit", "vietnamization": "vietnam", "hopefulness": "hope",
             "formalize": "formal", "electrical": "electr", "adjustable": "adjust",
             "replacement": "replac", "communism": "commun", "effective": "effect",
             "generalizations": "gener", "oscillators": "oscil", "controll": "control",
             "rate": "rate", "cease": "ceas"}
    assert {w: porter_stem(w) for w in pairs} == pairs


def test_bm25_matches_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "paper_id string, title string, abstract string")
    index = rt.bm25_index(search_terms(docs, "full"))
    queries = spark.createDataFrame(QUERIES, "query_id bigint, query string")
    got = {}
    for r in rt.bm25_search(index, queries, k=10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["paper_id"], r["score"]))
    want = brute_bm25()
    assert set(got) == {q for q, v in want.items() if v}
    for qid, ranked in want.items():
        rows = sorted(got.get(qid, []))
        assert [p for _, p, _ in rows] == [p for p, _ in ranked]
        assert [r for r, _, _ in rows] == list(range(1, len(ranked) + 1))
        for (_, _, s), (_, e) in zip(rows, ranked):
            assert s == pytest.approx(e, abs=1e-9)


def test_bm25_makes_no_row_for_every_match(spark, monkeypatch):
    """All papers match all queries; each block of papers gives its best few, and blocks change no result."""
    papers = [(f"p{i:03d}", "graph " * (1 + i % 7) + "tree " * (i % 5) + f"only{i}", "") for i in range(200)]
    index = cut_lineage(rt.bm25_index(search_terms(spark.createDataFrame(papers, "paper_id string, title string, abstract string"))))
    queries = spark.createDataFrame([(i, f"graph tree only{i}") for i in range(30)], "query_id bigint, query string")
    whole = sorted(map(tuple, rt.bm25_search(index, queries, k=4).collect()))
    assert len(whole) == 120 and all(whole[4 * i][2] == f"p{i:03d}" for i in range(30))
    sent, rank = [], rt.top_n
    monkeypatch.setattr(rt, "top_n", lambda df, *rest: sent.append(df.count()) or rank(df, *rest))
    monkeypatch.setattr(rt, "MOST_POSTINGS", 150)
    monkeypatch.setattr(rt, "MOST_QUERY_TERMS", 40)
    parts = sorted(map(tuple, rt.bm25_search(index, queries, k=4).collect()))
    assert [r[:3] for r in parts] == [r[:3] for r in whole]
    assert 120 < sent[0] <= 30 * 4 * 4


def test_bm25_index_counts_empty_papers(spark):
    docs = spark.createDataFrame(DOCS, "paper_id string, title string, abstract string")
    index = rt.bm25_index(search_terms(docs, "full"))
    lens = {pid: len(terms_of(f"{t or ''} {a or ''}")) for pid, t, a in DOCS}
    avgdl = sum(lens.values()) / len(lens)
    rows = index.collect()
    assert all(r["avgdl"] == pytest.approx(avgdl) for r in rows)
    assert "p3" not in {r["paper_id"] for r in rows}
    assert all(r["dl"] == lens[r["paper_id"]] for r in rows)


def test_hybrid_fusion_example(spark):
    lex = spark.createDataFrame([(1, "1", 4.0), (1, "2", 2.0)], "query_id bigint, paper_id string, score double")
    den = spark.createDataFrame([(1, "2", 0.8), (1, "3", 0.4)], "query_id bigint, paper_id string, score double")
    rows = rt.hybrid_search(lex, den, (0.3, 0.7), k=10).orderBy("rank").collect()
    assert [r["paper_id"] for r in rows] == ["2", "3", "1"]
    assert [round(r["combined_score"], 9) for r in rows] == [0.85, 0.35, 0.3]


def test_hybrid_nonpositive_maximum_scores_zero(spark):
    lex = spark.createDataFrame([(1, "a", -1.0), (1, "b", -2.0)], "query_id bigint, paper_id string, score double")
    den = spark.createDataFrame([(1, "b", 0.5)], "query_id bigint, paper_id string, score double")
    rows = {r["paper_id"]: r for r in rt.hybrid_search(lex, den, (0.3, 0.7), k=10).collect()}
    assert rows["a"]["bm25_score"] == 0.0 and rows["a"]["combined_score"] == 0.0
    assert rows["b"]["combined_score"] == pytest.approx(0.7)


def test_retrieval_metrics_by_hand(spark):
    hits = spark.createDataFrame(
        [(1, r, p, 1.0 / r) for r, p in enumerate(["x", "a", "y", "b", "z", "c"], 1)]
        + [(2, 1, "q", 1.0)], "query_id bigint, rank int, paper_id string, score double")
    qrels = spark.createDataFrame(
        [(1, "q1", "a", ["a", "b", "b", "missing"]), (2, "q2", "q", []), (3, None, "z", ["z"])],
        "query_id bigint, query string, source_paper string, relevant array<string>")
    got = {r["metric"]: r["value"] for r in rt.retrieval_metrics(hits, qrels).collect()}
    # query 1: relevant {a, b, missing}; a at rank 2, b at rank 4
    assert got["recall@5"] == pytest.approx((2 / 3 + 0 + 0) / 3)
    assert got["mrr"] == pytest.approx((1 / 2 + 0 + 0) / 3)


def test_dense_search_matches_numpy(spark):
    rng = np.random.default_rng(7)
    cands = rng.normal(size=(40, 6))
    probes = rng.normal(size=(5, 6))
    vec_rows = [(f"d{i:02d}", [float(x) for x in v]) for i, v in enumerate(cands)]
    vec_rows += [("zero", [0.0] * 6), ("null", None), vec_rows[3]]   # odd rows
    vecs = spark.createDataFrame(vec_rows, "paper_id string, embedding array<double>")
    qv = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(probes)],
                               "query_id bigint, embedding array<double>")
    got = rt.dense_search(vecs, qv, k=4).orderBy("query_id", "rank").collect()
    cn = cands / np.linalg.norm(cands, axis=1, keepdims=True)
    for qi, p in enumerate(probes):
        s = cn @ (p / np.linalg.norm(p))
        order = sorted(range(len(s)), key=lambda j: (-s[j], j))[:4]
        rows = [r for r in got if r["query_id"] == qi]
        assert [r["paper_id"] for r in rows] == [f"d{j:02d}" for j in order]
        assert [r["score"] for r in rows] == pytest.approx([s[j] for j in order])


def test_the_evaluation_searches_the_unit_vectors_it_stores(spark, tables, tmp_path):
    from paperlake.plans import search
    found = search.evaluate_retrieval(spark, tables["sf0.001"], f"{tmp_path}/run")
    assert {r.retriever for r in found.collect()} == {"bm25", "dense", "hybrid"}
    units = spark.read.parquet(f"{tmp_path}/run/unit_vectors").collect()
    assert units and all(abs(sum(x * x for x in r.embedding) - 1) < 1e-9 for r in units)


def test_papers_are_shuffled_for_postings_not_their_terms(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x"]), ("a", ["y", "y", "z"]), ("b", ["x"])], "paper_id string, terms array<string>")
    postings = rt.postings_of(docs)
    assert {tuple(r) for r in postings.collect()} == {("x", "a", 3, 2), ("y", "a", 3, 3), ("z", "a", 3, 1), ("x", "b", 1, 1)}
    plan = postings._jdf.queryExecution().sparkPlan().toString() + postings._jdf.queryExecution().executedPlan().toString()
    exchanges = {line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "hashpartitioning(" in line}
    assert exchanges == {"paper_id"}


def test_repeated_candidates_count_once(spark):
    rows = [("a", [1.0, 0.0]), ("a", [1.0, 0.0]), ("a", [1.0, 1.0]), ("b", [1.0, -0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])]
    candidates = spark.createDataFrame(rows, "cand_id string, vec array<double>")
    probes = spark.createDataFrame([(1, [1.0, 0.0])], "probe_id long, vec array<double>")
    found = exact_top_k(probes, candidates, 4).orderBy("rank").collect()
    assert [r.cand_id for r in found] == ["a", "b", "a", "c"]


def test_vectors_stay_in_place_for_thousands_of_queries(spark):
    """More queries than before are sent to the vectors; repeated rows, null and zero vectors and ties count as in a block search."""
    from paperlake.functions.vectors import top_k_of_broadcast
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(60, 3))]
    candidates = spark.createDataFrame(
        [(f"p{i:02d}", v) for i, v in enumerate(vectors)] + [("p00", vectors[0]), ("p00", [2 * x for x in vectors[0]]), ("q", vectors[1]),
                                                             ("none", None), ("zero", [0.0, 0.0, 0.0])],
        "cand_id string, vec array<double>").repartition(4)
    probes = np.concatenate([rng.normal(size=(4998, 3)), vectors[:2]])
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    asked = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(probes)], "probe_id long, vec array<double>")
    found = {}
    for r in top_k_of_broadcast(asked, candidates, 3).orderBy("probe_id", "rank").collect():
        found.setdefault(r.probe_id, []).append((-r.score, r.cand_id))
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, scores in enumerate(np.round(probes @ np.vstack([units, units[1]]).T, 12)):
        expected = sorted(zip(-scores, [f"p{j:02d}" for j in range(60)] + ["q"]))[:3]
        assert [name for _, name in found[i]] == [name for _, name in expected]


def test_only_repeated_papers_are_shuffled_for_postings(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x"]), ("b", ["x"]), ("c", []), (None, ["z"])], "paper_id string, terms array<string>")
    postings = rt.postings_of(docs)
    assert {tuple(r) for r in postings.collect()} == {("x", "a", 3, 2), ("y", "a", 3, 1), ("x", "b", 1, 1), ("z", None, 1, 1)}
    assert "Exchange" not in postings._jdf.queryExecution().executedPlan().toString()
