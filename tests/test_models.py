"""Model-backed operators recover planted structure in small built tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from paperlake.operators import topics as tp


def blobs(rng, centres, per, spread):
    rows = []
    for c, centre in enumerate(centres):
        for i in range(per):
            rows.append((f"c{c}_{i:03d}", c, centre + rng.normal(scale=spread, size=len(centre))))
    return rows


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(1)
    centres = [np.array([10.0, 0, 0]), np.array([0, 10.0, 0]), np.array([0, 0, 10.0])]
    rows = blobs(rng, centres, 20, 0.3)
    df = spark.createDataFrame([(pid, Vectors.dense(v.tolist())) for pid, _, v in rows],
                               ["paper_id", "features"])
    assign, _ = tp.kmeans_clusters(df, k=3, restarts=3, seed=42)
    got = {r["paper_id"]: r["cluster"] for r in assign.collect()}
    for c in range(3):
        members = {got[pid] for pid, cc, _ in rows if cc == c}
        assert len(members) == 1
    assert len(set(got.values())) == 3


def test_density_topics_find_blobs_and_noise(spark):
    rng = np.random.default_rng(2)
    dim = 8
    centres = [np.eye(dim)[0] * 5, np.eye(dim)[1] * 5]
    rows = blobs(rng, centres, 30, 0.05)
    noise = [(f"n{i}", -1, rng.normal(size=dim)) for i in range(4)]
    noise = [(pid, c, v if v @ centres[0] < 0 and v @ centres[1] < 0 else -np.abs(v))
             for pid, c, v in noise]
    data = [(pid, "minilm", [float(x) for x in v]) for pid, _, v in rows + noise]
    data += [("nullvec", "minilm", None), ("other", "word2vec", [1.0] * dim)]
    vecs = spark.createDataFrame(data, "paper_id string, method string, embedding array<float>")
    got = {r["paper_id"]: r["topic"] for r in tp.density_topics(vecs, min_topic_size=25).collect()}
    topics = []
    for c in range(2):
        labels = [got[pid] for pid, cc, _ in rows if cc == c]
        found = set(labels) - {-1}
        # one topic per blob; outer points beyond eps of every core point may be noise
        assert len(found) == 1 and labels.count(-1) <= len(labels) // 3
        topics.append(found.pop())
    assert topics[0] != topics[1]
    assert {got[pid] for pid, _, _ in noise} == {-1}
    assert "nullvec" not in got and "other" not in got


def test_dominant_topic_edge_rows(spark):
    dist = spark.createDataFrame([("a", [0.1, 0.7, 0.2]), ("b", [0.5, 0.5]), ("c", None),
                                  ("d", []), ("e", [0.0, 0.0])],
                                 "paper_id string, distribution array<double>")
    got = {r["paper_id"]: r["topic"] for r in tp.dominant_topic(dist).collect()}
    assert got == {"a": 1, "b": 0, "c": -1, "d": -1, "e": -1}


def test_nearest_neighbours_without_any_candidate(spark):
    from paperlake.functions.vectors import exact_top_k
    one = spark.createDataFrame([("a", [1.0, 0.0])], "id string, vec array<double>")
    assert exact_top_k(one.withColumnRenamed("id", "probe_id"), one.withColumnRenamed("id", "cand_id"), 1,
                       exclude_self=True).count() == 0


def test_density_topics_match_a_single_machine_version(spark, tables):
    """DBSCAN over all pairs in NumPy finds the same groups among the stored topic vectors."""
    stored = spark.read.parquet(f"{tables['sf0.01']}/topic_vectors.parquet").withColumn("method", F.lit("minilm"))
    got = {r.paper_id: r.topic for r in tp.density_topics(stored, min_topic_size=20).collect()}
    vectors = {r.paper_id: r.embedding for r in stored.filter("embedding is not null").collect()}
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    far = 1.0 - x @ x.T
    np.fill_diagonal(far, np.inf)
    reach = np.sort(far, axis=1)[:, 4]
    eps = np.sort(reach)[math.ceil(len(ids) * 0.5) - 1]
    core, group = reach <= eps, {}
    for start in np.flatnonzero(core):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in group:
                group[i] = start
                todo += [j for j in np.flatnonzero(core & (far[i] <= eps)) if j not in group]
    for i in np.flatnonzero(~core):
        j = np.where(core, far[i], np.inf).argmin()
        if far[i, j] <= eps:
            group[i] = group[j]
    size = Counter(group.values())
    want = {ids[i]: group[i] if size.get(group.get(i), 0) >= 20 else -1 for i in range(len(ids)) if i in group}
    want |= {name: -1 for name in ids if name not in want}
    assert set(got) == set(want) and len(set(want.values())) > 1
    assert len(set(got.values())) == len(set(want.values())) == len({(got[i], want[i]) for i in ids})


def test_a_saved_density_model_places_papers_as_the_search_did(spark, tables, tmp_path):
    stored = spark.read.parquet(f"{tables['sf0.01']}/topic_vectors.parquet").withColumn("method", F.lit("minilm"))
    found = tp.density_topics(stored, min_topic_size=10, model=f"{tmp_path}/model").collect()
    assert len({r.topic for r in found}) > 1
    model = spark.read.parquet(f"{tmp_path}/model")
    assert sorted(tp.place_by_density(model, stored).collect()) == sorted(found)
    some = stored.filter("paper_id < 'topic_2'")
    expected = sorted(r for r in found if r.paper_id < "topic_2")
    assert expected and sorted(tp.place_by_density(model, some).collect()) == expected
    assert {r.topic for r in tp.place_by_density(model.limit(0), some).collect()} == {-1}
