"""Saved topic models place new papers as they place stored ones."""

from __future__ import annotations

import random

import numpy as np

from paperlake.plans import topics


def test_vectors_are_not_shuffled_to_place_outliers(spark):
    from paperlake.operators import topics as tp
    vectors = spark.createDataFrame([("a", "minilm", [1.0, 0.0]), ("b", "minilm", [0.0, 1.0]), ("c", "minilm", [0.2, 0.9]), ("d", "minilm", [0.0, 0.0])],
                                    "paper_id string, method string, embedding array<float>")
    topics = spark.createDataFrame([("a", 0), ("b", 1), ("c", -1), ("d", -1)], "paper_id string, topic int")
    assert {tuple(r) for r in tp.reassign_outliers(vectors, topics).collect()} == {
        ("a", 0, False), ("b", 1, False), ("c", 1, True), ("d", -1, True)}
    near = tp.nearest_centre(tp.topic_centres(vectors, topics), vectors)
    assert "Exchange hashpartitioning" not in near._jdf.queryExecution().executedPlan().toString()

    repeated = vectors.unionByName(spark.createDataFrame([("a", "minilm", [0.5, 0.5])], vectors.schema))
    assert [tuple(r.vec) for r in tp.paper_vectors(repeated).filter("paper_id = 'a'").collect()] == [(0.5, 0.5)]
