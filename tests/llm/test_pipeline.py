"""The whole pipeline keeps the document columns and only removes or repeats documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_pipeline_on_the_small_tables(spark, tables):
    docs = spark.read.parquet(tables["sf0.001"] + "/documents.parquet")
    mixed = corpus_pipeline.run(spark, tables["sf0.001"])
    assert mixed.columns == [*docs.columns, "copy"]
    assert not mixed.isEmpty()
    assert mixed.drop("copy").distinct().exceptAll(docs).isEmpty()
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()


def test_decisions_hold_for_rows_not_for_ids(spark, tables, rng):
    """Texts are made up; many rows have no id or share one."""
    folder = tables["sf0.001"]
    passage = next(r.text for r in spark.read.parquet(folder + "/benchmark.parquet").collect() if len(r.text.split()) > 15)
    clean = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(12)]
    ids = [None] * 5 + [7] * 5 + [8, 9]
    near = clean[0] + " more"
    extra = [(None, clean[0]), (7, clean[5]), (None, near), (None, passage), (7, passage)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in [*zip(ids, clean), *extra]], "doc_id long, text string, source string")

    def texts(stage, docs):
        kept = stage(spark, docs, folder)
        assert kept.columns[:3] == docs.columns
        return Counter(r.text for r in kept.collect())

    assert texts(corpus_pipeline.drop_exact_copies, docs) == Counter({*clean, near, passage})
    no_near = texts(corpus_pipeline.drop_near_copies, docs)
    assert sum(no_near.values()) == 13 and set(clean[1:]) | {passage} < set(no_near)
    assert texts(corpus_pipeline.drop_contaminated, docs) == Counter([*clean, clean[0], clean[5], near])
    assert texts(corpus_pipeline.mix, docs) == Counter(r.text for r in docs.collect())


def test_pipeline_without_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{tables['sf0.001']}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
