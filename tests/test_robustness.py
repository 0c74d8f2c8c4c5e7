"""Jobs keep every row: multi-file tables, failing models, rare classes and odd words."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paperlake.functions.porter import porter_stem
from paperlake.operators import  quality, retrieval, text, topics
from paperlake.plans import corpus
from paperlake.session import has_table
from paperlake.streaming.feed_upsert import upsert_feed_stream


def test_feed_upsert_is_the_same_for_one_file_and_many(spark, tables, tmp_path):
    source = os.path.join(tables["sf0.001"], "feed_entries.parquet")
    spark.read.parquet(source).repartition(5).write.parquet(str(tmp_path / "feed_entries.parquet"))
    one = upsert_feed_stream(spark, tables["sf0.001"]).drop("n_rows")
    many = upsert_feed_stream(spark, str(tmp_path)).drop("n_rows")
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_unreadable_table_raises_and_missing_one_does_not(spark, tmp_path):
    assert not has_table(spark, str(tmp_path), "documents")
    (tmp_path / "documents.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        has_table(spark, str(tmp_path), "documents")


def test_papers_without_vocabulary_are_zero_vectors(spark):
    docs = spark.createDataFrame([("a", "solo"), ("b", "other")], "paper_id string, processed_text string")
    rows = topics.tfidf_vectors(docs, min_df=2).collect()
    assert sorted(r.paper_id for r in rows) == ["a", "b"]
    assert all(not r.features.toArray().any() for r in rows)


def test_map_has_one_point_per_paper(spark):
    vectors = spark.createDataFrame(
        [(f"p{i}", "minilm", [float(i), 1.0, float(i * i)]) for i in range(6)] + [("p0", "minilm", [9.0, 9.0, 9.0])],
        "paper_id string, method string, embedding array<float>")
    labels = spark.createDataFrame([("p1", "NLP")], "paper_id string, category string")
    rows = topics.project_2d(vectors, labels).collect()
    assert sorted(r.paper_id for r in rows) == [f"p{i}" for i in range(6)]


def test_short_words_are_stemmed():
    assert [porter_stem(w) for w in ("us", "is", "s", "a", "by")] == ["u", "i", "s", "a", "by"]


def test_drift_flags_only_changed_vectors(spark, tables):
    assert not any(r.drifted for r in corpus.embedding_drift(spark, tables["sf0.001"], n=5).collect())
    old = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.0])], "paper_id string, embedding array<float>")
    new = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "paper_id string, embedding array<float>")
    assert {r.paper_id: r.drifted for r in quality.embedding_drift(old, new).collect()} == {"a": False, "b": True}


def test_a_lexicon_of_suffixes_gives_the_suffix_rule(spark):
    from paperlake.functions.text import suffix_lemma
    docs = spark.createDataFrame([("a", ["Walking", "sing", "used", "used", "x"]), ("b", [])], "paper_id string, tokens array<string>")
    joined = text.lemmatize(docs, text.suffix_lexicon(docs)).select("paper_id", "lemmas")
    assert sorted(joined.collect()) == sorted(docs.select("paper_id", F.transform("tokens", suffix_lemma)).collect())


def test_languages_of_held_out_texts(spark, tables):
    docs = spark.read.parquet(os.path.join(tables["sf0.01"], "documents.parquet")).filter("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    found = text.detect_language(docs.filter(held_out), text.language_profiles(docs.filter(~held_out)), col="text")
    right, n = found.agg(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert right / n > 0.95
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_search_leaves_vectors_in_place_and_breaks_ties_by_id(spark):
    vectors = spark.createDataFrame([("b", [1.0, 2.0]), ("a", [2.0, 4.0]), ("a", [2.0, 4.0]), ("c", [0.0, 0.0]), ("d", None),
                                     ("e", [2.0, -1.0])], "paper_id string, embedding array<float>")
    queries = spark.createDataFrame([(1, [3.0, 6.0])], "query_id long, embedding array<float>")
    hits = retrieval.dense_search(vectors, queries, k=3).orderBy("rank").collect()
    assert [(r.rank, r.paper_id, round(r.score, 6)) for r in hits] == [(1, "a", 1.0), (2, "b", 1.0), (3, "e", 0.0)]


def test_audit_accounts_for_every_record(spark, tables, tmp_path):
    audit = {(r.source, r.outcome): r.n for r in corpus.audit_build(spark, tables["sf0.01"], str(tmp_path)).collect()}
    unified, complete, dropped = (spark.read.parquet(str(tmp_path / t)) for t in ("unified", "complete", "quarantine"))
    assert sum(audit.values()) == unified.count() == complete.count() + dropped.count()
    assert sum(n for (_, outcome), n in audit.items() if outcome == "kept") == complete.count()
    titles = {r.title for r in complete.select("title").collect()}
    expected = Counter()
    for r in unified.collect():
        rule = ("short_title" if len(r.title or "") <= 10 else "short_abstract" if len(r.abstract or "") < 50
                else "no_authors" if not r.authors else "bad_year" if not 1990 <= (r.year or 0) <= 2025 else "valid")
        assert rule != "valid" or r.title in titles
        expected[r.source, rule] += 1
    rules = {k: n for k, n in expected.items() if k[1] != "valid"}
    assert rules == {k: n for k, n in audit.items() if k[1] not in ("kept", "duplicate")}


def test_a_fitting_topic_model_has_low_perplexity(spark):
    docs = spark.createDataFrame([(f"p{i}", (["cat", "dog"] if i % 2 else ["bond", "loan"]) * 10) for i in range(40)],
                                 "paper_id string, tokens array<string>")
    _, _, model, vocabulary = topics.lda_topics(docs, k=2, passes=20, words=2, no_above=1.0)
    value = {r.metric: r.value for r in topics.topic_model_fit(docs, model, vocabulary).collect()}
    assert 1.5 < value["perplexity"] < 4.5 and value["log_likelihood"] < 0
