"""Tables that grow with new papers: the corpus, the search index, stored vectors and alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paperlake.operators import quality
from paperlake.operators.retrieval import source_query_vectors
from paperlake.plans import corpus, inputs, search
from paperlake.sources import search_index
from paperlake.streaming import keyword_alerts

PAPER = ("paper_id string, title string, authors array<string>, abstract string, venue string, year int, "
         "categories array<string>, source string")


def paper(paper_id, title, source, abstract="a"):
    return paper_id, title, ["Ann"], abstract, "", 2020, [], source


def test_landed_papers_replace_only_worse_sources(spark):
    stored = spark.createDataFrame([paper("b", "same source", "acl"), paper("c", "better lands", "arxiv"),
                                    paper("d", "worse lands", "acl"), paper("e", "alone", "other")], PAPER)
    landed = spark.createDataFrame([paper("a", "same source", "acl"), paper("z", "better lands", "s2orc"),
                                    paper("d2", "worse lands", "arxiv"), paper("n2", "new", "arxiv"),
                                    paper("n1", "new", "arxiv"), paper("n1", "new", "arxiv")], PAPER)
    merged = quality.merge_papers(stored, landed)
    assert {r.title: (r.paper_id, r.change) for r in merged.collect()} == {
        "same source": ("b", "kept"), "better lands": ("z", "replaced"), "worse lands": ("d", "kept"),
        "alone": ("e", "kept"), "new": ("n1", "added")}
    again = quality.merge_papers(merged, landed)
    assert {r.change for r in again.collect()} == {"kept"}
    assert again.drop("change").exceptAll(merged.drop("change")).isEmpty() and again.count() == merged.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_corpus_holds_every_valid_title_once(spark, tables, folder, tmp_path):
    table = corpus.update_corpus(spark, tables[folder], str(tmp_path / "out"))
    valid = [quality.filter_valid(df).select("title") for df in (
        inputs.papers(spark, tables[folder]), corpus.unify_sources(spark, tables[folder]))]
    titles = {r.title for df in valid for r in df.collect()}
    assert sorted(r.title for r in table.collect()) == sorted(titles)
    counts = {r.change: r["count"] for r in spark.read.parquet(str(tmp_path / "out" / "changes")).collect()}
    assert sum(counts.values()) == len(titles)


def test_a_grown_index_answers_like_a_whole_one(spark, tables, tmp_path):
    root, index = tables["sf0.001"], str(tmp_path / "index")
    papers, vectors = inputs.papers(spark, root), inputs.minilm(spark, root).select("paper_id", "embedding")
    some = papers.filter("source != 'arxiv'")
    search_index.add_papers(spark, index, some, vectors.join(some, "paper_id", "left_semi"))
    search_index.add_papers(spark, index, papers, vectors)
    before = search_index.states(spark, index)
    search_index.add_papers(spark, index, papers, vectors)  # nothing is new
    assert search_index.states(spark, index) == before and len(before) == 2

    judged = inputs.judgments(spark, root)
    queries = source_query_vectors(search_index.stored_vectors(spark, index), judged)

    def rows(df):
        return sorted((r.query_id, r["rank"], r.paper_id, round(r.combined_score, 9)) for r in df.collect())

    assert rows(search_index.search(spark, index, judged, queries)) == rows(search.hybrid_search(spark, root)) != []


def test_many_small_additions_leave_few_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search_index, "PARTS_OF_A_LEVEL", 2)
    index, whole = str(tmp_path / "index"), str(tmp_path / "whole")
    papers = spark.createDataFrame([(f"p{i}", f"graph number{i}", "graph " * i) for i in range(5)],
                                   "paper_id string, title string, abstract string")
    vectors = spark.createDataFrame([(f"p{i}", [1.0, float(i)]) for i in range(5)], "paper_id string, embedding array<double>")
    for i in range(5):
        one = F.col("paper_id") == f"p{i}"
        search_index.add_papers(spark, index, papers.filter(one), vectors.filter(one))
    search_index.add_papers(spark, whole, papers, vectors)
    states = search_index.states(spark, index)
    levels = [[level for _, level in search_index.parts_of(spark, index, s)] for s in states]
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    queries = spark.createDataFrame([(1, "graph"), (2, "number3")], "query_id long, query string")
    asked = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "query_id long, embedding array<double>")
    answers = [sorted((r.query_id, r["rank"], r.paper_id, round(r.combined_score, 9)) for r in search_index.search(
        spark, folder, queries, asked).collect()) for folder in (index, whole)]
    assert answers[0] == answers[1] != []


def test_a_second_search_builds_nothing(spark, tables, tmp_path):
    index = str(tmp_path / "index")
    first = sorted(map(str, search.answer_search(spark, tables["sf0.001"], index=index).collect()))
    built = search_index.states(spark, index)
    assert sorted(map(str, search.answer_search(spark, tables["sf0.001"], index=index).collect())) == first != []
    assert search_index.states(spark, index) == built and len(built) == 1


def test_alerts_survive_restarts_and_late_rows(spark, tmp_path):
    def entry(entry_id, title, day):
        return entry_id, title, "about graphs", dt.datetime(2020, 1, day)

    schema = "entry_id string, title string, summary string, fetched_at timestamp"
    feed = str(tmp_path / "feed_entries.parquet")
    spark.createDataFrame([("G", ["Neural Nets", "nets", "--", None]), ("H", ["missing"])],
                          "category string, keywords array<string>").write.parquet(str(tmp_path / "taxonomy.parquet"))
    waves = [[entry("x/abs/1v1", "Deep NEURAL-nets", 5), entry("x/abs/1v2", "Deep neural nets", 6), entry("x/abs/2v1", None, 1)],
             [entry("x/abs/1v1", "Nets, neural", 2), entry("x/abs/3v1", "internets", 3)]]
    expected = [{("G", "1", 5, ("Neural Nets", "nets"))}, {("G", "1", 2, ("nets",))}]
    for wave, alerts in zip(waves, expected):
        spark.createDataFrame(wave, schema).write.mode("append").parquet(feed)
        for _ in range(2):  # the second run finds nothing new
            got = keyword_alerts.alert_new_papers(spark, str(tmp_path), str(tmp_path / "out")).collect()
            assert {(r.category, r.base_id, r.alerted_at.day, tuple(r.matched)) for r in got} == alerts and len(got) == 1
