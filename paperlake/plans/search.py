"""Search jobs: the lexical index, the three retrievers over the judged
queries, their evaluation, and the free-text search service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import passages
from ..operators import retrieval as rt
from ..operators import text as tops
from ..functions.vectors import hashing_encoder, unit_vectors
from ..session import cut_lineage, run_folder
from ..sources import search_index, stages
from . import inputs
from .text import split_sentences
from ..functions import text as _tx

TUNING_QUERIES = 20


def _index(spark: SparkSession, root: str) -> DataFrame:
    return rt.bm25_index(tops.search_terms(inputs.papers(spark, root), "full"))


def bm25_index(spark: SparkSession, root: str) -> DataFrame:
    return _index(spark, root)


def _lexical(spark, root, judg, k, index=None):
    return rt.bm25_search(index if index is not None else _index(spark, root), judg, k)


def _dense(spark, root, judg, k, vecs=None):
    vecs = vecs if vecs is not None else inputs.minilm(spark, root)
    return rt.dense_search(vecs, rt.source_query_vectors(vecs, judg), k)


def bm25_search(spark: SparkSession, root: str) -> DataFrame:
    return _lexical(spark, root, inputs.judgments(spark, root), 10)


def dense_search(spark: SparkSession, root: str) -> DataFrame:
    return _dense(spark, root, inputs.judgments(spark, root), 10)


def _hybrid(spark, root, judg, k=10, expand_k=50, weights=(0.3, 0.7), index=None):
    lex = cut_lineage(_lexical(spark, root, judg, expand_k, index))
    dn = cut_lineage(_dense(spark, root, judg, expand_k))
    return rt.hybrid_search(lex, dn, weights, k)


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    return _hybrid(spark, root, inputs.judgments(spark, root))


def search_digest(spark: SparkSession, root: str) -> DataFrame:
    hits = _hybrid(spark, root, inputs.judgments(spark, root))
    return rt.search_digest(hits, inputs.papers(spark, root), inputs.labels(spark, root))


def synthetic_qrels(spark: SparkSession, root: str) -> DataFrame:
    return rt.synthetic_qrels(inputs.papers(spark, root), 50, 42)


def retrieval_metrics(spark: SparkSession, root: str) -> DataFrame:
    judg = inputs.judgments(spark, root)
    return rt.retrieval_metrics(_lexical(spark, root, judg, 20), judg)


def _three_runs(spark, root, judg, weights=(0.3, 0.7), index=None, vecs=None):
    lex50 = cut_lineage(_lexical(spark, root, judg, 50, index))
    dn50 = cut_lineage(_dense(spark, root, judg, 50, vecs))
    lex20 = lex50.filter(F.col("rank") <= 20)
    dn20 = dn50.filter(F.col("rank") <= 20)
    hyb20 = rt.hybrid_search(lex50, dn50, weights, 20)
    return {"bm25": lex20, "dense": dn20, "hybrid": hyb20}


def compare_retrievers(spark: SparkSession, root: str) -> DataFrame:
    judg = inputs.judgments(spark, root)
    return rt.compare_retrievers(_three_runs(spark, root, judg), judg)


def _tuning_split(judg: DataFrame):
    ids = [r[0] for r in judg.select("query_id").orderBy("query_id").limit(TUNING_QUERIES)
           .collect()]
    ids_df = judg.sparkSession.createDataFrame([(i,) for i in ids], "query_id long")
    tune = judg.join(F.broadcast(ids_df), "query_id", "left_semi")
    rest = judg.join(F.broadcast(ids_df), "query_id", "left_anti")
    return tune, rest


def tune_hybrid_weights(spark: SparkSession, root: str) -> DataFrame:
    tune, _ = _tuning_split(inputs.judgments(spark, root))
    lex = cut_lineage(_lexical(spark, root, tune, 50))
    dn = cut_lineage(_dense(spark, root, tune, 50))
    return rt.tune_hybrid_weights(lex, dn, tune)


def evaluate_retrieval(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index the corpus, tune the weights on the 20 smallest query ids, score
    the three retrievers on the other judgments and store everything."""
    out = out or run_folder(spark, "evaluate_retrieval")
    index = stages.load_or_build(spark, f"{out}/bm25_index", lambda: _index(spark, root))
    units = unit_vectors(inputs.minilm(spark, root), "paper_id", "embedding", "embedding")
    units = spark.read.parquet(stages.write_stage(units, out, "unit_vectors"))
    judg = inputs.judgments(spark, root)
    tune, rest = _tuning_split(judg)
    tuning = rt.tune_hybrid_weights(cut_lineage(_lexical(spark, root, tune, 50, index)),
                                    cut_lineage(_dense(spark, root, tune, 50, units)), tune)
    weights = rt.chosen_weights(tuning)
    res = rt.compare_retrievers(_three_runs(spark, root, rest, weights, index, units), rest) \
        .withColumn("bm25_weight", F.lit(float(weights[0])))
    res.write.parquet(f"{out}/evaluation")
    tuning.write.parquet(f"{out}/tuning")
    return spark.read.parquet(f"{out}/evaluation")


def answer_search(spark: SparkSession, root: str, queries: DataFrame | None = None,
                  k: int = 10, index: str | None = None) -> DataFrame:
    """Serve free-text searches: lexical and dense candidates, fused, with
    paper details and summaries.

    ``queries`` is a table of (query_id, query), by default the judged
    queries.  ``index`` is the folder of a saved search index; it is built on
    the first call and later calls only read it.  Texts and queries are
    encoded by the same offline encoder.
    """
    index = index or run_folder(spark, "answer_search")
    papers = inputs.papers(spark, root)
    if search_index.is_empty(spark, index):
        text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
        encoded = hashing_encoder(papers.select("paper_id", text.alias("t")), F.col("t"), "embedding")
        search_index.add_papers(spark, index, papers, encoded.select("paper_id", "embedding"))
    q = queries if queries is not None else inputs.judgments(spark, root).select("query_id", "query")
    q = q.filter(F.col("query").isNotNull())
    asked = hashing_encoder(q, F.col("query"), "embedding").select("query_id", "embedding")
    hits = search_index.search(spark, index, q, asked, k)
    return rt.search_digest(hits, papers, inputs.labels(spark, root))


def find_passages(spark: SparkSession, root: str, encode: passages.Encoder, questions: DataFrame | None = None, k: int = 10,
                  index: str | None = None, batch_size: int = 256) -> DataFrame:
    """The ``k`` sentences closest in meaning to each question, by the caller's own encoder.

    ``questions`` has (query_id, query), by default the judged queries; null
    ones are skipped. ``index`` is the folder of the sentence vectors: they
    are made by the first call, and later calls encode only their questions.
    """
    index = index or run_folder(spark, "find_passages")
    asked = questions if questions is not None else inputs.judgments(spark, root)
    asked = asked.filter("query is not null").select("query_id", passages.encoded(F.col("query"), encode, batch_size).alias("embedding"))
    stored = stages.load_or_build(spark, index, lambda: passages.sentence_vectors(
        split_sentences(spark, root), encode, batch_size=batch_size))
    return passages.nearest_passages(stored, cut_lineage(asked), k)


# Reference SQL (DuckDB, over the tables as views) for the jobs above.


EXACT_COSINE_TOP10_SQL = """
WITH v AS (SELECT DISTINCT paper_id, embedding::DOUBLE[] AS e FROM paper_vectors
           WHERE method = 'minilm' AND embedding IS NOT NULL),
c AS (SELECT paper_id, e, sqrt(list_dot_product(e, e)) AS nrm FROM v),
c2 AS (SELECT * FROM c WHERE nrm > 0),
q AS (SELECT j.query_id, min(p.embedding)::DOUBLE[] AS qe FROM judgments j
      JOIN paper_vectors p ON p.paper_id = j.source_paper
      WHERE p.method = 'minilm' AND p.embedding IS NOT NULL GROUP BY j.query_id),
q2 AS (SELECT query_id, qe, sqrt(list_dot_product(qe, qe)) AS qn FROM q),
s AS (SELECT query_id, paper_id,
             list_dot_product(list_transform(qe, lambda x: x / qn), list_transform(e, lambda x: x / nrm))
               AS score
      FROM q2, c2 WHERE qn > 0)
SELECT query_id, rank, paper_id, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC,
                                paper_id))::INTEGER AS rank FROM s) WHERE rank <= 10
"""

SYNTHETIC_JUDGMENTS_SQL = f"""
WITH s AS (SELECT paper_id, title, source FROM paper_corpus
           ORDER BY md5('42:' || paper_id), paper_id LIMIT 50),
f AS (SELECT source, list(paper_id ORDER BY paper_id) AS ids FROM (
        SELECT source, paper_id, row_number() OVER (PARTITION BY source ORDER BY paper_id) AS rn
        FROM paper_corpus) WHERE rn <= 5 GROUP BY source)
SELECT (row_number() OVER (ORDER BY md5('42:' || s.paper_id), s.paper_id) - 1)::BIGINT
         AS query_id,
  array_to_string(list_filter(string_split_regex(lower(coalesce(s.title, '')), '{_tx.WS}+'),
                              lambda x: length(x) > 0)[1:5], ' ') AS query,
  s.paper_id AS source_paper,
  [s.paper_id] || list_filter(coalesce(f.ids, []), lambda x: x <> s.paper_id) AS relevant
FROM s LEFT JOIN f USING (source)
"""
