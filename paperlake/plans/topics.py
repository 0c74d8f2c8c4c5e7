"""Topic jobs: TF-IDF and k-means, LDA, coherence, embedding-density topics,
topic descriptions, merging and the 2-D corpus map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import topics as tp
from ..session import cut_lineage, run_folder
from ..sources import stages, topic_models
from . import inputs
from ..functions import sql_text as _sq


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tp.tfidf(inputs.processed(spark, root))


def _kmeans(spark, root, proc=None):
    proc = proc if proc is not None else cut_lineage(inputs.processed(spark, root))
    return tp.kmeans_clusters(cut_lineage(tp.tfidf_vectors(proc)), 10, 10, 42)


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    return _kmeans(spark, root)[0]


def cluster_top_terms(spark: SparkSession, root: str) -> DataFrame:
    proc = cut_lineage(inputs.processed(spark, root))
    clusters, _ = _kmeans(spark, root, proc)
    return tp.cluster_top_terms(tp.tfidf(proc), cut_lineage(clusters), 10)


def bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    return tp.bag_of_words(inputs.processed(spark, root))


def lda_topics(spark: SparkSession, root: str) -> DataFrame:
    return tp.lda_topics(cut_lineage(inputs.processed(spark, root)), k=10, passes=10, words=8)[0]


def score_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-word likelihood bound and perplexity of the ten-topic model."""
    processed = cut_lineage(inputs.processed(spark, root))
    _, _, model, vocabulary = tp.lda_topics(processed, k=10, passes=10, words=8)
    return tp.topic_model_fit(processed, model, vocabulary)


def _lda_assignments(spark, root, proc=None):
    proc = proc if proc is not None else cut_lineage(inputs.processed(spark, root))
    words, dist, model, vocab = tp.lda_topics(proc, k=10, passes=10, words=20)
    return words, tp.dominant_topic(dist), model


def dominant_topic(spark: SparkSession, root: str) -> DataFrame:
    return _lda_assignments(spark, root)[1]


def topic_coherence(spark: SparkSession, root: str) -> DataFrame:
    proc = cut_lineage(inputs.processed(spark, root))
    words, _, _ = _lda_assignments(spark, root, proc)
    return tp.topic_coherence(cut_lineage(words), proc, 110)


def select_topic_count(spark: SparkSession, root: str) -> DataFrame:
    return tp.select_topic_count(cut_lineage(inputs.processed(spark, root)))


def density_topics(spark: SparkSession, root: str) -> DataFrame:
    return tp.density_topics(inputs.vectors(spark, root), min_topic_size=25)


def _reassigned(spark, root):
    vecs = inputs.vectors(spark, root)
    dens = cut_lineage(tp.density_topics(vecs, min_topic_size=25))
    return cut_lineage(tp.reassign_outliers(vecs, dens))


def reassign_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _reassigned(spark, root)


def class_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tp.class_tfidf(inputs.processed(spark, root), _reassigned(spark, root), 10)


def merge_topics(spark: SparkSession, root: str) -> DataFrame:
    w = tp.class_tfidf_weights(inputs.processed(spark, root), _reassigned(spark, root))
    return tp.merge_topics(cut_lineage(w), (0.1, 0.2, 0.3))


def project_2d(spark: SparkSession, root: str) -> DataFrame:
    return tp.project_2d(inputs.vectors(spark, root), inputs.labels(spark, root))


def topic_model_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One assignment row per prepared paper: teacher category, k-means
    cluster, LDA topic and density topic; models, topic words and coherence
    are saved beside the assignment table."""
    from ..operators.retrieval import smallest_label
    from .text import prepare_corpus
    out = out or run_folder(spark, "topic_model_corpus")
    proc = prepare_corpus(spark, root, f"{out}/prepared")
    clusters, km = _kmeans(spark, root, proc)
    words, lda_topic, lda = _lda_assignments(spark, root, proc)
    vecs = inputs.vectors(spark, root)
    dens = cut_lineage(tp.density_topics(vecs, min_topic_size=25, model=f"{out}/models/density"))
    dens = tp.reassign_outliers(vecs, dens)
    km.write().save(f"{out}/models/kmeans")
    if lda is not None:
        lda.write().save(f"{out}/models/lda")
    words.write.parquet(f"{out}/topic_words")
    tp.topic_coherence(words, proc).write.parquet(f"{out}/coherence")
    tp.class_tfidf(proc, dens).write.parquet(f"{out}/density_topic_words")
    table = proc.select("paper_id") \
        .join(smallest_label(inputs.labels(spark, root)), "paper_id", "left") \
        .join(clusters.withColumnRenamed("cluster", "kmeans_cluster"), "paper_id", "left") \
        .join(lda_topic.select("paper_id", F.col("topic").alias("lda_topic")), "paper_id", "left") \
        .join(dens.select("paper_id", F.col("topic").alias("density_topic")), "paper_id", "left") \
        .select("paper_id", "category", "kmeans_cluster",
                F.coalesce("lda_topic", F.lit(-1)).cast("int").alias("lda_topic"),
                F.coalesce("density_topic", F.lit(-1)).cast("int").alias("density_topic"))
    path = stages.write_stage(table, out, "topics")
    return spark.read.parquet(path)


def place_new_papers(spark: SparkSession, stored: DataFrame, arrivals: DataFrame, vectors: DataFrame,
                     out: str | None = None) -> DataFrame:
    """Place ``arrivals`` by topic models that know only the ``stored`` papers.

    Both are processed papers. The models go to ``models`` under ``out`` and
    are read back for placing; ``assignments`` holds a row for each paper.
    Later arrivals can be placed by ``topic_models.place_papers`` alone.
    """
    out = out or run_folder(spark, "place_new_papers")
    topic_models.fit_topic_models(stored, vectors, f"{out}/models")
    placed = [topic_models.place_papers(spark, f"{out}/models", papers, vectors).withColumn("arrived", F.lit(arrived))
              for papers, arrived in ((stored, False), (arrivals, True))]
    table = placed[0].unionByName(placed[1]).select("paper_id", "arrived", "cluster", "lda_topic", "density_topic", "found")
    return spark.read.parquet(stages.write_stage(table, out, "assignments"))


# Reference SQL (DuckDB, over the tables as views) for the jobs above.


PRUNED_BAG_OF_WORDS_SQL = f"""
WITH p AS (SELECT paper_id, {_sq.processed_tokens('abstract')} AS tokens FROM paper_corpus),
t AS (SELECT paper_id, unnest(tokens) AS term FROM p),
df AS (SELECT term, count(DISTINCT paper_id) AS df FROM t GROUP BY term),
keep AS (SELECT term FROM df WHERE df >= 5 AND df <= 0.5 * (SELECT count(*) FROM p)
         ORDER BY df DESC, term LIMIT 100000)
SELECT paper_id, term, count(*)::INTEGER AS count FROM t WHERE term IN (SELECT term FROM keep)
GROUP BY paper_id, term
"""

UNIT_TFIDF_SQL = f"""
WITH p AS (SELECT paper_id, regexp_extract_all(array_to_string(
             {_sq.processed_tokens('abstract')}, ' '), '[A-Za-z0-9_]{{2,}}') AS toks
           FROM paper_corpus),
terms AS (SELECT paper_id, toks || CASE WHEN len(toks) >= 2 THEN list_transform(
            range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) ELSE [] END AS terms FROM p),
tf AS (SELECT paper_id, term, count(*) AS tf FROM (SELECT paper_id, unnest(terms) AS term
       FROM terms) GROUP BY paper_id, term),
n AS (SELECT count(*) AS n FROM p),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
vocab AS (SELECT term, ln((1.0 + n) / (1.0 + df)) + 1.0 AS idf FROM st, n
          WHERE df >= 2 AND df <= 0.95 * n ORDER BY total DESC, term LIMIT 5000),
w AS (SELECT paper_id, term, tf * idf AS raw FROM tf JOIN vocab USING (term))
SELECT paper_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY paper_id)) AS weight FROM w
"""
