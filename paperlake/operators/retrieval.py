"""Lexical, dense and hybrid retrieval over tables of queries, and its evaluation.

Every search takes a table of queries and answers all of them in one job.
Blocks of queries meet blocks of the corpus (postings or vectors), and only the
best hits of each block leave a task.  The vectors of a few thousand queries are
broadcast, and the corpus is then scanned where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tx
from ..functions.ranking import by_repeats, seeded_hash, top_n
from ..functions.vectors import best_of_scores, exact_top_k, nonzero_vectors, top_k_of_broadcast, unit_vectors, usable_vectors
from ..session import checked_broadcast, cut_lineage, fresh_table
from .quality import sample_exact
from .text import analyze

K1 = 1.5
B = 0.75
# Scores are compared after rounding to this many decimals, so that the order
# in which partial sums are added can never flip a tie.
TIE_DECIMALS = 9
# Postings and query terms of a block; both travel once for each block of the other side.
MOST_POSTINGS = 2_000_000
MOST_QUERY_TERMS = 500_000
_QUERIES_AT_ONCE = 256


def _score_order(score: str, id_col: str) -> list[Column]:
    return [F.round(F.col(score), TIE_DECIMALS).desc(), F.col(id_col).asc()]


def postings_of(docs: DataFrame, terms: str = "terms", id_col: str = "paper_id") -> DataFrame:
    """(term, paper_id, dl, tf): how often each term stands in a paper of ``dl`` terms."""
    d = docs.select(F.col(id_col).alias("paper_id"), F.size(terms).cast("int").alias("dl"), F.col(terms).alias("_terms"))
    types = T.StructType([T.StructField("term", T.StringType()), d.schema["paper_id"], d.schema["dl"], T.StructField("tf", T.IntegerType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.table({"row": pc.list_parent_indices(batch["_terms"]), "term": pc.list_flatten(batch["_terms"])})
            counted = words.group_by(["row", "term"]).aggregate([([], "count_all")]).combine_chunks()
            papers = pa.table({"paper_id": batch["paper_id"], "dl": batch["dl"]}).take(counted["row"])
            yield from pa.table({"term": counted["term"], "paper_id": papers["paper_id"], "dl": papers["dl"],
                                 "tf": counted["count_all"].cast(pa.int32())}).to_batches()

    # A paper's terms are counted where it lies; only rows that share an id and a length have counts to add up.
    alone, repeated = by_repeats(d, "paper_id")
    postings = alone.mapInArrow(count, types)
    if repeated is None:
        return postings
    added = repeated.mapInArrow(count, types).repartition("paper_id").groupBy("term", "paper_id", "dl").agg(F.sum("tf").cast("int").alias("tf"))
    return postings.unionByName(added)


def term_weights(frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Adds ``idf`` to (term, df); a negative one becomes 0.25 times the mean over all terms."""
    raw = cut_lineage(frequencies.withColumn("raw", F.log((F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))))
    mean_raw = raw.agg(F.avg("raw")).first()[0] or 0.0
    return raw.withColumn("idf", F.when(F.col("raw") < 0, F.lit(0.25 * mean_raw)).otherwise(F.col("raw"))).drop("raw")


def bm25_index(docs: DataFrame, terms: str = "terms", id_col: str = "paper_id") -> DataFrame:
    """Postings with BM25 statistics: (term, paper_id, tf, dl, df, idf, avgdl).

    N counts every document, empty ones included.  A negative idf is replaced
    by 0.25 times the mean raw idf over all distinct terms.
    """
    # Terms are stored once, as statistics and postings both need them and the analyser (stemming) is slow.
    # So are postings: document frequencies and the index would each shuffle all terms for them.
    d = fresh_table(docs.select(F.col(id_col).alias("paper_id"), F.col(terms).alias("_t")))
    stats = d.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_t")).alias("avgdl")).first()
    n_docs, avgdl = int(stats["n"]), float(stats["avgdl"] or 0.0)
    postings = fresh_table(postings_of(d, "_t"))
    dfs = term_weights(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")), n_docs)
    idx = postings.join(checked_broadcast(dfs, 5_000_000), "term")
    return idx.select("term", "paper_id", "tf", "dl", F.col("df").cast("long"), "idf",
                      F.lit(avgdl).alias("avgdl"))


def bm25_search(index: DataFrame, queries: DataFrame, k: int = 10, mode: str = "full",
                k1: float = K1, b: float = B, query_col: str = "query") -> DataFrame:
    """Okapi BM25 top ``k`` per query: (query_id, rank, paper_id, score).

    A repeated query term counts each time; unknown terms add nothing; only
    papers holding a query term are ranked; ties go to the smaller paper_id.
    """
    q = queries.filter(F.col(query_col).isNotNull()).select(
        "query_id", F.explode(analyze(F.col(query_col), mode)).alias("term"))
    q = fresh_table(q.groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("qtf")))
    tf, dl = F.col("tf"), F.col("dl")
    weight = F.col("idf") * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / F.col("avgdl")))
    asked = checked_broadcast(q.select("term").distinct(), 1_000_000)
    weights = fresh_table(index.join(asked, "term", "left_semi").select("term", "paper_id", weight.alias("weight")))
    ranked = top_n(_block_hits(weights, q, k), ["query_id"], _score_order("score", "paper_id"), k)
    return ranked.select("query_id", F.col("rank").cast("int"), "paper_id", "score")


def _block_hits(weights: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, paper_id, score): the ``k`` best papers of each query in each block of papers.

    ``weights (term, paper_id, weight)`` and ``queries (query_id, term, qtf)``.
    A query matches a share of all papers, so no row is made for a match:
    scores are added up inside a task, for some hundred queries at a time.
    """
    n = weights.count()
    paper_blocks = -(-n // min(MOST_POSTINGS, max(100_000, -(-n // 16)))) or 1
    query_blocks = -(-queries.count() // MOST_QUERY_TERMS) or 1
    held = weights.withColumn("papers", F.pmod(F.xxhash64("paper_id"), F.lit(paper_blocks))).withColumn(
        "queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = queries.withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn(
        "papers", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(paper_blocks - 1).cast("long"))))
    types = T.StructType([queries.schema["query_id"], weights.schema["paper_id"], T.StructField("score", T.DoubleType())])

    def score(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        terms, words = pd.factorize(block["term"])
        some = some.assign(term=pd.Index(words).get_indexer(some["term"])).query("term >= 0").sort_values(["query_id", "term"])
        papers, names = pd.factorize(block["paper_id"], sort=True)
        query, ids = pd.factorize(some["query_id"], use_na_sentinel=False)
        found = [pd.DataFrame({"query_id": ids[:0], "paper_id": names[:0], "score": np.empty(0)})]
        if not len(some):
            return found[0]
        # One posting for each term and paper, those of a term side by side.
        place, posting = np.unique(terms * len(names) + papers, return_inverse=True)
        weight = np.bincount(posting, block["weight"])
        papers, first = place % len(names), np.searchsorted(place, np.arange(len(words) + 1) * len(names))
        term, times = some["term"].to_numpy(), some["qtf"].to_numpy()
        for start in range(0, len(ids), _QUERIES_AT_ONCE):
            scores = np.zeros((min(_QUERIES_AT_ONCE, len(ids) - start), len(names)))
            matched = np.zeros(scores.shape, bool)
            for i in range(*np.searchsorted(query, [start, start + _QUERIES_AT_ONCE])):
                of_term = slice(first[term[i]], first[term[i] + 1])
                scores[query[i] - start, papers[of_term]] += times[i] * weight[of_term]
                matched[query[i] - start, papers[of_term]] = True
            scores[~matched] = -np.inf
            rows, columns, _ = best_of_scores(scores, k, TIE_DECIMALS)
            found.append(pd.DataFrame({"query_id": ids[rows + start], "paper_id": names[columns], "score": scores[rows, columns]}))
        return pd.concat(found[1:])

    return asked.groupBy("papers", "queries").cogroup(held.groupBy("papers", "queries")).applyInPandas(score, types)


def dense_search(vectors: DataFrame, query_vectors: DataFrame, k: int = 10,
                 id_col: str = "paper_id", vec_col: str = "embedding") -> DataFrame:
    """Exact cosine top ``k`` per query: (query_id, rank, paper_id, score).

    A few thousand queries go to the vectors; only more than that are dealt
    out in blocks together with them.
    """
    probes = unit_vectors(query_vectors, "query_id", vec_col).withColumnRenamed(
        "query_id", "probe_id")
    hits = top_k_of_broadcast(probes, vectors.select(F.col(id_col).alias("cand_id"), F.col(vec_col).alias("vec")), k)
    if hits is None:
        probes = usable_vectors(query_vectors, "query_id", vec_col).withColumnRenamed("query_id", "probe_id")
        cands = nonzero_vectors(vectors, id_col, vec_col).withColumnRenamed(id_col, "cand_id")
        hits = exact_top_k(probes, cands, k)
    return hits.select(F.col("probe_id").alias("query_id"), F.col("rank").cast("int"),
                       F.col("cand_id").alias(id_col), "score")


def source_query_vectors(vectors: DataFrame, judgments: DataFrame,
                         vec_col: str = "embedding") -> DataFrame:
    """Stand-in query vectors: each judgment's source paper's stored vector."""
    asked = checked_broadcast(judgments.select(F.col("source_paper").alias("paper_id")).distinct(), 1_000_000)
    v = vectors.filter(F.col(vec_col).isNotNull()).join(asked, "paper_id", "left_semi").groupBy("paper_id").agg(
        F.min(vec_col).alias(vec_col))
    return judgments.select("query_id", F.col("source_paper").alias("paper_id")) \
        .join(v, "paper_id").select("query_id", vec_col)


def _max_normalised(hits: DataFrame, out: str) -> DataFrame:
    w = Window.partitionBy("query_id")
    mx = F.max("score").over(w)
    return hits.select("query_id", "paper_id",
                       F.when(mx > 0, F.col("score") / mx).otherwise(F.lit(0.0)).alias(out))


def fusion_candidates(lexical: DataFrame, dense: DataFrame) -> DataFrame:
    """(query_id, paper_id, bm25_score, semantic_score): both candidate lists,
    each side divided by its per-query maximum, a missing side scoring 0."""
    lx = _max_normalised(lexical, "bm25_score")
    dn = _max_normalised(dense, "semantic_score")
    return lx.join(dn, ["query_id", "paper_id"], "full_outer").fillna(
        0.0, subset=["bm25_score", "semantic_score"])


def hybrid_search(lexical: DataFrame, dense: DataFrame, weights=(0.3, 0.7),
                  k: int = 10) -> DataFrame:
    """Weighted sum of max-normalised lexical and dense scores, top ``k``.

    ``lexical`` and ``dense`` are ranked hit lists (query_id, paper_id,
    score), typically the top 50 of each side.
    """
    wl, wd = weights
    cand = fusion_candidates(lexical, dense).withColumn(
        "combined_score", wl * F.col("bm25_score") + wd * F.col("semantic_score"))
    ranked = top_n(cand, ["query_id"], _score_order("combined_score", "paper_id"), k)
    return ranked.select("query_id", F.col("rank").cast("int"), "paper_id", "combined_score",
                         "bm25_score", "semantic_score")


def smallest_label(labels: DataFrame) -> DataFrame:
    """(paper_id, category): the smallest non-null label of each paper."""
    return labels.filter(F.col("category").isNotNull()).groupBy("paper_id").agg(
        F.min("category").alias("category"))


def search_digest(hits: DataFrame, papers: DataFrame, labels: DataFrame) -> DataFrame:
    """Hits with paper details, display text and a lead summary."""
    from .summarize import lead_summary_expr
    h = checked_broadcast(cut_lineage(hits))
    j = h.join(papers.select("paper_id", "title", "authors", "abstract", "year", "venue"),
               "paper_id").join(smallest_label(labels), "paper_id", "left")
    return j.select(
        "query_id", "rank", "paper_id", "title", "authors", "year", "venue", "category",
        "combined_score", "bm25_score", "semantic_score",
        F.substring("title", 1, 80).alias("title_short"),
        F.when(F.length("abstract") > 500,
               F.concat(F.substring("abstract", 1, 500), F.lit("...")))
        .otherwise(F.col("abstract")).alias("abstract_short"),
        lead_summary_expr(F.col("abstract")).alias("summary"))


def synthetic_qrels(papers: DataFrame, n: int = 50, seed=42) -> DataFrame:
    """Judgments from the corpus: for each of min(n, N) sampled papers, the
    first five lowercased title words as the query, and as relevant that paper
    followed by the five papers of its source with the smallest ids."""
    sample = sample_exact(papers.select("paper_id", "title", "source"), n, seed)
    words = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), f"{tx.WS}+"),
                     lambda x: F.length(x) > 0)
    firsts = top_n(papers.select("paper_id", "source"), ["source"], [F.col("paper_id")], 5)
    per_src = firsts.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("rank", "paper_id"))).alias("_f"))
    q = sample.join(per_src, "source", "left").select(
        F.array_join(F.slice(words, 1, 5), " ").alias("query"),
        F.col("paper_id").alias("source_paper"),
        F.array_distinct(F.concat(F.array("paper_id"), F.coalesce(
            F.transform("_f", lambda x: x["paper_id"]), F.array().cast("array<string>"))))
        .alias("relevant"))
    w = Window.orderBy(seeded_hash(seed, "source_paper"), "source_paper")
    return q.withColumn("query_id", (F.row_number().over(w) - 1).cast("long")).select(
        "query_id", "query", "source_paper", "relevant")


def per_query_metrics(hits: DataFrame, qrels: DataFrame, ks=(5, 10, 20)) -> DataFrame:
    """Recall at each k and reciprocal rank (within max(ks)) per judgment row."""
    depth = max(ks)
    rel = qrels.select("query_id", F.explode(F.array_distinct("relevant")).alias("paper_id")) \
        .filter(F.col("paper_id").isNotNull()).distinct()
    found = hits.filter(F.col("rank") <= depth).select("query_id", "paper_id", "rank") \
        .join(rel, ["query_id", "paper_id"])
    per = found.groupBy("query_id").agg(
        *[F.count_if(F.col("rank") <= k).alias(f"h{k}") for k in ks],
        F.min("rank").alias("first"))
    base = qrels.select("query_id", F.size(F.filter(F.array_distinct("relevant"),
                                                    lambda x: x.isNotNull())).alias("nrel"))
    j = base.join(per, "query_id", "left")
    cols = [F.when(F.col("nrel") > 0, F.coalesce(F.col(f"h{k}"), F.lit(0)) / F.col("nrel"))
            .otherwise(F.lit(0.0)).alias(f"recall@{k}") for k in ks]
    rr = F.when(F.col("first").isNotNull(), 1.0 / F.col("first")).otherwise(F.lit(0.0))
    return j.select("query_id", *cols, rr.alias("rr"))


def retrieval_metrics(hits: DataFrame, qrels: DataFrame, ks=(5, 10, 20)) -> DataFrame:
    """(metric, value): mean recall@k and MRR over all judgment rows."""
    per = per_query_metrics(hits, qrels, ks)
    names = [f"recall@{k}" for k in ks]
    agg = per.agg(*[F.avg(F.col(f"`{m}`")).alias(m) for m in names],
                  F.avg("rr").alias("mrr"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(f"`{m}`"), F.lit(0.0)).alias("value"))
        for m in names + ["mrr"]])).alias("x")).select("x.metric", "x.value")


def compare_retrievers(runs: dict[str, DataFrame], qrels: DataFrame,
                       ks=(5, 10, 20)) -> DataFrame:
    """Metrics per retriever and the best per metric; the earlier-listed wins a tie."""
    parts = []
    for order, (name, hits) in enumerate(runs.items()):
        parts.append(retrieval_metrics(hits, qrels, ks).withColumn("retriever", F.lit(name))
                     .withColumn("_o", F.lit(order)))
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    w = Window.partitionBy("metric").orderBy(F.round("value", 12).desc(), F.col("_o").asc())
    return allm.withColumn("best", F.row_number().over(w) == 1).select(
        "retriever", "metric", "value", "best")


DEFAULT_GRID = tuple(round(0.1 * i, 1) for i in range(1, 10))


def tune_hybrid_weights(lexical: DataFrame, dense: DataFrame, qrels: DataFrame,
                        grid=DEFAULT_GRID, k: int = 10) -> DataFrame:
    """Mean recall@k of the fused ranking for each lexical weight w (dense 1-w).

    Candidates are fused once and every weight ranks the same rows, so each
    search runs a single time.  chosen marks the smallest w with the highest
    mean; no row is chosen if every mean is 0.
    """
    cand = fusion_candidates(lexical, dense)
    g = cand.withColumn("bm25_weight", F.explode(F.array(*[F.lit(float(w)) for w in grid])))
    g = g.withColumn("combined_score", F.col("bm25_weight") * F.col("bm25_score")
                     + (1 - F.col("bm25_weight")) * F.col("semantic_score"))
    ranked = top_n(g, ["bm25_weight", "query_id"], _score_order("combined_score", "paper_id"), k)
    rel = qrels.select("query_id", F.explode(F.array_distinct("relevant")).alias("paper_id")) \
        .filter(F.col("paper_id").isNotNull()).distinct()
    hitsn = ranked.join(rel, ["query_id", "paper_id"]).groupBy("bm25_weight", "query_id") \
        .agg(F.count(F.lit(1)).alias("h"))
    base = qrels.select("query_id", F.size(F.filter(F.array_distinct("relevant"),
                                                    lambda x: x.isNotNull())).alias("nrel"))
    weights = qrels.sparkSession.createDataFrame([(float(w),) for w in grid], "bm25_weight double")
    grid_q = base.withColumn("bm25_weight", F.explode(F.array(*[F.lit(float(w)) for w in grid])))
    per = grid_q.join(hitsn, ["bm25_weight", "query_id"], "left").withColumn(
        "r", F.when(F.col("nrel") > 0, F.coalesce("h", F.lit(0)) / F.col("nrel"))
        .otherwise(F.lit(0.0)))
    means = weights.join(per.groupBy("bm25_weight").agg(F.avg("r").alias("mean_recall_at_10")),
                         "bm25_weight", "left").fillna(0.0, subset=["mean_recall_at_10"])
    w = Window.orderBy(F.round("mean_recall_at_10", 12).desc(), F.col("bm25_weight").asc())
    return means.withColumn("chosen", (F.row_number().over(w) == 1)
                            & (F.col("mean_recall_at_10") > 0)).select(
        "bm25_weight", "mean_recall_at_10", "chosen")


def chosen_weights(tuning: DataFrame, default=(0.3, 0.7)) -> tuple[float, float]:
    """The (lexical, dense) weights picked by ``tune_hybrid_weights``."""
    row = tuning.filter("chosen").select("bm25_weight").limit(1).collect()
    if not row:
        return default
    w = float(row[0][0])
    return (w, round(1.0 - w, 10))
