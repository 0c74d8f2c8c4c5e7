"""Topics and clustering: TF-IDF, k-means, bag of words, LDA, coherence,
embedding-density topics, class-based TF-IDF, topic merging and a 2-D map."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.feature import (PCA, CountVectorizerModel, ElementwiseProduct, Normalizer,
                                StandardScaler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import top_n
from ..functions.vector_cells import build_cells, close_links, nearest_vectors
from ..functions.vectors import (connected_components, exact_top_k, nearest_of_broadcast, nonzero_vectors, smallest_vectors,
                                 usable_vectors)
from ..session import MOST_SENT_IDS, checked_broadcast, cut_lineage
from .text import token_rows


# ---------------------------------------------------------------- TF-IDF

def tfidf_tokens(text) -> "F.Column":
    """Lowercase runs of at least two word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\w\w+"), 0)


def tfidf_terms(tokens: str) -> "F.Column":
    """Unigrams and adjacent bigrams of the token column ``tokens``.

    Bigrams pair the list with itself shifted by one through ``arrays_zip``,
    so no lambda refers back to the token expression.
    """
    toks = F.col(tokens)
    pairs = F.arrays_zip(toks.alias("a"), F.slice(toks, 2, F.greatest(F.size(toks), F.lit(1)))
                         .alias("b"))
    big = F.transform(F.filter(pairs, lambda z: z["b"].isNotNull()),
                      lambda z: F.concat(z["a"], F.lit(" "), z["b"]))
    return F.concat(toks, big)


def tfidf_vocabulary(processed: DataFrame, max_features: int = 5000, min_df: int = 2,
                     max_df: float = 0.95, text: str = "processed_text"):
    """(vocabulary rows (term, df, idf, index), N) after document-frequency
    pruning and the ``max_features`` cut (highest total count, ties by term)."""
    docs = tfidf_documents(processed, text)
    n = docs.count()
    tf = token_rows(docs, "terms", "paper_id").groupBy("paper_id", "term") \
        .agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n)))
    vocab = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    vocab = vocab.withColumn("idf", F.log((1.0 + F.lit(n)) / (1.0 + F.col("df"))) + 1.0)
    return docs, tf, vocab, n


def tfidf(processed: DataFrame, max_features: int = 5000, min_df: int = 2,
          max_df: float = 0.95) -> DataFrame:
    """(paper_id, term, weight): count * (ln((1+N)/(1+df)) + 1), rows scaled
    to unit length, over the pruned vocabulary."""
    _, tf, vocab, _ = tfidf_vocabulary(processed, max_features, min_df, max_df)
    w = tf.join(F.broadcast(vocab.select("term", "idf")), "term") \
        .withColumn("raw", F.col("tf") * F.col("idf"))
    normw = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("paper_id")))
    return w.select("paper_id", "term", (F.col("raw") / normw).alias("weight"))


def tfidf_documents(processed: DataFrame, text: str = "processed_text") -> DataFrame:
    """(paper_id, terms): the unigrams and bigrams that ``tfidf_model`` weighs."""
    return processed.select("paper_id", tfidf_tokens(F.col(text)).alias("_tok")).select("paper_id", tfidf_terms("_tok").alias("terms"))


def tfidf_model(processed: DataFrame, max_features: int = 5000, min_df: int = 2, max_df: float = 0.95) -> PipelineModel:
    """Native transformers from ``terms`` to TF-IDF rows (``features``) with the term weights of ``processed``."""
    rows = tfidf_vocabulary(processed, max_features, min_df, max_df)[2].orderBy("term").collect()
    # Without kept terms the only one is '', which no paper holds: all rows are zero.
    terms, weights = [r["term"] for r in rows] or [""], [r["idf"] for r in rows] or [0.0]
    return PipelineModel([
        CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="_c"),
        ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="_c", outputCol="_w"),
        Normalizer(p=2.0, inputCol="_w", outputCol="features")])


def tfidf_vectors(processed: DataFrame, max_features: int = 5000, min_df: int = 2,
                  max_df: float = 0.95) -> DataFrame:
    """(paper_id, features): the same TF-IDF rows as sparse vectors; a paper
    without kept terms is the zero vector."""
    model = tfidf_model(processed, max_features, min_df, max_df)
    return model.transform(tfidf_documents(processed)).select("paper_id", "features")


def kmeans_clusters(features: DataFrame, k: int = 10, restarts: int = 10, seed: int = 42,
                    max_iter: int = 300):
    """Best of ``restarts`` k-means runs (least within-cluster squared distance).

    Returns ((paper_id, cluster), model).  Lloyd iterations run until the
    centres stop moving, so every paper is nearest to its own cluster's mean.
    """
    feats = features.persist()
    best = None
    for r in range(restarts):
        km = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=0.0, featuresCol="features",
                    predictionCol="cluster")
        model = km.fit(feats)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    feats.unpersist()
    out = best[1].transform(feats).select("paper_id", F.col("cluster").cast("int"))
    return out, best[1]


def cluster_top_terms(weights: DataFrame, assignments: DataFrame, n: int = 10) -> DataFrame:
    """Highest centroid weights per cluster: summed weight over cluster size."""
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("sz"))
    sums = weights.join(assignments, "paper_id").groupBy("cluster", "term").agg(
        F.sum("weight").alias("s"))
    cw = sums.join(sizes, "cluster").select("cluster", "term", (F.col("s") / F.col("sz"))
                                            .alias("weight")).filter(F.col("weight") > 0)
    ranked = top_n(cw, ["cluster"], [F.col("weight").desc(), F.col("term").asc()], n)
    return ranked.select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "term", "weight")


# ---------------------------------------------------------------- LDA

def bow_dictionary(processed: DataFrame, no_below: int = 5, no_above: float = 0.5,
                   keep_n: int = 100_000, col: str = "tokens") -> DataFrame:
    """(term, df): terms in at least ``no_below`` and at most ``no_above`` * N
    papers; the ``keep_n`` most frequent by paper count, ties by term."""
    n = processed.count()
    df = token_rows(processed, col, "paper_id").distinct() \
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = df.filter((F.col("df") >= no_below) & (F.col("df") <= F.lit(no_above * n)))
    return kept.orderBy(F.col("df").desc(), F.col("term").asc()).limit(keep_n)


def bag_of_words(processed: DataFrame, no_below: int = 5, no_above: float = 0.5,
                 keep_n: int = 100_000, col: str = "tokens") -> DataFrame:
    """(paper_id, term, count) over the pruned dictionary."""
    d = bow_dictionary(processed, no_below, no_above, keep_n, col).select("term")
    counts = token_rows(processed, col, "paper_id").groupBy(
        "paper_id", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))
    return counts.join(F.broadcast(d), "term").select("paper_id", "term", "count")


def lda_topics(processed: DataFrame, k: int = 10, passes: int = 10, words: int = 8,
               seed: int = 42, no_below: int = 5, no_above: float = 0.5,
               col: str = "tokens"):
    """Online LDA over the bag of words.

    Returns (topic words (topic, rank, term, weight), per-paper distributions
    (paper_id, distribution array<double>), model, vocabulary list).
    """
    vocab = [r["term"] for r in bow_dictionary(processed, no_below, no_above, col=col)
             .orderBy("term").collect()]
    spark = processed.sparkSession
    if not vocab:
        empty_w = spark.createDataFrame([], "topic int, rank int, term string, weight double")
        dist = processed.select("paper_id", F.lit(None).cast("array<double>").alias("distribution"))
        return empty_w, dist, None, vocab
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol=col, outputCol="features")
    data = cv.transform(processed.select("paper_id", col)).persist()
    lda = LDA(k=k, maxIter=passes, optimizer="online", subsamplingRate=1.0, seed=seed,
              featuresCol="features", learningOffset=1.0)
    model = lda.fit(data)
    data.unpersist()
    topics = model.describeTopics(words)
    # The vocabulary is model-sized (at most the dictionary's term cap); it
    # joins back to the term indices as a small table, not as a literal.
    terms = spark.createDataFrame(list(enumerate(vocab)), "idx int, term string")
    tw = topics.select(F.col("topic").cast("int"), F.posexplode(F.arrays_zip(
        "termIndices", "termWeights")).alias("pos", "x")).select(
        "topic", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("x.termIndices").cast("int").alias("idx"), F.col("x.termWeights").alias("weight"))
    tw = tw.join(F.broadcast(terms), "idx").select("topic", "rank", "term", "weight")
    dist = model.transform(data).select(
        "paper_id", vector_to_array("topicDistribution", "float64").alias("distribution"))
    return tw, dist, model, vocab


def topic_model_fit(processed: DataFrame, model, vocabulary: list[str], col: str = "tokens") -> DataFrame:
    """(metric, value): how well a topic model predicts the words of the papers.

    ``log_perplexity`` is the upper bound of the negative log likelihood per
    word, ``perplexity`` its exponential and ``log_likelihood`` the lower bound
    for the whole corpus. Without a model there are no rows.
    """
    spark = processed.sparkSession
    rows = []
    if model is not None:
        counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=col, outputCol="features").transform(
            processed.select("paper_id", col))
        bound = float(model.logPerplexity(counts))
        rows = [("log_perplexity", bound), ("perplexity", math.exp(bound)),
                ("log_likelihood", float(model.logLikelihood(counts)))]
    return spark.createDataFrame(rows, "metric string, value double")


def dominant_topic(dist: DataFrame, col: str = "distribution") -> DataFrame:
    """Index of the largest probability (lowest index on ties), or -1 for a
    null, empty or all-zero distribution; probability is that value."""
    mx = F.array_max(col)
    none = F.col(col).isNull() | (F.size(col) == 0) | (F.coalesce(mx, F.lit(0.0)) <= 0)
    topic = F.when(none, F.lit(-1)).otherwise(F.array_position(col, mx) - 1).cast("int")
    return dist.select("paper_id", topic.alias("topic"),
                       F.when(~none, mx).cast("double").alias("probability"))


def shared_windows(positions: list[np.ndarray], pairs: np.ndarray, window: int, n_windows: int) -> np.ndarray:
    """Number of windows that hold both words of each pair.

    ``positions`` are the sorted places of each word; ``pairs`` has two rows of
    indices into it. The windows that hold a word are kept as merged intervals
    of window starts, so memory grows with the places, not with the text.
    """
    word = np.repeat(np.arange(len(positions)), [len(p) for p in positions])
    at = np.concatenate(positions)
    # Every word has an axis of its own; all axes lie one behind the other.
    axis = n_windows + 1
    starts = np.clip(at - window + 1, 0, n_windows - 1) + word * axis
    ends = np.clip(at, 0, n_windows - 1) + 1 + word * axis
    begins = np.append(True, starts[1:] > ends[:-1])
    starts, ends, word = starts[begins], ends[np.append(begins[1:], True)], word[begins]
    before = np.cumsum(ends - starts) - (ends - starts)

    def covered(x: np.ndarray) -> np.ndarray:
        i = np.maximum(np.searchsorted(starts, x, "right") - 1, 0)
        return before[i] + np.clip(x, starts[i], ends[i]) - starts[i]

    first = np.searchsorted(word, np.arange(len(positions) + 1))
    left, right = pairs
    sizes = first[left + 1] - first[left]
    offsets = np.cumsum(sizes) - sizes
    take = np.arange(sizes.sum()) + np.repeat(first[left] - offsets, sizes)
    shift = np.repeat((right - left) * axis, sizes)
    return np.add.reduceat(covered(ends[take] + shift) - covered(starts[take] + shift), offsets)


def _window_counts(texts, words: dict[str, int], related: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Windows of all texts that hold both of two related words, and the number of windows."""
    counts, total = np.zeros(related.shape, dtype=np.int64), 0
    for tokens in texts:
        tokens = [] if tokens is None else tokens
        n_windows = max(1, len(tokens) - window + 1)
        total += n_windows
        places: dict[int, list[int]] = {}
        for at, token in enumerate(tokens):
            if token in words:
                places.setdefault(words[token], []).append(at)
        if places:
            found = np.array(sorted(places))
            pairs = np.array(np.nonzero(np.triu(related[np.ix_(found, found)])))
            counts[tuple(found[pairs])] += shared_windows([np.array(places[w]) for w in found], pairs, window, n_windows)
    return counts, total


def topic_coherence(topic_words: DataFrame, processed: DataFrame, window: int = 110,
                    top: int = 20, eps: float = 1e-12, col: str = "tokens") -> DataFrame:
    """C_v coherence per topic over boolean sliding windows; topic -1 is the mean.

    Window and pair counts are computed per paper in Arrow batches and summed
    by Spark; only the per-topic word statistics (topics x top^2 numbers)
    reach the driver for the final NPMI arithmetic.
    """
    tw = topic_words.filter(F.col("rank") <= top).select("topic", "rank", "term").collect()
    topics = {}
    for r in tw:
        topics.setdefault(int(r["topic"]), []).append((int(r["rank"]), r["term"]))
    names = sorted({w for ws in topics.values() for _, w in ws})
    place = {w: i for i, w in enumerate(names)}
    related = np.eye(len(names), dtype=bool)
    for ws in topics.values():
        members = [place[w] for _, w in ws]
        related[np.ix_(members, members)] = True

    def run(batches):
        for pdf in batches:
            counts, n_windows = _window_counts(pdf[col], place, related, window)
            a, b = np.nonzero(counts)
            yield pd.DataFrame({"a": np.append(a, -1), "b": np.append(b, -1), "c": np.append(counts[a, b], n_windows)})

    sums = processed.select(col).mapInPandas(run, "a int, b int, c long").groupBy("a", "b").agg(F.sum("c").alias("c")).collect()
    pair = {(names[r["a"]], names[r["b"]]): r["c"] for r in sums if r["a"] >= 0}
    total = sum(r["c"] for r in sums if r["a"] < 0)
    spark = processed.sparkSession
    rows = []
    for t in sorted(topics):
        words = [w for _, w in sorted(topics[t])]
        m = len(words)
        if m == 0 or total == 0:
            rows.append((t, None))
            continue
        p1 = np.array([pair.get((w, w), 0.0) / total for w in words])
        mat = np.zeros((m, m))
        for i, wi in enumerate(words):
            for j, wj in enumerate(words):
                if i == j:
                    mat[i, j] = 1.0
                    continue
                key = (wi, wj) if wi <= wj else (wj, wi)
                pij = pair.get(key, 0.0) / total
                if p1[i] * p1[j] == 0:
                    mat[i, j] = 0.0
                    continue
                mat[i, j] = math.log((pij + eps) / (p1[i] * p1[j])) / -math.log(pij + eps)
        s = mat.sum(axis=0)
        cos = [float(mat[i] @ s / (np.linalg.norm(mat[i]) * np.linalg.norm(s)))
               if np.linalg.norm(mat[i]) > 0 and np.linalg.norm(s) > 0 else 0.0
               for i in range(m)]
        rows.append((t, float(np.mean(cos))))
    vals = [c for _, c in rows if c is not None]
    rows.append((-1, float(np.mean(vals)) if vals else None))
    return spark.createDataFrame(rows, "topic int, coherence double")


def select_topic_count(processed: DataFrame, ks=(5, 7, 9, 11, 13, 15), passes: int = 5,
                       seed: int = 42, window: int = 110) -> DataFrame:
    """(k, coherence, chosen): an LDA fit per k; the first k of highest coherence."""
    results = []
    for k in ks:
        tw, _, model, _ = lda_topics(processed, k=k, passes=passes, words=20, seed=seed)
        coh = topic_coherence(tw, processed, window).filter("topic = -1").first()
        results.append((int(k), None if coh is None else coh["coherence"]))
    best = None
    for k, c in results:
        if c is not None and (best is None or c > best[1] + 1e-12):
            best = (k, c)
    spark = processed.sparkSession
    return spark.createDataFrame([(k, c, best is not None and k == best[0]) for k, c in results],
                                 "k int, coherence double, chosen boolean")


# ---------------------------------------------------------------- embedding topics

def paper_vectors(vectors: DataFrame, method: str = "minilm") -> DataFrame:
    """(paper_id, vec): one vector per paper of ``method`` that isn't all zeros;
    papers with several different vectors keep the smallest."""
    return nonzero_vectors(_one_vector(vectors, method), "paper_id", "embedding")


def density_topics(vectors: DataFrame, min_topic_size: int = 25, min_samples: int = 5,
                   eps_quantile: float = 0.5, method: str = "minilm", model: str | None = None) -> DataFrame:
    """Topics as dense regions of the embedding space; noise papers get -1.

    DBSCAN on cosine distance.  A paper's core distance is its distance to
    its ``min_samples``-th nearest other paper; eps is the ``eps_quantile`` of
    the core distances, and papers within it are core points.  Chains of core
    points closer than eps form a group.  Other papers join the group of their
    nearest core point if it is within eps.  Groups
    under ``min_topic_size`` papers are noise.  Topics
    are numbered by falling size, ties by smallest member id.

    ``model`` names a new folder for what ``place_by_density`` needs to put
    later papers into the same topics.
    """
    cells = build_cells(paper_vectors(vectors, method).withColumnRenamed("paper_id", "id"))
    if cells is None:
        return vectors.sparkSession.createDataFrame([], "paper_id string, topic int")
    points = cells.points.select("id", "vec")
    papers = points.select(F.col("id").alias("paper_id"))
    nn = nearest_vectors(cells, points.withColumnRenamed("id", "probe_id"), min_samples)
    core_d = nn.groupBy("probe_id").agg(F.max(F.lit(1.0) - F.col("score")).alias("cd"),
                                        F.count(F.lit(1)).alias("nk"))
    core_d = cut_lineage(core_d.filter(F.col("nk") >= min_samples))
    eps_row = core_d.agg(F.percentile_approx("cd", eps_quantile, 100_000)).first()
    if eps_row is None or eps_row[0] is None:
        return papers.withColumn("topic", F.lit(-1))
    eps = float(eps_row[0])
    core = cells.only(core_d.filter(F.col("cd") <= eps).select(F.col("probe_id").alias("id")))
    comp = connected_components(core.points, cut_lineage(close_links(core, eps)), node="id")
    others = points.join(checked_broadcast(core.points.select("id"), MOST_SENT_IDS), "id", "left_anti").withColumnRenamed("id", "probe_id")
    border = nearest_vectors(core, others, 1, distance=eps).join(comp.withColumnRenamed("id", "cand_id"), "cand_id") \
        .select(F.col("probe_id").alias("id"), "component")
    # Members are read twice, for sizes and for labels; the search behind them is to run once.
    member = cut_lineage(comp.unionByName(border))
    sizes = member.groupBy("component").agg(F.count(F.lit(1)).alias("sz"))
    big = sizes.filter(F.col("sz") >= min_topic_size)
    w = Window.orderBy(F.col("sz").desc(), F.col("component").asc())
    numbered = cut_lineage(big.withColumn("topic", (F.row_number().over(w) - 1).cast("int")))
    if model is not None:
        core.points.join(comp, "id").join(numbered, "component", "left").select(
            "id", "vec", F.coalesce("topic", F.lit(-1)).alias("topic"), F.lit(eps).alias("eps")).write.parquet(model)
    lab = member.join(numbered, "component").select(F.col("id").alias("paper_id"), "topic")
    return papers.join(lab, "paper_id", "left").fillna(-1, subset=["topic"])


def place_by_density(model: DataFrame, vectors: DataFrame, method: str = "minilm") -> DataFrame:
    """(paper_id, topic) of papers by a saved density model: the topic of the nearest core point within reach, else -1.

    ``model`` is the table that ``density_topics`` saved. Nothing is fitted, so
    papers may be placed all at once or in any batches.
    """
    probes = paper_vectors(vectors, method).withColumnRenamed("paper_id", "probe_id")
    papers, cells = probes.select(F.col("probe_id").alias("paper_id")), build_cells(
        model.select("id", "vec", F.array().cast("array<string>").alias("owners")))
    if cells is None:
        return papers.withColumn("topic", F.lit(-1))
    near = nearest_vectors(cells, probes, 1, distance=model.first()["eps"])
    placed = near.join(model.select(F.col("id").alias("cand_id"), "topic"), "cand_id").select(
        F.col("probe_id").alias("paper_id"), "topic")
    return papers.join(placed, "paper_id", "left").fillna(-1, subset=["topic"])


def _one_vector(vectors: DataFrame, method: str) -> DataFrame:
    return smallest_vectors(vectors.filter(F.col("method") == method))


def topic_centres(vectors: DataFrame, assignments: DataFrame, method: str = "minilm") -> DataFrame:
    """(topic, embedding): the mean vector of each topic from 0 on."""
    placed = checked_broadcast(assignments.filter(F.col("topic") >= 0).select("paper_id", "topic"), MOST_SENT_IDS)
    members = _one_vector(vectors, method).join(placed, "paper_id").withColumn("f", array_to_vector("embedding"))
    return members.groupBy("topic").agg(Summarizer.mean(F.col("f")).alias("m")).select(
        "topic", vector_to_array("m", "float64").alias("embedding"))


def nearest_centre(centres: DataFrame, vectors: DataFrame, method: str = "minilm") -> DataFrame:
    """(paper_id, topic): the topic of nearest centre by cosine, ties to the
    lowest, for each paper with a vector that isn't all zeros."""
    probes = paper_vectors(vectors, method).select(F.col("paper_id").alias("probe_id"), F.col("vec"))
    candidates = usable_vectors(centres, "topic", "embedding").withColumnRenamed("topic", "cand_id")
    near = nearest_of_broadcast(probes, candidates)
    if near is None:
        near = exact_top_k(probes, candidates, 1)
    return near.select(F.col("probe_id").alias("paper_id"), F.col("cand_id").alias("topic"))


def reassign_outliers(vectors: DataFrame, assignments: DataFrame,
                      method: str = "minilm") -> DataFrame:
    """Move each -1 paper with a vector to the topic of nearest centroid by
    cosine (ties to the lowest topic); (paper_id, topic, was_outlier)."""
    noise = checked_broadcast(assignments.filter(F.col("topic") == -1).select("paper_id"), MOST_SENT_IDS)
    outliers = vectors.join(noise, "paper_id", "left_semi")
    best = nearest_centre(topic_centres(vectors, assignments, method), outliers, method).withColumnRenamed("topic", "new_topic")
    out = assignments.join(best, "paper_id", "left")
    return out.select("paper_id", F.when(F.col("topic") == -1, F.coalesce("new_topic", F.lit(-1)))
                      .otherwise(F.col("topic")).cast("int").alias("topic"),
                      (F.col("topic") == -1).alias("was_outlier"))


def class_tfidf_weights(processed: DataFrame, assignments: DataFrame,
                        col: str = "tokens") -> DataFrame:
    """(topic, term, weight) for all terms: the term's share of its topic's
    tokens times ln(1 + A / f), A the mean tokens per topic and f the term's
    count over all topics."""
    toks = token_rows(processed, col, "paper_id").join(
        assignments.select("paper_id", "topic"), "paper_id")
    c = toks.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("c"))
    per_topic = c.groupBy("topic").agg(F.sum("c").alias("tt"))
    mean_a = per_topic.agg(F.avg("tt")).first()[0] or 0.0
    f = c.groupBy("term").agg(F.sum("c").alias("f"))
    return c.join(per_topic, "topic").join(f, "term").select(
        F.col("topic").cast("int"), "term",
        (F.col("c") / F.col("tt") * F.log(1.0 + F.lit(mean_a) / F.col("f"))).alias("weight"))


def class_tfidf(processed: DataFrame, assignments: DataFrame, n: int = 10,
                col: str = "tokens") -> DataFrame:
    """Top ``n`` c-TF-IDF words per topic with the topic's size and name."""
    w = class_tfidf_weights(processed, assignments, col)
    ranked = top_n(w, ["topic"], [F.col("weight").desc(), F.col("term").asc()], n)
    sizes = assignments.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    names = ranked.filter(F.col("rank") <= 4).groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t")).select(
        "topic", F.concat_ws("_", F.col("topic").cast("string"),
                             F.array_join(F.transform("_t", lambda x: x["term"]), "_"))
        .alias("name"))
    return ranked.join(sizes, "topic").join(names, "topic").select(
        F.col("topic").cast("int"), F.col("rank").cast("int"), "term", "weight",
        F.col("size").cast("long"), "name")


def merge_topics(weights: DataFrame, thresholds=(0.1, 0.2, 0.3)) -> DataFrame:
    """Topic groups at each threshold: topics linked when the cosine of their
    term-weight vectors is at least the threshold; group is the smallest
    topic of the connected component."""
    w = weights.filter(F.col("topic") >= 0).select("topic", "term", "weight")
    norms = w.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("nrm"))
    a = w.select(F.col("topic").alias("ta"), "term", F.col("weight").alias("wa"))
    b = w.select(F.col("topic").alias("tb"), "term", F.col("weight").alias("wb"))
    dots = a.join(b, "term").filter(F.col("ta") < F.col("tb")).groupBy("ta", "tb").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("d"))
    na = norms.select(F.col("topic").alias("ta"), F.col("nrm").alias("na"))
    nb = norms.select(F.col("topic").alias("tb"), F.col("nrm").alias("nb"))
    cos = dots.join(na, "ta").join(nb, "tb").withColumn(
        "cos", F.col("d") / (F.col("na") * F.col("nb")))
    cos = cut_lineage(cos)
    nodes = norms.select(F.col("topic").alias("node"))
    parts = []
    for t in thresholds:
        e = cos.filter(F.col("cos") >= t).select(F.col("ta").alias("src"), F.col("tb").alias("dst"))
        comp = connected_components(nodes, e)
        ng = comp.select("component").distinct().count()
        parts.append(comp.select(F.lit(float(t)).alias("threshold"),
                                 F.col("node").cast("int").alias("topic"),
                                 F.col("component").cast("int").alias("group"),
                                 F.lit(ng).cast("long").alias("n_groups")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def project_2d(vectors: DataFrame, labels: DataFrame, method: str = "minilm") -> DataFrame:
    """Coordinates on the first two principal axes of the mean-centred vectors."""
    from .retrieval import smallest_label
    v = vectors.filter((F.col("method") == method) & F.col("embedding").isNotNull()) \
        .groupBy("paper_id").agg(F.min("embedding").alias("embedding"))
    feats = v.withColumn("f", array_to_vector("embedding"))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="f",
                             outputCol="c").fit(feats).transform(feats)
    pca = PCA(k=2, inputCol="c", outputCol="p").fit(centred)
    xy = pca.transform(centred).select("paper_id", vector_to_array("p", "float64").alias("p"))
    return xy.join(smallest_label(labels), "paper_id", "left").select(
        "paper_id", F.col("p")[0].alias("x"), F.col("p")[1].alias("y"), "category")
