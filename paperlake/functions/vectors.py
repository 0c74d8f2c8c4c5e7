"""Vector helpers: unit vectors, exact blocked nearest neighbours, components,
and the offline text encoder.

Exact nearest-neighbour search multiplies blocks of vectors inside Arrow
``cogroup`` tasks: probes are cut into R blocks and candidates into C blocks,
each probe block meets each candidate block in one task, and a task returns
only its best ``k`` candidates per probe.  No pair is ever written out as a
row, and no group holds more than one block per side.  Every vector travels
once for each block of the other side, so blocks are large and vectors keep
the type they are stored in; tasks scale them to unit length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, fresh_table
from .ranking import by_repeats
from .text import word_tokens


def norm(c: Column) -> Column:
    """Euclidean norm of an array column, summed in double precision."""
    return F.sqrt(F.aggregate(c, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length array columns, in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def nonzero_vectors(df: DataFrame, id_col: str, vec_col: str, out_col: str = "vec") -> DataFrame:
    """(id, vector) rows with a non-null, non-zero vector, as stored; repeated rows stay."""
    rows = df.select(F.col(id_col).alias(id_col), F.col(vec_col).alias(out_col))
    return rows.filter(F.col(out_col).isNotNull()).filter(norm(F.col(out_col)) > 0)


def usable_vectors(df: DataFrame, id_col: str, vec_col: str, out_col: str = "vec") -> DataFrame:
    """Distinct (id, vector) rows with a non-null, non-zero vector, as stored."""
    alone, repeated = by_repeats(nonzero_vectors(df, id_col, vec_col, out_col), id_col)
    return alone if repeated is None else alone.unionByName(repeated.dropDuplicates([id_col, out_col]))


def smallest_vectors(df: DataFrame, id_col: str = "paper_id", vec_col: str = "embedding") -> DataFrame:
    """(id, vector): one row for each id with a non-null vector; of several vectors the smallest."""
    alone, repeated = by_repeats(df.filter(F.col(vec_col).isNotNull()).select(id_col, vec_col), id_col)
    return alone if repeated is None else alone.unionByName(repeated.groupBy(id_col).agg(F.min(vec_col).alias(vec_col)))


def unit_vectors(df: DataFrame, id_col: str, vec_col: str, out_col: str = "vec") -> DataFrame:
    """Distinct (id, vector) rows with a non-null, non-zero vector, scaled to
    unit length (double elements) by MLlib's Normalizer."""
    return scaled_to_unit(usable_vectors(df, id_col, vec_col, out_col), out_col)


def scaled_to_unit(df: DataFrame, vec_col: str) -> DataFrame:
    """``df`` with the vectors of ``vec_col`` scaled to unit length, as double elements."""
    scaled = Normalizer(p=2.0, inputCol="_f", outputCol="_u").transform(df.withColumn("_f", array_to_vector(vec_col)))
    return scaled.withColumn(vec_col, vector_to_array("_u", "float64")).drop("_f", "_u")


# Vectors of a block: 384 numbers of 4 bytes make 100 MB.
LARGEST_BLOCK = 65536
SMALLEST_BLOCK = 2048
_PROBES_AT_ONCE = 128


def block_size(n: int) -> int:
    """Vectors of a block among ``n``: four blocks a side make 16 tasks, and more only multiply what is sent."""
    return min(LARGEST_BLOCK, max(SMALLEST_BLOCK, -(-n // 4)))


def block_counts(probes: int, candidates: int, block: int = LARGEST_BLOCK) -> tuple[int, int]:
    """Into how many blocks to cut both sides: none above ``block``, and 36 tasks if there is enough to compare.

    The side with the larger blocks is cut first, as the vectors of each side
    are sent once for every block of the other.
    """
    rows, columns = -(-probes // block), -(-candidates // block)
    while rows * columns < 36 and max(probes / rows, candidates / columns) > SMALLEST_BLOCK:
        if probes / rows > candidates / columns:
            rows += 1
        else:
            columns += 1
    return rows, columns


def unit_matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of a matrix, scaled to unit length."""
    rows = np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-300)[:, None]
    return rows


def best_of_scores(scores: np.ndarray, k: int, decimals: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rounded value of the ``k`` highest scores of each row, of equal ones the first column.

    Minus infinity never counts. ``least`` may name a score for each row below
    which nothing is wanted, or minus infinity.
    """
    least = np.full(len(scores), -np.inf) if least is None else least.copy()
    unknown = np.flatnonzero(least == -np.inf)
    if len(unknown) and scores.shape[1] > k:
        least[unknown] = np.partition(scores[unknown], -k, axis=1)[:, -k]
    # What rounds to the same value as the last one wanted is a tie.
    rows, columns = np.nonzero((scores >= (least - 2 * 10.0 ** -decimals)[:, None]) & (scores > -np.inf))
    values = np.round(scores[rows, columns], decimals)
    order = np.lexsort((columns, -values, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    wanted = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[wanted], columns[wanted], values[wanted]


def best_matches(probes: pd.Series, block: np.ndarray, k: int, decimals: int = 12, least: np.ndarray | None = None,
                 hidden: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and cosine of the ``k`` best unit vectors of ``block`` for each probe, as ``best_of_scores`` picks them.

    ``hidden`` lists rows and columns that are not to meet. A few hundred
    probes are compared at a time, so memory grows with the block alone.
    """
    found = []
    for start in range(0, len(probes), _PROBES_AT_ONCE):
        scores = unit_matrix(probes.iloc[start:start + _PROBES_AT_ONCE]) @ block.T
        if hidden is not None:
            here = (hidden[0] >= start) & (hidden[0] < start + _PROBES_AT_ONCE)
            scores[hidden[0][here] - start, hidden[1][here]] = -np.inf
        rows, columns, values = best_of_scores(scores, k, decimals, None if least is None else least[start:start + _PROBES_AT_ONCE])
        found.append((rows + start, columns, values))
    return tuple(np.concatenate(part) for part in zip(*found))


def same_ids(left: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The places of every two equal ids; ``right`` may name a place several times in its index."""
    one = pd.DataFrame({"id": left.to_numpy(), "row": np.arange(len(left))})
    pairs = one.merge(pd.DataFrame({"id": right.to_numpy(), "column": right.index}), on="id")
    return pairs["row"].to_numpy(np.int64), pairs["column"].to_numpy(np.int64)


def _distinct_candidates(block: pd.DataFrame) -> pd.DataFrame:
    """``block (cand_id, vec)`` by id, each row once."""
    block = block.sort_values("cand_id", ignore_index=True)
    shared = np.flatnonzero(block["cand_id"].duplicated(keep=False))
    if not len(shared):
        return block
    # Adding zero makes a negative zero positive, so that equal vectors have equal bytes.
    rows = pd.DataFrame({"id": block["cand_id"].iloc[shared], "vec": [(np.asarray(v) + 0.0).tobytes() for v in block["vec"].iloc[shared]]})
    return block.drop(index=shared[rows.duplicated()]).reset_index(drop=True)


def exact_top_k(probes: DataFrame, candidates: DataFrame, k: int, *,
                probe_id: str = "probe_id", cand_id: str = "cand_id",
                vec: str = "vec", exclude_self: bool = False, block: int = LARGEST_BLOCK,
                decimals: int = 12) -> DataFrame:
    """Exact top-k candidates per probe by cosine.

    ``probes`` has (probe_id, vec) and ``candidates`` (cand_id, vec), vectors
    as arrays of one dimension that aren't all zeros.  Returns (probe_id,
    cand_id, score, rank) with rank 1..k by score descending, ties by candidate
    id ascending.  With ``exclude_self`` a candidate whose id equals the probe
    id is skipped.  A candidate row that comes several times counts once.
    """
    n_p = probes.count()
    n_c = candidates.count()
    pid_type = probes.schema[probe_id].dataType
    cid_type = candidates.schema[cand_id].dataType
    out_schema = T.StructType([
        T.StructField("probe_id", pid_type), T.StructField("cand_id", cid_type),
        T.StructField("score", T.DoubleType())])
    if n_p == 0 or n_c == 0:
        return probes.sparkSession.createDataFrame([], out_schema).withColumn(
            "rank", F.lit(0))
    r_blocks, c_blocks = block_counts(n_p, n_c, block)
    p = probes.select(F.col(probe_id).alias("probe_id"), F.col(vec).alias("vec")) \
        .withColumn("_r", F.pmod(F.xxhash64("probe_id"), F.lit(r_blocks)).cast("int")) \
        .withColumn("_c", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
    c = candidates.select(F.col(cand_id).alias("cand_id"), F.col(vec).alias("vec")) \
        .withColumn("_c", F.pmod(F.xxhash64("cand_id"), F.lit(c_blocks)).cast("int")) \
        .withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(r_blocks - 1))))

    def cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"probe_id": left["probe_id"].iloc[:0],
                                 "cand_id": right["cand_id"].iloc[:0],
                                 "score": pd.Series([], dtype="float64")})
        right = _distinct_candidates(right)
        hidden = None
        if exclude_self:
            hidden = same_ids(left["probe_id"], right["cand_id"])
        # Equal vectors may differ in the last digits; rounded, they tie and the smaller id comes first.
        rows, columns, scores = best_matches(left["vec"], unit_matrix(right["vec"]), k, decimals, hidden=hidden)
        return pd.DataFrame({"probe_id": left["probe_id"].to_numpy()[rows], "cand_id": right["cand_id"].to_numpy()[columns],
                             "score": scores})

    partial = p.groupBy("_r", "_c").cogroup(c.groupBy("_r", "_c")).applyInPandas(
        cell, out_schema)
    ranked = partial.withColumn("rank", F.row_number().over(
        _window("probe_id", [F.col("score").desc(), F.col("cand_id").asc()])))
    return ranked.filter(F.col("rank") <= k).withColumnsRenamed(
        {"probe_id": probe_id, "cand_id": cand_id})


def nearest_of_broadcast(probes: DataFrame, candidates: DataFrame, most_candidates: int = 16_384, decimals: int = 12) -> DataFrame | None:
    """(probe_id, cand_id, score): the candidate of highest cosine for each probe, or None if there are more candidates.

    ``candidates (cand_id, vec)`` are sent to every task and ``probes
    (probe_id, vec)`` are read where they lie; neither has vectors of zeros.
    Scores are rounded to ``decimals``, and of equal ones the smaller id counts.
    """
    rows = candidates.select("cand_id", "vec").limit(most_candidates + 1).toArrow().sort_by("cand_id")
    if rows.num_rows > most_candidates:
        return None
    types = T.StructType([probes.schema["probe_id"], candidates.schema["cand_id"], T.StructField("score", T.DoubleType())])
    if not rows.num_rows:
        return probes.sparkSession.createDataFrame([], types)
    shared = probes.sparkSession.sparkContext.broadcast((rows["cand_id"].to_numpy(), unit_matrix(pd.Series(rows["vec"].to_pylist()))))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, block = shared.value
        for batch in batches:
            if len(batch):
                at, columns, scores = best_matches(batch["vec"], block, 1, decimals)
                yield pd.DataFrame({"probe_id": batch["probe_id"].to_numpy()[at], "cand_id": names[columns], "score": scores})

    return probes.select("probe_id", "vec").mapInPandas(nearest, types)


def _best_rows(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each probe in ``found (row, cand_id, score)``, equal rows once."""
    found = found.drop_duplicates().sort_values(["row", "score", "cand_id"], ascending=[True, False, True], ignore_index=True)
    return found[found.groupby("row").cumcount() < k]


def top_k_of_broadcast(probes: DataFrame, candidates: DataFrame, k: int, most_probes: int = 16_384,
                       decimals: int = 12) -> DataFrame | None:
    """Exact top-k candidates by cosine for a bounded table of probes, or None if it is larger.

    ``probes (probe_id, vec)`` are sent to every task, at most ``most_probes``
    of them (16,384 of 384 numbers take 50 MB); ``candidates (cand_id, vec)``
    are read where they lie, and each task keeps its best ``k``. Null and zero
    vectors and repeated candidate rows are left out. Scores are rounded to
    ``decimals``, so equal vectors tie and the smaller candidate id comes first.
    """
    rows = probes.select("probe_id", "vec").limit(most_probes + 1).toArrow()
    if rows.num_rows > most_probes:
        return None
    types = T.StructType([T.StructField("probe_id", probes.schema["probe_id"].dataType),
                          T.StructField("cand_id", candidates.schema["cand_id"].dataType),
                          T.StructField("score", T.DoubleType())])
    spark = probes.sparkSession
    if not rows.num_rows:
        return spark.createDataFrame([], types).withColumn("rank", F.lit(0))
    queries = rows["vec"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(rows.num_rows, -1)
    shared = spark.sparkContext.broadcast((np.array(rows["probe_id"].to_pylist(), dtype=object), queries))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries = shared.value
        kept, least = None, np.full(len(ids), -np.inf)
        for batch in batches:
            batch = _distinct_candidates(batch)
            # Different vectors of one id may have equal scores, which count once; so they are compared in turn.
            for _, block in batch.groupby(batch.groupby("cand_id", dropna=False).cumcount()):
                vectors = unit_matrix(block["vec"])
                used = vectors.any(axis=1)
                vectors, names, found = vectors[used], block["cand_id"].to_numpy()[used], [] if kept is None else [kept]
                if not len(names):
                    continue
                for start in range(0, len(ids), _PROBES_AT_ONCE):
                    part = slice(start, start + _PROBES_AT_ONCE)
                    at, columns, scores = best_of_scores(queries[part] @ vectors.T, k, decimals, least[part])
                    found.append(pd.DataFrame({"row": at + start, "cand_id": names[columns], "score": scores}))
                kept = _best_rows(pd.concat(found), k)
                full = kept.groupby("row")["score"].agg(["size", "min"]).query("size == @k")
                least[full.index] = full["min"]
        if kept is not None:
            yield pd.DataFrame({"probe_id": ids[kept["row"]], "cand_id": kept["cand_id"].to_numpy(), "score": kept["score"].to_numpy()})

    # All rows of a probe meet once, to drop repeated ones and to rank the others.
    found = candidates.select("cand_id", "vec").filter("vec is not null").mapInPandas(best, types).repartition("probe_id").distinct()
    order = _window("probe_id", [F.col("score").desc(), F.col("cand_id").asc()])
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def spanning_labels(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connected parts of a table of neighbours: the smallest row of each row's and of each column's part.

    A column without neighbours gets the number of rows.
    """
    n = len(near)
    rows = np.arange(n)
    while True:
        columns = np.where(near, rows[:, None], n).min(axis=0)
        found = np.minimum(rows, np.where(near, columns[None, :], n).min(axis=1))
        found = found[found]
        if (found == rows).all():
            return rows, columns
        rows = found


def _window(by: str, order: list[Column]):
    from pyspark.sql import Window
    return Window.partitionBy(by).orderBy(*order)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    Min-label propagation over both edge directions with pointer jumping; the
    labels are written as a fresh table after every round, so neither the
    lineage nor the planning work grows with the number of rounds.
    Raises if the labels have not settled after ``max_rounds`` rounds.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = nodes.select(F.col(node).alias("n")).distinct().withColumn("lab", F.col("n"))
    labels = fresh_table(labels)
    for _ in range(max_rounds):
        via = e.join(labels.withColumnRenamed("n", "a"), "a") \
            .groupBy(F.col("b").alias("n")).agg(F.min("lab").alias("nb"))
        step = labels.join(via, "n", "left") \
            .withColumn("lab2", F.least("lab", F.coalesce("nb", "lab"))).select("n", "lab", "lab2")
        # pointer jumping: take the label of the label
        jump = step.select(F.col("n").alias("j"), F.col("lab2").alias("jl"))
        step = step.join(jump, step["lab2"] == jump["j"], "left") \
            .withColumn("lab3", F.least("lab2", F.coalesce("jl", "lab2")))
        new = fresh_table(step.select("n", F.col("lab3").alias("lab"), (F.col("lab3") != F.col("lab")).alias("chg")))
        changed = new.filter("chg").limit(1).count()
        labels = new.select("n", "lab")
        if changed == 0:
            return labels.withColumnsRenamed({"n": node, "lab": "component"})
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")


def hashing_encoder(df: DataFrame, text: Column, out_col: str = "embedding",
                    dim: int = 384) -> DataFrame:
    """Offline sentence encoder: hashed word counts scaled to unit length.

    Lowercased letter-digit tokens are hashed into ``dim`` buckets (MurmurHash3,
    as Spark's HashingTF) and the count vector is L2-normalised; empty text
    gives the zero vector.  It needs no model files and runs entirely in the
    JVM.  A trained encoder can be plugged in through ``encode_with_model``.
    """
    tmp = df.withColumn("_tok", word_tokens(text, stopwords=[], lowercase=True))
    tf = HashingTF(numFeatures=dim, inputCol="_tok", outputCol="_tf").transform(tmp)
    normed = Normalizer(p=2.0, inputCol="_tf", outputCol="_nv").transform(tf)
    return normed.withColumn(out_col, vector_to_array("_nv", "float32")).drop("_tok", "_tf", "_nv")


def encode_with_model(df: DataFrame, text: Column, make_predict_fn, dim: int,
                      out_col: str = "embedding", batch_size: int = 32) -> DataFrame:
    """Encode ``text`` with a caller's model through ``predict_batch_udf``.

    ``make_predict_fn()`` is called once per Python worker and returns a
    function from a numpy array of strings to an (n, dim) float array.
    """
    from pyspark.ml.functions import predict_batch_udf
    enc = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                            batch_size=batch_size, input_tensor_shapes=[[-1]])
    return df.withColumn(out_col, enc(F.coalesce(text, F.lit(""))))
