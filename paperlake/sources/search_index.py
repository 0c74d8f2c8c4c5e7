"""A saved search index that grows: postings, term weights and unit vectors.

Every addition of papers is a part of its own: a folder below ``parts`` with
the new papers, postings and vectors. Eight parts of one level are merged into
one of the next, so thousands of small additions leave a few dozen tables to
open, and each paper is rewritten once a level.

A state below ``states`` holds the weights of all terms and lists the parts
that belong to it. The list is written last and makes the state count: what
failed half way is never read, and a search that began before an addition goes
on reading the older parts. Merged parts therefore stay until the owner of the
folder removes them. One job at a time may add papers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import by_repeats, first_per_key
from ..functions.vectors import nonzero_vectors, scaled_to_unit, smallest_vectors
from ..operators import retrieval as rt
from ..operators.text import analyze, search_terms
from ..session import checked_broadcast, cut_lineage, fresh_table
from .stages import finished_tables


# Parts of one level that are merged into one of the next.
PARTS_OF_A_LEVEL = 8
TABLES = ("papers", "postings", "vectors")


def states(spark: SparkSession, index: str) -> list[str]:
    """Folders of the finished states of ``index``; the last one is current."""
    return finished_tables(spark, f"{index}/states", "parts/_SUCCESS")


def parts_of(spark: SparkSession, index: str, state: str) -> list[tuple[str, int]]:
    """Folder and level of each part that belongs to ``state``, oldest first."""
    rows = spark.read.parquet(f"{state}/parts").orderBy("number").collect()
    return [(f"{index}/parts/{r.name}", r.level) for r in rows]


def _saved(spark: SparkSession, parts: list[tuple[str, int]], table: str) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{table}" for folder, _ in parts])


def is_empty(spark: SparkSession, index: str) -> bool:
    """True if no papers were added to ``index`` yet."""
    return not states(spark, index)


def _merged(spark: SparkSession, index: str, parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """The parts after merging every full level, lowest first."""
    while len(parts) >= PARTS_OF_A_LEVEL and parts[-PARTS_OF_A_LEVEL][1] == parts[-1][1]:
        full, level = parts[-PARTS_OF_A_LEVEL:], parts[-1][1]
        folder = f"{index}/parts/{uuid.uuid4().hex}"
        for table in TABLES:
            _saved(spark, full, table).write.parquet(f"{folder}/{table}")
        parts = [*parts[:-PARTS_OF_A_LEVEL], (folder, level + 1)]
    return parts


def add_papers(spark: SparkSession, index: str, papers: DataFrame, vectors: DataFrame) -> None:
    """Add ``papers (paper_id, title, abstract)`` and ``vectors (paper_id, embedding)`` to ``index``.

    What the index already holds of a paper id stays as it is. Of several rows
    of one id the smallest counts; null and zero vectors are left out.
    """
    known = states(spark, index)
    earlier = parts_of(spark, index, known[-1]) if known else []
    new, repeated = by_repeats(papers.select("paper_id", "title", "abstract"), "paper_id")
    if repeated is not None:
        new = new.unionByName(first_per_key(repeated, ["paper_id"], []))
    found = scaled_to_unit(nonzero_vectors(smallest_vectors(vectors), "paper_id", "embedding", "embedding"), "embedding")
    if earlier:
        new = new.join(_saved(spark, earlier, "papers"), "paper_id", "left_anti")
        found = found.join(_saved(spark, earlier, "vectors"), "paper_id", "left_anti")
    new = fresh_table(search_terms(new).select("paper_id", "terms"))
    if earlier and new.isEmpty() and found.isEmpty():
        return
    added = f"{index}/parts/{uuid.uuid4().hex}"
    new.select("paper_id", F.size("terms").alias("dl")).write.parquet(f"{added}/papers")
    rt.postings_of(new).write.parquet(f"{added}/postings")
    found.write.parquet(f"{added}/vectors")

    frequencies = spark.read.parquet(f"{added}/postings").groupBy("term").agg(F.count("*").alias("df"))
    if known:
        before = spark.read.parquet(f"{known[-1]}/terms").select("term", "df")
        frequencies = frequencies.unionByName(before).groupBy("term").agg(F.sum("df").alias("df"))
    parts = _merged(spark, index, [*earlier, (added, 0)])
    n_docs, mean_length = _saved(spark, parts, "papers").agg(F.count("*"), F.avg("dl")).first()
    weights = rt.term_weights(frequencies, n_docs).withColumn("avgdl", F.lit(float(mean_length or 0.0)))
    state = f"{index}/states/{len(known):09d}-{uuid.uuid4().hex}"
    weights.write.parquet(f"{state}/terms")
    rows = [(i, folder.rsplit("/", 1)[1], level) for i, (folder, level) in enumerate(parts)]
    spark.createDataFrame(rows, "number int, name string, level int").coalesce(1).write.parquet(f"{state}/parts")


def stored_vectors(spark: SparkSession, index: str) -> DataFrame:
    """(paper_id, embedding): the saved unit vectors."""
    return _saved(spark, parts_of(spark, index, states(spark, index)[-1]), "vectors")


def search(spark: SparkSession, index: str, queries: DataFrame, query_vectors: DataFrame, k: int = 10,
           expand_k: int = 50, weights: tuple[float, float] = (0.3, 0.7)) -> DataFrame:
    """Hybrid hits of ``queries (query_id, query)`` from the saved tables alone.

    Only weights of terms that some query asks for leave their table.
    """
    state = states(spark, index)[-1]
    parts = parts_of(spark, index, state)
    asked = queries.select(F.explode(analyze(F.col("query"))).alias("term")).distinct()
    known = spark.read.parquet(f"{state}/terms").join(checked_broadcast(asked), "term", "left_semi")
    postings = _saved(spark, parts, "postings").join(checked_broadcast(known), "term")
    lexical = cut_lineage(rt.bm25_search(postings, queries, expand_k))
    dense = cut_lineage(rt.dense_search(_saved(spark, parts, "vectors"), query_vectors, expand_k))
    return rt.hybrid_search(lexical, dense, weights, k)
