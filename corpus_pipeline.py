"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that the one before it kept and returns the
same columns. ``run`` writes every stage as a table, so a stage starts from
finished data and a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.llm.exact_copies import exact_copies
from paperlake.llm.phrase_index import contamination
from paperlake.llm.shingle_join import near_duplicate_components
from paperlake.llm.source_mix import mix_sources
from paperlake.llm.toxicity import is_held_out, score_toxicity
from paperlake.session import fresh_table, read_table, run_folder


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row`` that stays the same in every scan: ids may be null or repeat, so decisions go by row.

    The number is made of the file and the place in it. Documents that don't
    come straight from files are written first.
    """
    try:
        placed = docs.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        placed = fresh_table(docs).select("*", "_metadata.file_path", "_metadata.row_index")
    # One short line for each file; the session holds the same list already.
    files = placed.select("file_path").distinct().withColumn("file", F.row_number().over(Window.orderBy("file_path")))
    return (placed.join(F.broadcast(files), "file_path")
            .withColumn("row", F.shiftleft(F.col("file").cast("long"), 40) + F.col("row_index")).select(*docs.columns, "row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row isn't in ``rejected (row)``.

    Rejected rows grow with the documents, so they aren't broadcast however few they look.
    """
    return docs.join(rejected.select("row").hint("merge"), "row", "left_anti").drop("row")


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document of the smallest id in each group of ``groups (row, group)``; a null id stays only where no other is."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    members = fresh_table(groups.join(docs.select("row", "doc_id").hint("merge"), "row").select("group", order.alias("place")))
    first = members.groupBy("group").agg(F.min("place").alias("first"))
    return _without(docs, members.join(first.hint("merge"), "group").filter("place.row != first.row").select("place.row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col("toxic").alias("label"))
    docs = _numbered(docs)
    return _without(docs, score_toxicity(docs, labels, row_col="row").filter("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = _numbered(docs)
    copies = exact_copies(docs, id_col="row").filter("group_size > 1")
    return _one_of_each(docs, copies.select("row", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a five-word shingle overlap of 80% or more."""
    docs = _numbered(docs)
    groups = near_duplicate_components(docs, id_col="row", words=5, percent=80)
    return _one_of_each(docs, groups.select("row", F.col("component_id").alias("group")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    docs = _numbered(docs)
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"), id_col="row")
    return _without(docs, found.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks, numbered by ``copy``."""
    docs = _numbered(docs)
    taken = mix_sources(docs, row_col="row").filter("repeats > 0").select("row", "repeats").hint("merge")
    return (docs.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
            .drop("row", "repeats"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
