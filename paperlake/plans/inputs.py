"""Inputs shared by the jobs: the corpus tables under a folder, read once per
job, and the derived tables several jobs start from."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text as tops
from ..session import has_table, read_table


def papers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "paper_corpus")


def vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "paper_vectors")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "paper_labels")


def taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxonomy")


def judgments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "judgments")


def language_profiles(spark: SparkSession, root: str) -> PipelineModel | None:
    """Character n-gram language profiles learned from the labelled text
    table ``documents`` (text, lang) when the folder holds one."""
    if not has_table(spark, root, "documents"):
        return None
    docs = read_table(spark, root, "documents").select("text", "lang")
    return tops.language_profiles(docs, "text", "lang")


def processed(spark: SparkSession, root: str, with_language: bool = False) -> DataFrame:
    """The processed table of the whole corpus (preprocess_corpus defaults).

    Language detection is the costly part; it runs only when asked, and the
    language column is 'unknown' otherwise.
    """
    prof = language_profiles(spark, root) if with_language else None
    return tops.preprocess_corpus(papers(spark, root), profiles=prof)


def minilm(spark: SparkSession, root: str) -> DataFrame:
    return vectors(spark, root).filter(F.col("method") == "minilm")
