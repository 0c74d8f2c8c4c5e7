"""Jobs for readers: the reading list of a lab and the research digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import digest
from ..operators import reading_list as rl
from ..session import read_table, run_folder
from ..sources import stages
from . import inputs
from .corpus import dedup_by_priority

READING_LIST = "origin string, paper_id string, rank long, predicted string, include_probability double, because array<string>"


def rank_reading_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Put all undecided papers in reading order by what a lab decided on others.

    The decisions are the labels of ``screened_papers``; undecided are those
    without one and the whole corpus. Under ``out`` lie the ``model``, its
    ``accuracy`` on a fifth of the decisions that a second model never saw,
    and the ``reading_list``. Without decisions there are no rows.
    """
    out = out or run_folder(spark, "rank_reading_list")
    screened = read_table(spark, root, "screened_papers")
    decided = screened.filter("label is not null")
    if decided.isEmpty():
        return spark.createDataFrame([], READING_LIST)
    held_out = F.crc32("paper_id") % 5 == 0
    known, unseen = decided.filter(~held_out), decided.filter(held_out)
    if not known.isEmpty():
        right = rl.learn_decisions(known).transform(rl.with_words(unseen)).agg(
            F.count("*").alias("papers"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
        right.write.parquet(f"{out}/accuracy")
    model = rl.learn_decisions(decided)
    model.write().save(f"{out}/model")
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("abstract", F.lit("")))
    texts = screened.filter("label is null").select(F.lit("screened").alias("origin"), "paper_id", "text").unionByName(
        inputs.papers(spark, root).select(F.lit("corpus").alias("origin"), "paper_id", text.alias("text")))
    return spark.read.parquet(stages.write_stage(rl.rank_reading_list(model, texts), out, "reading_list"))


def research_digest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For every category and year the five papers closest to the category's centre, written to ``digest`` under ``out``."""
    out = out or run_folder(spark, "research_digest")
    table = digest.research_digest(dedup_by_priority(spark, root), inputs.minilm(spark, root).select("paper_id", "embedding"),
                                   inputs.labels(spark, root), inputs.taxonomy(spark, root))
    return spark.read.parquet(stages.write_stage(table, out, "digest"))
