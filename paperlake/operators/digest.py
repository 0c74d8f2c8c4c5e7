"""The research digest: central papers of each category and year."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import top_n
from ..functions.text import padded, word_tokens
from ..functions.vectors import dot, norm, unit_vectors
from ..session import checked_broadcast, cut_lineage
from .summarize import lead_summary_expr


def held_keywords(keywords: Column, text: Column) -> Column:
    """The distinct ``keywords`` whose words follow one another in ``text``, whatever their case, in order."""
    held = F.filter(keywords, lambda k: (F.size(word_tokens(F.lower(k), [])) > 0)
                    & F.contains(padded(word_tokens(F.lower(text), [])), padded(word_tokens(F.lower(k), []))))
    return F.array_sort(F.array_distinct(held))


def research_digest(papers: DataFrame, vectors: DataFrame, labels: DataFrame, taxonomy: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` papers of each category and year closest to the category's centre, with summary and keywords.

    A paper belongs to every category of ``taxonomy`` that one of its labels
    names exactly; labels by 'fallback' don't count. ``vectors`` are
    (paper_id, embedding) of one encoder; papers with none, only zeros or
    several different ones are left out. The centre is the mean unit vector of
    all years. Repeated rows change nothing; ties go to the smaller paper_id.
    """
    named = labels.filter(~F.col("labelled_by").eqNullSafe("fallback")).join(
        F.broadcast(taxonomy.select("category")), "category", "left_semi").select("paper_id", "category").distinct()
    single = vectors.filter("embedding is not null").groupBy("paper_id").agg(
        F.min("embedding").alias("embedding"), F.max("embedding").alias("other")).filter("embedding = other")
    members = cut_lineage(papers.select("paper_id", "year").join(named, "paper_id").join(
        unit_vectors(single, "paper_id", "embedding"), "paper_id"))
    centres = members.groupBy("category").agg(Summarizer.mean(array_to_vector("vec")).alias("m")).select(
        "category", vector_to_array("m").alias("centre"))
    length = norm(F.col("centre"))
    score = F.round(F.when(length > 0, dot(F.col("vec"), F.col("centre")) / length).otherwise(0.0), 9)
    scored = members.join(F.broadcast(centres), "category").select("category", "year", "paper_id", score.alias("score"))
    best = top_n(scored, ["category", "year"], [F.col("score").desc(), F.col("paper_id")], n)
    sizes = members.groupBy("category", "year").agg(F.count("*").alias("n_papers"))
    text = F.concat_ws(" ", "title", "abstract")
    return (papers.select("paper_id", "title", "abstract").join(checked_broadcast(best.join(sizes, ["category", "year"])), "paper_id")
            .join(F.broadcast(taxonomy.select("category", F.col("keywords").alias("known"))), "category")
            .select("category", "year", F.col("rank").cast("int"), "paper_id", "title", "score", "n_papers",
                    lead_summary_expr(F.col("abstract")).alias("summary"), held_keywords(F.col("known"), text).alias("keywords")))
