"""The people behind the papers: output, impact, co-authors and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import connected_components
from ..session import fresh_table


def map_authors(papers: DataFrame) -> DataFrame:
    """(author, n_papers, citations, h_index, n_coauthors, group_name, group_size) from ``papers (authors, citation_count)``.

    Names are compared exactly; null and empty ones are left out, and a name
    counts once a paper. A null citation count is 0. Authors linked by any
    chain of shared papers form a group, named after its smallest member.

    Papers are counted for each author and number of citations first, so the
    h-index of a name on very many papers reads a short table. In a group,
    each paper links its authors to its first one, not all to each other.
    """
    names = F.array_distinct(F.filter("authors", lambda a: a.isNotNull() & (a != "")))
    teams = fresh_table(papers.select(names.alias("team"), F.coalesce("citation_count", F.lit(0)).cast("long").alias("cited"))
                        .filter(F.size("team") > 0))
    alike = teams.select(F.explode("team").alias("author"), "cited").groupBy("author", "cited").agg(F.count("*").alias("n"))
    as_cited = F.sum("n").over(Window.partitionBy("author").orderBy(F.col("cited").desc()))
    output = alike.withColumn("h", F.greatest(F.least("cited", as_cited), F.lit(0))).groupBy("author").agg(
        F.sum("n").alias("n_papers"), F.sum(F.col("n") * F.col("cited")).alias("citations"), F.max("h").cast("int").alias("h_index"))

    lists = teams.filter(F.size("team") > 1).select(F.array_sort("team").alias("team")).distinct()
    met = lists.select("team", F.explode("team").alias("author")).select("author", F.explode("team").alias("other"))
    coauthors = met.filter("author != other").distinct().groupBy("author").agg(F.count("*").alias("n_coauthors"))

    links = fresh_table(lists.select(F.col("team")[0].alias("src"), F.explode("team").alias("dst")).filter("src != dst").distinct())
    groups = connected_components(output.select(F.col("author").alias("node")), links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    groups = groups.join(sizes, "component").select(F.col("node").alias("author"), F.col("component").alias("group_name"), "group_size")
    return output.join(coauthors, "author", "left").join(groups, "author").select(
        "author", "n_papers", "citations", "h_index", F.coalesce("n_coauthors", F.lit(0)).cast("long").alias("n_coauthors"),
        "group_name", "group_size")
