"""Validation, filtering, deduplication and profiling of unified papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import first_per_key, seeded_hash
from ..functions.vectors import dot, norm

PAPER_COLUMNS = ["paper_id", "title", "authors", "abstract", "venue", "year",
                 "categories", "source"]

# Source order for deduplication: bibliography first, then search, then feed.
SOURCE_PRIORITY = ("acl", "s2orc", "arxiv")


def filter_valid(papers: DataFrame, min_year: int = 1990, max_year: int = 2025) -> DataFrame:
    """Papers with a title over 10 characters, an abstract of at least 50, at
    least one author and a year in [min_year, max_year].  A null fails."""
    ok = ((F.length("title") > 10) & (F.length("abstract") >= 50)
          & (F.size("authors") >= 1) & F.col("year").between(min_year, max_year))
    return papers.filter(F.coalesce(ok, F.lit(False)))


def source_rank(c=None, priority=SOURCE_PRIORITY):
    """Position of the source in ``priority``; other sources come last."""
    c = F.col("source") if c is None else c
    expr = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def dedup_by_priority(papers: DataFrame, key: str = "title",
                      priority=SOURCE_PRIORITY) -> DataFrame:
    """One row per exact ``key``: best source by ``priority``, then smallest id.

    A grouped minimum over (priority, paper_id, row) replaces a sort per key,
    so partial aggregation collapses a title held by millions of rows on the
    map side.
    """
    return first_per_key(papers, [key], [source_rank(F.col("source"), priority),
                                         F.col("paper_id")])


def merge_papers(stored: DataFrame, landed: DataFrame, priority=SOURCE_PRIORITY) -> DataFrame:
    """The best paper of each exact title among ``stored`` and ``landed``, and what ``change`` that is.

    Both sides are valid papers. The best source wins, then a stored paper,
    then the smallest id. ``change`` is kept if the winner was stored, replaced
    if it landed over a stored paper of that title, and added otherwise.
    """
    both = stored.select(*PAPER_COLUMNS, F.lit(0).alias("landed")).unionByName(
        landed.select(*PAPER_COLUMNS, F.lit(1).alias("landed")))
    order = F.struct(source_rank(F.col("source"), priority).alias("source_rank"), "landed", *PAPER_COLUMNS)
    best = both.groupBy("title").agg(F.min(order).alias("best"), F.min("landed").alias("first_seen"))
    change = F.when(F.col("best.landed") == 0, "kept").when(F.col("first_seen") == 0, "replaced").otherwise("added")
    return best.select(*[F.col(f"best.{c}").alias(c) for c in PAPER_COLUMNS], change.alias("change"))


def dropped_rows(papers: DataFrame, kept: DataFrame, min_year: int = 1990, max_year: int = 2025) -> DataFrame:
    """The rows of ``papers`` that are not in ``kept``, each with the first rule that dropped it.

    ``kept`` is what :func:`filter_valid` and :func:`dedup_by_priority` left;
    ``outcome`` is short_title, short_abstract, no_authors, bad_year or
    duplicate. Of equal rows only as many count as kept as ``kept`` holds.
    """
    reason = (F.when(F.coalesce(F.length("title"), F.lit(0)) <= 10, "short_title")
              .when(F.coalesce(F.length("abstract"), F.lit(0)) < 50, "short_abstract")
              .when(F.coalesce(F.size("authors"), F.lit(0)) < 1, "no_authors")
              .when(~F.coalesce(F.col("year").between(min_year, max_year), F.lit(False)), "bad_year")
              .otherwise("duplicate"))
    return papers.exceptAll(kept.select(papers.columns)).withColumn("outcome", reason)


def outcome_counts(kept: DataFrame, dropped: DataFrame) -> DataFrame:
    """(source, outcome, n, share): what became of the rows of each source."""
    counts = (kept.select("source", F.lit("kept").alias("outcome")).unionByName(dropped.select("source", "outcome"))
              .groupBy("source", "outcome").agg(F.count("*").alias("n")))
    total = F.sum("n").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("n") / total)


def duplicate_titles(papers: DataFrame) -> DataFrame:
    """Titles held by two or more rows, with every member's source sorted.

    Counts are taken per (title, source) first, so even a title held by a
    third of the corpus is reduced before it reaches one task.
    """
    per_src = (papers.filter(F.col("title").isNotNull())
               .groupBy("title", "source").agg(F.count(F.lit(1)).alias("c")))
    grouped = per_src.groupBy("title").agg(
        F.sum("c").alias("n"),
        F.sort_array(F.collect_list(F.struct(F.col("source").alias("s"), "c"))).alias("parts"))
    return grouped.filter(F.col("n") >= 2).select(
        "title", F.col("n").cast("long").alias("n"),
        F.flatten(F.transform("parts", lambda x: F.array_repeat(x["s"], x["c"].cast("int"))))
        .alias("sources"))


def with_lengths(papers: DataFrame) -> DataFrame:
    """Adds title_len, abstract_len and n_authors (null for null input)."""
    return papers.withColumns({
        "title_len": F.length("title").cast("int"),
        "abstract_len": F.length("abstract").cast("int"),
        "n_authors": F.when(F.col("authors").isNotNull(), F.size("authors")).cast("int"),
    })


def length_profile(papers: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear) and max of year,
    title_len, abstract_len and n_authors."""
    cols = ["year", "title_len", "abstract_len", "n_authors"]
    long = with_lengths(papers).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.column", "x.v")
    agg = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", F.lit(0.25)).alias("q25"),
        F.percentile("v", F.lit(0.5)).alias("median"),
        F.percentile("v", F.lit(0.75)).alias("q75"),
        F.max("v").alias("max"))
    return agg.select("column", F.col("count").cast("long"), "mean", "std", "min", "q25",
                      "median", "q75", "max")


def quality_profile(papers: DataFrame, years=(1990, 2025)) -> DataFrame:
    """(scope, metric, value) rows, scope 'all' and each source, in one pass."""
    lo, hi = years
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PAPER_COLUMNS]
    aggs += [
        F.count_if(F.col("title").isNull() | (F.col("title") == "")).alias("empty_title"),
        F.count_if(F.col("abstract").isNull() | (F.col("abstract") == "")).alias("empty_abstract"),
        F.count_if(F.col("authors").isNull() | (F.size("authors") == 0)).alias("empty_authors"),
        F.count_if(F.col("year").isNull()).alias("year_null"),
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
        F.count_if(F.col("year").isNotNull() & ((F.col("year") < lo) | (F.col("year") > hi)))
        .alias("year_outside"),
    ]
    rolled = papers.rollup("source").agg(*aggs, F.grouping_id().alias("_g"))
    rolled = rolled.withColumn("scope", F.when(F.col("_g") == 1, F.lit("all"))
                               .otherwise(F.col("source"))) \
        .withColumn("empty_abstract_share", F.col("empty_abstract") / F.col("n_rows"))
    metrics = (["n_rows"] + [f"null_{c}" for c in PAPER_COLUMNS]
               + ["empty_title", "empty_abstract", "empty_abstract_share", "empty_authors",
                  "year_null", "year_min", "year_max", "year_outside"])
    return rolled.select("scope", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics])).alias("x")).select("scope", "x.metric", "x.value")


def sample_exact(df: DataFrame, n: int, seed=42, id_col: str = "paper_id") -> DataFrame:
    """Exactly min(n, N) rows without replacement, chosen by a seeded hash of
    the id (then the whole row), independent of partitioning."""
    key = seeded_hash(seed, id_col)
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.withColumn("_k", key).withColumn("_t", tie) \
        .orderBy("_k", id_col, "_t").limit(int(n)).drop("_k", "_t")


def integrity_report(papers: DataFrame, vectors: DataFrame) -> DataFrame:
    """One row per embedding method: counts, repeats, missing and orphan ids."""
    ids = papers.select("paper_id").distinct().withColumn("_in", F.lit(True))
    stats = papers.agg(F.count(F.lit(1)).alias("n_papers"),
                       F.count_distinct("paper_id").alias("n_ids"))
    per = vectors.groupBy("method", "paper_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("embedding").isNull()).alias("nn"))
    per = per.join(ids, "paper_id", "left")
    by_m = per.groupBy("method").agg(
        F.sum("c").alias("n_vectors"), F.count(F.lit(1)).alias("n_vid"),
        F.sum("nn").alias("n_null"), F.count_if(F.col("_in").isNotNull()).alias("n_present"))
    s = stats.first()
    out = by_m.select(
        "method", F.lit(s["n_papers"]).cast("long").alias("n_papers"),
        F.col("n_vectors").cast("long"),
        (F.lit(s["n_papers"]) == F.col("n_vectors")).alias("counts_equal"),
        (F.col("n_vectors") - F.col("n_vid")).cast("long").alias("n_dup"),
        (F.lit(s["n_ids"]) - F.col("n_present")).cast("long").alias("n_missing"),
        (F.col("n_vid") - F.col("n_present")).cast("long").alias("n_orphan"),
        F.col("n_null").cast("long"))
    return out.withColumn("ok", (F.col("n_dup") == 0) & (F.col("n_missing") == 0)
                          & (F.col("n_orphan") == 0) & (F.col("n_null") == 0)
                          & F.col("counts_equal"))


def embedding_drift(stored: DataFrame, fresh: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Cosine between stored and freshly encoded vectors per paper; flags drift.

    ``stored`` and ``fresh`` both have (paper_id, embedding) of one dimension.
    """
    s = stored.select("paper_id", F.col("embedding").alias("s"))
    f = fresh.select("paper_id", F.col("embedding").alias("f"))
    j = s.join(f, "paper_id")
    cos = dot(F.col("s"), F.col("f")) / (norm(F.col("s")) * norm(F.col("f")))
    j = j.withColumn("cosine", F.when(F.size("s") == F.size("f"), cos))
    return j.select("paper_id", "cosine",
                    F.coalesce(F.col("cosine") < threshold, F.lit(True)).alias("drifted"))
