"""Corpus jobs: ingest the landed sources, unify, validate, deduplicate,
profile and store the paper table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import hashing_encoder
from ..operators import authors
from ..operators import quality as q
from ..operators import retrieval as rt
from ..operators import text as tops
from ..session import read_table, run_folder
from ..sources import landed, stages
from . import inputs


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_feed(read_table(spark, root, "feed_entries"))


def ingest_bibtex(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_bibtex(read_table(spark, root, "bib_files"))


def normalize_bib(spark: SparkSession, root: str) -> DataFrame:
    return landed.normalize_bib(ingest_bibtex(spark, root))


def ingest_scholar(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_scholar(read_table(spark, root, "scholar_pages"))


def map_authors(spark: SparkSession, root: str) -> DataFrame:
    """Output, citations, co-authors and group of every author of the collected literature."""
    return authors.map_authors(ingest_scholar(spark, root))


def unify_sources(spark: SparkSession, root: str) -> DataFrame:
    return landed.unify_sources({"arxiv": ingest_feed(spark, root),
                                 "acl": normalize_bib(spark, root),
                                 "s2orc": ingest_scholar(spark, root)})


def build_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the three landed sources, unify them (written before filtering),
    keep valid rows, deduplicate by title and write the complete table."""
    out = out or run_folder(spark, "build_corpus")
    unified = unify_sources(spark, root)
    upath = stages.write_stage(unified, out, "unified")
    unified = spark.read.parquet(upath)
    bad = landed.unreadable_responses(read_table(spark, root, "scholar_pages"))
    stages.write_json_summary(spark, f"{out}/ingest_report", {"unreadable_responses": bad})
    complete = q.with_lengths(q.dedup_by_priority(q.filter_valid(unified)))
    cpath = stages.write_stage(complete, out, "complete")
    return spark.read.parquet(cpath)


def audit_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the corpus and account for every landed record.

    Dropped records go to the table ``quarantine`` under ``out`` with the rule
    that dropped them; the result counts outcomes per source.
    """
    out = out or run_folder(spark, "audit_build")
    complete = build_corpus(spark, root, out)
    unified = spark.read.parquet(f"{out}/unified")
    dropped = spark.read.parquet(stages.write_stage(q.dropped_rows(unified, complete), out, "quarantine"))
    return q.outcome_counts(complete, dropped)


def update_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge newly landed records into the stored corpus.

    The updated table goes to ``corpus`` under ``out``, the number of papers
    kept, replaced and added to ``changes``.
    """
    out = out or run_folder(spark, "update_corpus")
    merged = q.merge_papers(q.filter_valid(inputs.papers(spark, root)), q.filter_valid(unify_sources(spark, root)))
    table = q.with_lengths(merged).select(*q.PAPER_COLUMNS, "title_len", "abstract_len", "n_authors", "change")
    table = spark.read.parquet(stages.write_stage(table, out, "corpus"))
    stages.write_stage(table.groupBy("change").count(), out, "changes")
    return table


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return q.quality_profile(inputs.papers(spark, root))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_titles(inputs.papers(spark, root))


def filter_valid(spark: SparkSession, root: str) -> DataFrame:
    return q.filter_valid(inputs.papers(spark, root))


def dedup_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return q.dedup_by_priority(q.filter_valid(inputs.papers(spark, root)))


def length_profile(spark: SparkSession, root: str) -> DataFrame:
    return q.length_profile(inputs.papers(spark, root))


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    return q.sample_exact(inputs.papers(spark, root), 10000, 42)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return q.integrity_report(inputs.papers(spark, root), inputs.vectors(spark, root))


def embedding_drift(spark: SparkSession, root: str, n: int = 3, threshold: float = 0.85,
                    encode=None, stored: DataFrame | None = None) -> DataFrame:
    """Re-encode a seeded sample of papers and flag stored vectors that no longer match.

    ``encode`` turns (paper_id, t) into (paper_id, embedding) and must be the
    model that made ``stored``, by default the folder's 'minilm' vectors.
    Vectors of different models can't be compared, so without ``encode`` both
    sides come from the offline word-count encoder.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))

    def offline(texts: DataFrame) -> DataFrame:
        return hashing_encoder(texts, F.col("t"), "embedding", 384).select("paper_id", "embedding")

    papers = inputs.papers(spark, root)
    if stored is None:
        stored = inputs.minilm(spark, root) if encode else offline(papers.select("paper_id", text.alias("t")))
    stored = stored.filter(F.col("embedding").isNotNull()).groupBy("paper_id").agg(F.min("embedding").alias("embedding"))
    sample = q.sample_exact(papers.join(stored.select("paper_id"), "paper_id", "left_semi"), n, 42)
    return q.embedding_drift(stored, (encode or offline)(sample.select("paper_id", text.alias("t"))), threshold)


def embedding_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the vectors partitioned by method and describe each set."""
    out = out or run_folder(spark, "embedding_manifest")
    _, mpath = stages.store_embeddings(inputs.vectors(spark, root), out)
    return spark.read.parquet(mpath).select("method", "n_rows", "n_papers", "dim", "n_null",
                                            "n_bad_dim")


def stage_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checkpoint the cleaned and labelled stages, then reload the richest one."""
    out = out or run_folder(spark, "stage_tables")
    processed = inputs.processed(spark, root)
    stages.write_stage(processed, out, "cleaned")
    labelled = processed.join(rt.smallest_label(inputs.labels(spark, root)), "paper_id", "left")
    stages.write_stage(labelled, out, "labelled")
    stage, df = stages.read_latest(spark, out)
    return df.withColumn("stage", F.lit(stage))


def load_or_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the lexical index once, then serve it from its saved copy."""
    out = out or run_folder(spark, "load_or_build")
    path = f"{out}/bm25_index"

    def build():
        return rt.bm25_index(tops.search_terms(inputs.papers(spark, root), "full"))

    stages.load_or_build(spark, path, build)
    return stages.load_or_build(spark, path, build)


# Reference SQL (DuckDB, over the tables as views) for the jobs above.

_VALID = ("SELECT * FROM paper_corpus WHERE length(title) > 10 AND length(abstract) >= 50 "
          "AND len(authors) >= 1 AND year BETWEEN 1990 AND 2025")

VALID_PAPERS_SQL = _VALID

BEST_PAPER_PER_TITLE_SQL = f"""
SELECT paper_id, title, authors, abstract, venue, year, categories, source FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY
    CASE source WHEN 'acl' THEN 0 WHEN 's2orc' THEN 1 WHEN 'arxiv' THEN 2 ELSE 3 END,
    paper_id) AS rn
  FROM ({_VALID})) WHERE rn = 1
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n, list_sort(list(source)) AS sources
FROM paper_corpus WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""

QUALITY_PROFILE_SQL = """
WITH g AS (
  SELECT CASE WHEN grouping(source) = 1 THEN 'all' ELSE source END AS scope,
    count(*)::DOUBLE AS n_rows,
    count(*) FILTER (WHERE paper_id IS NULL)::DOUBLE AS null_paper_id,
    count(*) FILTER (WHERE title IS NULL)::DOUBLE AS null_title,
    count(*) FILTER (WHERE authors IS NULL)::DOUBLE AS null_authors,
    count(*) FILTER (WHERE abstract IS NULL)::DOUBLE AS null_abstract,
    count(*) FILTER (WHERE venue IS NULL)::DOUBLE AS null_venue,
    count(*) FILTER (WHERE year IS NULL)::DOUBLE AS null_year,
    count(*) FILTER (WHERE categories IS NULL)::DOUBLE AS null_categories,
    count(*) FILTER (WHERE source IS NULL)::DOUBLE AS null_source,
    count(*) FILTER (WHERE title IS NULL OR title = '')::DOUBLE AS empty_title,
    count(*) FILTER (WHERE abstract IS NULL OR abstract = '')::DOUBLE AS empty_abstract,
    (count(*) FILTER (WHERE abstract IS NULL OR abstract = ''))::DOUBLE / count(*)
      AS empty_abstract_share,
    count(*) FILTER (WHERE authors IS NULL OR len(authors) = 0)::DOUBLE AS empty_authors,
    count(*) FILTER (WHERE year IS NULL)::DOUBLE AS year_null,
    min(year)::DOUBLE AS year_min, max(year)::DOUBLE AS year_max,
    count(*) FILTER (WHERE year < 1990 OR year > 2025)::DOUBLE AS year_outside
  FROM paper_corpus GROUP BY GROUPING SETS ((source), ()))
SELECT scope, x.metric AS metric, x.value AS value FROM (SELECT scope, unnest([
    {'metric': 'n_rows', 'value': n_rows},
    {'metric': 'null_paper_id', 'value': null_paper_id},
    {'metric': 'null_title', 'value': null_title},
    {'metric': 'null_authors', 'value': null_authors},
    {'metric': 'null_abstract', 'value': null_abstract},
    {'metric': 'null_venue', 'value': null_venue},
    {'metric': 'null_year', 'value': null_year},
    {'metric': 'null_categories', 'value': null_categories},
    {'metric': 'null_source', 'value': null_source},
    {'metric': 'empty_title', 'value': empty_title},
    {'metric': 'empty_abstract', 'value': empty_abstract},
    {'metric': 'empty_abstract_share', 'value': empty_abstract_share},
    {'metric': 'empty_authors', 'value': empty_authors},
    {'metric': 'year_null', 'value': year_null},
    {'metric': 'year_min', 'value': year_min},
    {'metric': 'year_max', 'value': year_max},
    {'metric': 'year_outside', 'value': year_outside}
  ]) AS x FROM g)
"""

LENGTH_PROFILE_SQL = """
WITH l AS (SELECT year::DOUBLE AS year, length(title)::DOUBLE AS title_len,
                  length(abstract)::DOUBLE AS abstract_len, len(authors)::DOUBLE AS n_authors
           FROM paper_corpus),
u AS (UNPIVOT l ON year, title_len, abstract_len, n_authors INTO NAME "column" VALUE v)
SELECT "column", count(v) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
  quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM u GROUP BY "column"
"""

SEEDED_SAMPLE_SQL = """
SELECT * FROM paper_corpus ORDER BY md5('42:' || paper_id), paper_id LIMIT 10000
"""

VECTOR_INTEGRITY_SQL = """
WITH ids AS (SELECT DISTINCT paper_id FROM paper_corpus),
pv AS (SELECT method, paper_id, count(*) AS c,
              count(*) FILTER (WHERE embedding IS NULL) AS nn
       FROM paper_vectors GROUP BY method, paper_id),
m AS (SELECT method, sum(c) AS n_vectors, count(*) AS n_vid, sum(nn) AS n_null,
             count(*) FILTER (WHERE paper_id IN (SELECT paper_id FROM ids)) AS n_present
      FROM pv GROUP BY method),
s AS (SELECT (SELECT count(*) FROM paper_corpus) AS n_papers, (SELECT count(*) FROM ids) AS n_ids)
SELECT method, n_papers, n_vectors, n_papers = n_vectors AS counts_equal,
  n_vectors - n_vid AS n_dup, n_ids - n_present AS n_missing, n_vid - n_present AS n_orphan,
  n_null, (n_vectors - n_vid = 0 AND n_ids - n_present = 0 AND n_vid - n_present = 0
           AND n_null = 0 AND n_papers = n_vectors) AS ok
FROM m, s
"""

EMBEDDING_MANIFEST_SQL = """
WITH per AS (SELECT method, count(*) AS n_rows, count(DISTINCT paper_id) AS n_papers,
                    max(len(embedding)) AS dim,
                    count(*) FILTER (WHERE embedding IS NULL) AS n_null
             FROM paper_vectors GROUP BY method)
SELECT per.method, n_rows, n_papers, dim, n_null,
  (SELECT count(*) FROM paper_vectors v WHERE v.method = per.method
     AND v.embedding IS NOT NULL AND len(v.embedding) <> per.dim) AS n_bad_dim
FROM per
"""

FEED_PAPERS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_category, entry_id
                                                       ORDER BY fetched_at DESC) AS rn
                          FROM feed_entries) WHERE rn = 1),
r AS (SELECT fetch_category AS category, regexp_extract(entry_id, '[^/]*$') AS paper_id, title,
             list_transform(authors, lambda a: a.name) AS authors,
             regexp_replace(summary, '\\r\\n|\\n|\\r', ' ', 'g') AS abstract, 'arXiv' AS venue,
             year(timezone('UTC', published))::INTEGER AS year, categories,
             timezone('UTC', published) AS published, pdf_url
      FROM l)
SELECT category, paper_id, title, authors, abstract, venue, year, categories, published, pdf_url
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY published DESC, paper_id) AS k
      FROM r) WHERE k <= 5000
"""

SCHOLAR_PAPERS_SQL = """
WITH ok AS (SELECT response_id, json_transform(body, '{"data": [{"paperId": "VARCHAR",
    "title": "VARCHAR", "abstract": "VARCHAR", "authors": [{"authorId": "VARCHAR",
    "name": "VARCHAR"}], "year": "INTEGER", "venue": "VARCHAR", "citationCount": "INTEGER",
    "fieldsOfStudy": ["VARCHAR"]}]}') AS r
  FROM scholar_pages WHERE status = 200 AND body IS NOT NULL AND json_valid(body)),
recs AS (SELECT response_id, unnest(r.data) AS rec, generate_subscripts(r.data, 1) AS pos
         FROM ok WHERE r.data IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rec.paperId
                                                       ORDER BY response_id, pos) AS rn
                          FROM recs WHERE rec.paperId IS NOT NULL AND rec.paperId <> '')
           WHERE rn = 1)
SELECT rec.paperId AS paper_id, rec.title AS title, rec.abstract AS abstract,
  coalesce(list_transform(rec.authors, lambda a: a.name), []) AS authors, rec.year AS year,
  coalesce(rec.venue, '') AS venue, rec.citationCount AS citation_count,
  coalesce(rec.fieldsOfStudy, []) AS fields_of_study
FROM firsts WHERE length(rec.title) > 0 AND length(rec.abstract) > 0
"""
