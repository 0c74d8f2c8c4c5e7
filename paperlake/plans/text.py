"""Text preparation jobs over the paper corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..operators import text as tops
from ..session import run_folder
from ..sources import stages
from . import inputs
from ..functions import sql_text as _sq
from ..functions import text as _tx


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return tops.clean_text(inputs.papers(spark, root), "abstract", "cleaned_text")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root).select("paper_id", "cleaned_text")


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each raw abstract by profiles learned from labelled text."""
    prof = inputs.language_profiles(spark, root)
    papers = inputs.papers(spark, root)
    if prof is None:
        return papers.select("paper_id", F.lit("unknown").alias("language"))
    return tops.detect_language(papers, prof, "abstract").select("paper_id", "language")


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    return tops.split_sentences(_cleaned(spark, root), "cleaned_text")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return tops.tokenize(_cleaned(spark, root), "cleaned_text").select("paper_id", "tokens")


def lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Base forms by the suffix rule; it gives what a lexicon of the corpus's own words gives, without a join."""
    return tokenize(spark, root).select("paper_id", F.transform("tokens", _tx.suffix_lemma).alias("lemmas"))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return tops.search_terms(inputs.papers(spark, root), "full").select("paper_id", "terms")


def preprocess_corpus(spark: SparkSession, root: str) -> DataFrame:
    return inputs.processed(spark, root, with_language=True)


def corpus_token_stats(spark: SparkSession, root: str) -> DataFrame:
    return tops.corpus_token_stats(inputs.processed(spark, root, with_language=True))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return tops.vocabulary(inputs.processed(spark, root), 1000)


def prepare_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and deduplicate the unified papers, process their text, and
    write the processed table and its vocabulary counts."""
    out = out or run_folder(spark, "prepare_corpus")
    valid = q.dedup_by_priority(q.filter_valid(inputs.papers(spark, root)))
    processed = tops.preprocess_corpus(valid, profiles=inputs.language_profiles(spark, root))
    path = stages.write_stage(processed, out, "cleaned")
    table = spark.read.parquet(path)
    tops.term_counts(table).write.parquet(f"{out}/vocabulary")
    return table


# Reference SQL (DuckDB, over the tables as views) for the jobs above.


CLEANED_ABSTRACTS_SQL = f"SELECT paper_id, {_sq.clean('abstract')} AS cleaned_text FROM paper_corpus"

SENTENCES_SQL = f"""
WITH s AS (SELECT paper_id, {_sq.sentences(_sq.clean('abstract'))} AS l FROM paper_corpus)
SELECT paper_id, (i - 1)::INTEGER AS pos, l[i] AS sentence
FROM (SELECT paper_id, l, unnest(range(1, len(l) + 1)) AS i FROM s)
"""

TOKENS_SQL = f"""
SELECT paper_id, {_sq.word_tokens(_sq.clean('abstract'))} AS tokens FROM paper_corpus
"""

LEMMAS_SQL = f"""
SELECT paper_id, list_transform({_sq.word_tokens(_sq.clean('abstract'))},
  lambda x: regexp_replace(x, '^(.{{2,}})(?:ing|ed|es)$', '\\1')) AS lemmas
FROM paper_corpus
"""

TOP_TERMS_SQL = f"""
WITH t AS (SELECT unnest({_sq.processed_tokens('abstract')}) AS term FROM paper_corpus),
c AS (SELECT term, count(*) AS count FROM t GROUP BY term)
SELECT (row_number() OVER (ORDER BY count DESC, term))::INTEGER AS rank, term, count,
  (SELECT count(*) FROM c) AS vocab_size, (SELECT sum(count) FROM c)::BIGINT AS total_tokens
FROM c ORDER BY count DESC, term LIMIT 1000
"""
