"""Alerts for new preprints that mention the keywords of a category.

The feed is read as a stream and every mention of a keyword is appended to a
table, together with the stream's progress, so a restart neither loses nor
repeats one. An alert is the earliest of a preprint's mentions: repeated rows,
later versions and cross-listings add mentions but no second alert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import padded, word_tokens
from ..session import checked_broadcast, read_table, run_folder
from .feed_upsert import with_versions

MENTIONS = "category string, base_id string, fetched_at timestamp, keyword string"


def keyword_mentions(entries: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(category, base_id, fetched_at, keyword) for each keyword whose words follow one another in an entry.

    Words are runs of letters and digits in lower case. An entry meets only
    the keywords that start with one of its words.
    """
    keywords = taxonomy.select("category", F.explode("keywords").alias("keyword")).withColumn(
        "keyword_words", word_tokens(F.lower("keyword"), []))
    keywords = keywords.filter(F.size("keyword_words") > 0).select(
        "category", "keyword", F.col("keyword_words")[0].alias("word"), padded(F.col("keyword_words")).alias("wanted"))
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit("")))
    words = with_versions(entries).select("base_id", "fetched_at", word_tokens(F.lower(text), []).alias("words"))
    words = words.select("base_id", "fetched_at", padded(F.col("words")).alias("text"),
                         F.explode(F.array_distinct("words")).alias("word"))
    return words.join(checked_broadcast(keywords), "word").filter(F.contains("text", "wanted")).select(
        "category", "base_id", "fetched_at", "keyword")


def first_alerts(mentions: DataFrame) -> DataFrame:
    """(category, base_id, alerted_at, matched): the earliest mentions of each category and preprint."""
    moments = mentions.groupBy("category", "base_id", "fetched_at").agg(F.sort_array(F.collect_set("keyword")).alias("matched"))
    first = F.min(F.struct(F.col("fetched_at").isNull(), "fetched_at", "matched")).alias("first")
    return moments.groupBy("category", "base_id").agg(first).select(
        "category", "base_id", F.col("first.fetched_at").alias("alerted_at"), "first.matched")


def alert_new_papers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Process the feed entries that arrived since the last run with the same ``out``; return all alerts so far.

    Mentions and progress lie under ``out``; each run writes the alerts to a new table in ``alerts``.
    """
    out = out or run_folder(spark, "alert_new_papers")
    schema = read_table(spark, root, "feed_entries").schema
    # A stream takes a plain path for a folder; a pattern may also match a table stored as one file.
    feed = spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/feed_entries.parque[t]")
    mentions = keyword_mentions(feed, read_table(spark, root, "taxonomy"))
    mentions.writeStream.format("parquet").option("checkpointLocation", f"{out}/progress").trigger(
        availableNow=True).start(f"{out}/mentions").awaitTermination()
    alerts = f"{out}/alerts/{uuid.uuid4().hex}"
    first_alerts(spark.read.schema(MENTIONS).parquet(f"{out}/mentions")).write.parquet(alerts)
    return spark.read.parquet(alerts)


# Reference SQL (DuckDB, over the tables as views) for the job above.

FIRST_KEYWORD_ALERTS_SQL = r"""
WITH k AS (SELECT category, keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{N}]+') AS words
           FROM (SELECT category, unnest(keywords) AS keyword FROM taxonomy)),
p AS (SELECT category, keyword, ' ' || array_to_string(words, ' ') || ' ' AS wanted FROM k WHERE len(words) > 0),
f AS (SELECT regexp_replace(regexp_extract(entry_id, '[^/]*$'), 'v[0-9]+$', '') AS base_id, fetched_at,
        ' ' || array_to_string(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(summary, '')),
                                                  '[\p{L}\p{N}]+'), ' ') || ' ' AS text FROM feed_entries),
m AS (SELECT category, base_id, fetched_at, keyword FROM f JOIN p ON contains(text, wanted)),
t AS (SELECT category, base_id, min(fetched_at) AS alerted_at FROM m GROUP BY ALL)
SELECT t.category, t.base_id, alerted_at, list_sort(list(DISTINCT keyword)) AS matched
FROM t JOIN m ON t.category = m.category AND t.base_id = m.base_id AND t.alerted_at = m.fetched_at GROUP BY ALL
"""
