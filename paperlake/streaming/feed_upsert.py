"""Incremental upsert of preprint feed entries into a table of the newest
version of each preprint.

The stream is read with Structured Streaming; every micro-batch is folded
into the target with ``foreachBatch``.  The fold is associative and
commutative (best row by version, then latest fetch, then smallest category;
union of categories; count of rows), so arrival order and late rows do not
change the result.  Each batch writes only its own folded rows, in a table
named by the batch id, and now and then all batches so far are merged into a
snapshot; readers merge the newest snapshot with the batches after it.  One
finished table per batch id counts, so a batch that is replayed after a
restart loses no row and counts none twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.stages import finished_tables

BATCHES_PER_SNAPSHOT = 50

STATE_COLUMNS = ["base_id", "version", "title", "summary", "categories", "published",
                 "updated", "fetched_at", "n_rows"]


def with_versions(entries: DataFrame) -> DataFrame:
    """Adds base_id (id after the last '/', version suffix removed) and version."""
    tail = F.substring_index("entry_id", "/", -1)
    return entries.withColumns({
        "base_id": F.regexp_replace(tail, r"v[0-9]+$", ""),
        "version": F.expr(r"try_cast(regexp_extract(substring_index(entry_id, '/', -1), "
                          r"'v([0-9]+)$', 1) as int)"),
    })


def _partial(entries: DataFrame) -> DataFrame:
    """Per base id state of a set of feed rows."""
    v = with_versions(entries)
    key = F.struct(F.negative(F.coalesce("version", F.lit(-1))).alias("nv"),
                   F.negative(F.unix_micros("fetched_at")).alias("nf"),
                   F.col("fetch_category").alias("cat"),
                   "version", "title", "summary", "published", "updated", "fetched_at")
    return v.groupBy("base_id").agg(
        F.min(key).alias("best"), F.collect_set("categories").alias("cats"),
        F.count(F.lit(1)).alias("n_rows")).select(
        "base_id", "best",
        F.array_sort(F.array_distinct(F.flatten("cats"))).alias("categories"), "n_rows")


def merge_states(states: DataFrame) -> DataFrame:
    """Fold state rows of the same base id into one."""
    return states.groupBy("base_id").agg(
        F.min("best").alias("best"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("categories"),
        F.sum("n_rows").alias("n_rows"))


def final_table(state: DataFrame) -> DataFrame:
    """The published columns of a state table."""
    return state.select("base_id", F.col("best.version").alias("version"),
                        F.col("best.title").alias("title"), F.col("best.summary").alias("summary"),
                        "categories", F.col("best.published").alias("published"),
                        F.col("best.updated").alias("updated"),
                        F.col("best.fetched_at").alias("fetched_at"),
                        F.col("n_rows").cast("long").alias("n_rows"))


def _finished(spark: SparkSession, target: str) -> dict[tuple[str, int], str]:
    """(kind, batch id) -> path of one finished table; the kind is batch or snapshot."""
    found = {}
    for path in finished_tables(spark, target):
        kind, batch_id, _ = path.rsplit("/", 1)[-1].split("-")
        found.setdefault((kind, int(batch_id)), path)
    return found


def _state(spark: SparkSession, target: str) -> DataFrame:
    """One state row per base id over all finished batches."""
    found = _finished(spark, target)
    newest = max((batch_id for kind, batch_id in found if kind == "snapshot"), default=-1)
    paths = [path for (kind, batch_id), path in found.items()
             if (kind == "batch" and batch_id > newest) or (kind, batch_id) == ("snapshot", newest)]
    if not paths:
        raise FileNotFoundError(f"no finished batch under {target}")
    return merge_states(spark.read.parquet(*paths))


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Add one micro-batch to the target table, unless an earlier run finished it."""
    found = _finished(spark, target)
    if ("batch", batch_id) not in found:
        _partial(batch).write.parquet(f"{target}/batch-{batch_id}-{uuid.uuid4().hex}")
    if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0 and ("snapshot", batch_id) not in found:
        _state(spark, target).write.parquet(f"{target}/snapshot-{batch_id}-{uuid.uuid4().hex}")


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The current table: the newest version of every preprint seen so far."""
    return final_table(_state(spark, target))


def run_upsert(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
               glob: str | None = None, max_files: int | None = None,
               stop_after: int | None = None) -> None:
    """Process every feed file available under ``source`` into ``target``.

    ``stop_after`` ends the query after that many micro-batches (a controlled
    stop, as an operator would do); a later call resumes from the checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    seen = []

    def handle(df, batch_id):
        upsert_batch(spark, df, batch_id, target)
        seen.append(batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if stop_after is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while len(seen) < stop_after and q.isActive:
            q.awaitTermination(0.5)
            if q.exception() is not None:
                raise q.exception()
            if not q.status["isDataAvailable"] and not q.status["isTriggerActive"] and seen:
                break
    finally:
        q.stop()


def upsert_feed_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the landed feed table under ``root`` into an upserted table."""
    out = out or run_folder(spark, "upsert_feed_stream")
    schema = spark.read.parquet(f"{root.rstrip('/')}/feed_entries.parquet").schema
    # A stream takes a plain path for a folder; a pattern may also match a table stored as one file.
    run_upsert(spark, f"{root.rstrip('/')}/feed_entries.parque[t]", schema, f"{out}/table", f"{out}/checkpoint")
    return read_target(spark, f"{out}/table")
