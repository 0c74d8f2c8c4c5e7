"""Exact duplicates, found through an extendible-hash index on shared files.

Index entries are dealt to buckets by the leading bits of their key. A bucket
that holds too many keys is split by one more bit; when it already uses all
bits of the directory, the directory doubles. Each bucket has one owner task,
which walks the chain of entries under every key and compares their bytes, so
a hash collision never merges two texts. The finished index lies in the shared
folder, one Parquet partition for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.filters import repeated_names
from paperlake.session import fresh_table, read_table, run_folder

# The directory has at most 2**16 slots; fuller buckets grow longer.
MOST_DEPTH = 16
SPACES = r"[\x20\x09-\x0D]+"


def directory(cells: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every slot, given the number of keys under each of 2**16 prefixes.

    The directory has a power of two slots, just enough for its deepest
    bucket. Shallower buckets fill several slots.
    """
    slots = np.zeros(1, np.int64)
    depth, buckets, overfull = 0, 1, [0] if cells.sum() > capacity else []
    while overfull and depth < MOST_DEPTH:
        depth += 1
        slots = np.repeat(slots, 2)
        sums = cells.reshape(1 << depth, -1).sum(axis=1)
        for prefix in overfull:
            slots[2 * prefix + 1] = buckets
            buckets += 1
        overfull = [child for prefix in overfull for child in (2 * prefix, 2 * prefix + 1) if sums[child] > capacity]
    return slots


def _entries(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """One entry for each text of a batch whose key may occur again."""
    repeats, slots = shared.value
    shift = np.uint64(64 - (len(slots).bit_length() - 1))
    for batch in batches:
        keys = batch.column("key").to_numpy().view(np.uint64)
        batch = batch.filter(pa.array(repeats.may_hold(keys)))
        if not len(batch):
            continue
        equal = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate([("id", "min"), ([], "count_all")])
        keys = equal.column("key").to_numpy().view(np.uint64)
        slot = np.zeros(len(keys), np.int64) if len(slots) == 1 else (keys >> shift).astype(np.int64)
        yield from pa.table({"bucket": slots[slot], "key": equal["key"], "text": equal["text"],
                             "keep_id": equal["id_min"], "n": equal["count_all"]}).to_batches()


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the entries under each key that hold the same bytes; input is sorted by key."""
    schema, at, chain = None, None, {}

    def finished() -> Iterator[pa.RecordBatch]:
        if chain:
            rows = [(*at, text, keep, n) for text, (keep, n) in chain.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for bucket, key, text, keep, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, key) != at:
                yield from finished()
                at, chain = (bucket, key), {}
            old, count = chain.get(text, (None, 0))
            chain[text] = (keep if old is None else old if keep is None else min(old, keep), count + n)
    yield from finished()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 10_000) -> DataFrame:
    """For each row: the id that stays of its group of equal texts.

    Texts are equal when they are the same after every run of ASCII white
    space is replaced by one space. Returns ``id_col``, ``keep_id`` (the
    smallest id of the group), ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text. ``capacity`` bounds the keys in a bucket.

    A null text counts as empty. A null id stays only where a group has no
    other. Rows that repeat the id that stays are all marked as kept. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    rows = fresh_table(docs.select("id", "key", F.sha2("text", 256).alias("text_sha256")))

    cells = np.zeros(1 << MOST_DEPTH, np.int64)
    prefix = F.shiftrightunsigned("key", 64 - MOST_DEPTH)
    for cell, n in rows.select("key").distinct().groupBy(prefix.alias("cell")).count().toLocalIterator():
        cells[cell] = n
    known = repeated_names(rows.select(F.col("key").alias("name"), F.lit(1).alias("n")))
    shared = spark.sparkContext.broadcast((known, directory(cells, capacity)))

    fields = f"bucket long, key long, text string, keep_id {id_type}, n long"
    index = run_folder(spark, "exact_copies")
    (docs.select("id", "key", "text").mapInArrow(lambda it: _entries(it, shared), fields)
     .repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(_chains, fields)
     .select("bucket", "key", F.sha2("text", 256).alias("digest"), "keep_id", "n")
     .write.partitionBy("bucket").parquet(index))
    schema = f"key long, digest string, keep_id {id_type}, n long, bucket long"
    groups = spark.read.schema(schema).parquet(index).filter("n > 1").select(
        F.col("key").alias("of"), "digest", "keep_id", "n")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, (F.col("key") == F.col("of")) & (F.col("text_sha256") == F.col("digest")), "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def exact_copies_report(spark, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies(read_table(spark, folder, "documents"))
