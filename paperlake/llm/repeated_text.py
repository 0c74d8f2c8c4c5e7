"""Removal of long byte strings that occur earlier in the corpus.

The method is window fingerprints: every string of half the threshold is
named by its hash. A position whose half-length name is unique can't start a
repeated string and leaves. What is left is compared at full length, and each
string keeps its earliest position, so a string "also starts earlier" exactly
when it stands at another one.

A string of full length is represented by the smallest half-length name
inside it, at its leftmost place. Neighbouring positions mostly share that
place, so the first rounds sort one row for each run of positions, not one
for each byte. Equal strings have it at different places, so no run repeats
a string of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm import bytescan
from paperlake.llm.filters import NameFilter, repeated_names
from paperlake.session import fresh_table, read_table

# A run of positions longer than this is cut.
LONGEST_RUN = 256
# Runs travel as one number, start * PACK + size.
PACK = 512
# Runs whose whole strings are sent in one batch; text with a short period has nearly as many runs as bytes.
BATCH_RUNS = 1 << 16


def position_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share the leftmost place of their smallest half-length name.

    Returns the first start, the number of starts and the name of each run.
    Only starts whose ``length`` bytes lie inside one document count.
    """
    half = length // 2
    n = len(data) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    prefix = bytescan.prefix_hashes(data)
    halves = names = bytescan.mix(bytescan.span_hashes(prefix, slice(0, len(data) - half + 1), slice(half, None)))
    width, done = length - half + 1, 1
    while done < width:
        step = min(done, width - done)
        names = np.minimum(names[:-step], names[step:])
        done += step
    inside = np.zeros(n + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - length + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    begins = np.empty(n, bool)
    begins[0] = True
    np.equal(halves[:n - 1], names[:-1], out=begins[1:])  # the smallest name is left behind
    begins[1:] |= names[1:] != names[:-1]
    begins[offsets[long]] = True
    begins[1:] |= valid[1:] != valid[:-1]
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, n))
    keep = valid[starts]
    starts, sizes = starts[keep], sizes[keep]
    if len(sizes) and sizes.max() > LONGEST_RUN:
        parts = -(-sizes // LONGEST_RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(starts + sizes, parts)
        starts = np.repeat(starts, parts) + nth * LONGEST_RUN
        sizes = np.minimum(ends - starts, LONGEST_RUN)
    return starts, sizes, bytescan.mix(names[starts].copy())


def _half_names(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in bytescan.text_blocks(batch.column(0)):
            names, counts = np.unique(position_runs(data, offsets, length)[2], return_counts=True)
            yield pa.record_batch({"name": names.view(np.int64), "n": counts})


def _strings_of(batches: Iterator[pa.RecordBatch], length: int, known: Broadcast,
                whole: bool) -> Iterator[pa.RecordBatch]:
    """For runs whose name may be known: their place and the string under them, ``whole`` or as a fingerprint."""
    repeats: NameFilter = known.value
    for batch in batches:
        for row, data, offsets in bytescan.text_blocks(batch.column("text")):
            starts, sizes, names = position_runs(data, offsets, length)
            hit = repeats.may_hold(names)
            starts, sizes, names = starts[hit], sizes[hit], names[hit]
            step = BATCH_RUNS if whole else max(len(starts), 1)
            for part in range(0, len(starts), step):
                yield _strings_at(batch.column("id"), row, data, offsets, length, whole,
                                  *(x[part:part + step] for x in (starts, sizes, names)))


def _of_shared_ids(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """The rows whose id may stand in other rows as well."""
    for batch in batches:
        yield batch.filter(pa.array(shared.value.may_hold(batch.column("id_name").to_numpy().view(np.uint64))))


def _strings_at(ids: pa.Array, row: int, data: np.ndarray, offsets: np.ndarray, length: int, whole: bool,
                starts: np.ndarray, sizes: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    doc = np.searchsorted(offsets, starts, "right") - 1
    lengths = sizes + length - 1
    if whole:
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        strings = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[take])])
    else:
        strings = bytescan.span_hashes(bytescan.prefix_hashes(data), starts, starts + lengths).view(np.int64)
    return pa.record_batch({
        "name": names.view(np.int64), "string": strings, "id": ids.take(pa.array(row + doc)),
        "at": starts - offsets[doc], "size": sizes})


def _cut(batches: Iterator[pa.RecordBatch], length: int, known: Broadcast) -> Iterator[pa.RecordBatch]:
    """Remove what repeated strings cover; ``first`` lists the starts that don't repeat an earlier string."""
    repeats: NameFilter = known.value
    for batch in batches:
        first = batch.column("first")
        bounds = np.append(0, np.cumsum(first.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
        at, size = np.divmod(first.flatten().to_numpy(zero_copy_only=False).astype(np.int64), PACK)
        for row, data, offsets in bytescan.text_blocks(batch.column("text")):
            n, rows = len(data), len(offsets) - 1
            starts, sizes, names = position_runs(data, offsets, length)
            hit = repeats.may_hold(names)
            edge = np.zeros(n + 1, np.int32)
            np.add.at(edge, starts[hit], 1)
            np.add.at(edge, (starts + sizes)[hit], -1)
            own = slice(bounds[row], bounds[row + rows])
            begin = at[own] + np.repeat(offsets[:-1], np.diff(bounds[row:row + rows + 1]))
            np.add.at(edge, begin, -1)
            np.add.at(edge, begin + size[own], 1)
            again = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            cover = np.zeros(n + 1, np.int32)
            np.add.at(cover, again, 1)
            np.add.at(cover, again + length, -1)
            gone = np.cumsum(cover[:-1]) > 0
            run_starts, run_ends, run_doc = _runs(gone, offsets)
            kept = np.append(0, np.cumsum(~gone))[offsets]
            spans = pa.StructArray.from_arrays(
                [pa.array(run_starts - offsets[run_doc]), pa.array(run_ends - offsets[run_doc])], ["start", "end"])
            yield pa.record_batch({
                "id": batch.column("id").slice(row, rows),
                "n_bytes": np.diff(offsets),
                "kept": pa.Array.from_buffers(pa.large_binary(), rows, [
                    None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary()),
                "removed": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(run_doc, np.arange(rows + 1)), pa.int32()), spans)})


def _runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = np.array([False, True])
    return bytescan.words_of(flags.view(np.uint8), offsets, np.resize(table, 256))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document of a smaller id, or in the same document at
    an earlier byte; strings overlap freely, never cross documents and are
    judged on the input. Returns ``id_col``, ``n_bytes``, ``kept`` (the bytes
    left) and ``removed`` (the maximal removed byte spans, end excluded).

    A null text is empty. A null id comes before all others. Rows that share
    an id count as one place: a string at the same byte of both isn't earlier
    in either. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    halves = docs.select("text").mapInArrow(lambda it: _half_names(it, length), "name long, n long")
    known = spark.sparkContext.broadcast(repeated_names(halves))

    def fields(whole: bool, kind: str) -> str:
        return f"name long, string {'binary' if whole else 'long'}, id {kind}, at long, size long"

    def strings(names: Broadcast, whole: bool) -> DataFrame:
        return (docs.mapInArrow(lambda it: _strings_of(it, length, names, whole), fields(whole, id_type))
                .groupBy("name", "string").agg(F.min(F.struct("id", "at", "size")).alias("place")))

    def rest(i: Column) -> Column:
        return F.xxhash64(F.substring("string", i.cast("int") + 1, F.lit(length)))

    # A name that always comes with the same string needs no closer look: its first place doesn't repeat, all others do.
    distinct = fresh_table(strings(known, whole=False).select("name", "place"))
    alone = (distinct.groupBy("name").agg(F.count("*").alias("n"), F.min("place").alias("place")).filter("n = 1")
             .select("name", "place", "place.size"))
    several = spark.sparkContext.broadcast(repeated_names(distinct.select("name", F.lit(1).alias("n"))))
    full = (strings(several, whole=True).repartition("name")  # the strings under a name are then compared in place
            .select("name", "string", "place", F.explode(F.sequence(F.lit(0), F.col("place.size") - 1)).alias("i"))
            .groupBy("name", rest(F.col("i")).alias("rest"))
            .agg(F.min(F.struct("place.id", (F.col("place.at") + F.col("i")).alias("at"))).alias("place"))
            .withColumn("size", F.lit(1)))

    def first_places(alone: DataFrame, full: DataFrame) -> DataFrame:
        return alone.select("place.id", "place.at", "size").unionByName(full.select("place.id", "place.at", "size"))

    repeated_ids = repeated_names(docs.select(F.xxhash64("id").alias("name"), F.lit(1).alias("n")))
    if repeated_ids.bits.any():
        # An id doesn't tell its rows apart, their texts do: each row gets the first places that lie in its own text.
        shared = spark.sparkContext.broadcast(repeated_ids)
        row = F.struct("id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
        row_type = f"struct<id:{id_type},digest:string>"
        named = docs.select(row.alias("id"), "text", F.xxhash64("id").alias("id_name"))

        def own(names: Broadcast, whole: bool) -> DataFrame:
            return named.mapInArrow(lambda it: _strings_of(_of_shared_ids(it, shared), length, names, whole),
                                    fields(whole, row_type)).withColumnRenamed("id", "row")

        alone, full = fresh_table(alone), fresh_table(full)
        here = F.col("row.id").eqNullSafe(F.col("place.id")) & (F.col("at") == F.col("place.at"))
        in_runs = own(known, whole=False).select("name", "row", "at", "size").distinct().join(
            alone.select("name", "place"), "name")
        in_full = (own(several, whole=True).distinct()
                   .select("name", "string", "row", "at", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("i"))
                   .select("name", rest(F.col("i")).alias("rest"), "row", (F.col("at") + F.col("i")).alias("at"))
                   .join(full, ["name", "rest"]))
        single = docs.groupBy("id").agg(F.count("*").alias("n"), F.first(row).alias("row")).filter("n = 1").select(
            F.col("id").alias("of"), "row")
        first = (first_places(alone, full).join(single.hint("merge"), F.col("id").eqNullSafe(F.col("of")))
                 .select("row", "at", "size")
                 .unionByName(in_runs.filter(here).select("row", "at", "size"))
                 .unionByName(in_full.filter(here).select("row", "at", "size")).distinct())
    else:
        row, first = F.col("id"), first_places(alone, full).withColumnRenamed("id", "row")
    first = first.groupBy(F.col("row").alias("of")).agg(F.collect_list(F.col("at") * PACK + F.col("size")).alias("first"))
    # The list grows with the documents, so it isn't broadcast however small it looks.
    return (docs.join(first.hint("merge"), row.eqNullSafe(F.col("of")), "left").select("id", "text", "first")
            .mapInArrow(lambda it: _cut(it, length, known),
                        f"id {id_type}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
            .withColumnRenamed("id", id_col))


def repeated_text_report(spark, folder: str) -> DataFrame:
    """What the removal of repeated 100-byte strings takes from each document."""
    cut = remove_repeated_text(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
