"""Documents whose word shingles overlap: an exact grouped prefix join.

A document that shares at least 85% of its shingles with another one can have
few shingles that nobody else has, so one scan over a fixed share of all
shingles already rules out most documents. The others order their shingles
from rare to frequent. Two linked documents then share one of their first
shingles, at a place that leaves room for the overlap they need.

Documents with the same first shingles and the same size behave alike in that
filter and join as one group. Surviving group pairs are expanded to their
members and verified on whole sets. Members are first compared with the most
typical holder of each shingle; only pairs which that leaves in different
components are compared one by one, so a large family of near copies costs
work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm import bytescan
from paperlake.llm.components import components
from paperlake.llm.filters import NameFilter, repeated_names
from paperlake.session import fresh_table, read_table

# Words end at ASCII white space, the bytes 20 and 09 to 0D.
WORD_BYTES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# The first scan compares the shingles whose hash starts with two clear bits.
SAMPLED = np.uint64(1 << 62)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and the bounds of each set.

    A document of fewer words than a shingle has its whole word sequence as
    its only shingle; one without words has none.
    """
    starts, ends, doc = bytescan.words_of(data, offsets, WORD_BYTES)
    prefix = bytescan.prefix_hashes(_LOWER[data])
    word = bytescan.mix(bytescan.span_hashes(prefix, starts, ends))
    n, rows = len(word), len(offsets) - 1
    first = np.searchsorted(doc, np.arange(rows + 1))
    count = np.diff(first)
    size = np.minimum(count, words)
    begins = np.arange(n) <= np.repeat(first[1:] - size, count)
    at = np.flatnonzero(begins)
    own = size[doc[at]]
    shingle = np.zeros(len(at), np.uint64)
    for k in range(words):
        inside = k < own
        shingle[inside] = shingle[inside] * np.uint64(0xF1357AEA2E62A9C5) + word[at[inside] + k] + np.uint64(k)
    shingle = bytescan.mix(shingle)
    doc = doc[at]
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    return shingle[new], np.searchsorted(doc[new], np.arange(rows + 1))


def _sampled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in bytescan.text_blocks(batch.column(0)):
            shingles, _ = shingle_sets(data, offsets, words)
            names, counts = np.unique(shingles[shingles < SAMPLED], return_counts=True)
            yield pa.record_batch({"name": bytescan.mix(names).view(np.int64), "n": counts})


def _candidates(batches: Iterator[pa.RecordBatch], words: int, percent: int,
                known: Broadcast) -> Iterator[pa.RecordBatch]:
    """Set size of every document, and the set itself unless too much of it is unique."""
    repeats: NameFilter = known.value
    for batch in batches:
        for row, data, offsets in bytescan.text_blocks(batch.column("text")):
            shingles, bounds = shingle_sets(data, offsets, words)
            size = np.diff(bounds)
            alone = np.zeros(len(shingles) + 1, np.int64)
            sampled = np.flatnonzero(shingles < SAMPLED)
            alone[sampled + 1] = ~repeats.may_hold(bytescan.mix(shingles[sampled]))
            alone = np.diff(np.cumsum(alone)[bounds])
            keep = (size > 0) & (100 * (size - alone) >= percent * size)
            inside = np.repeat(keep, size)
            sums = np.append(np.uint64(0), np.cumsum(bytescan.mix(shingles.copy())))
            ends = np.append(0, np.cumsum(np.where(keep, size, 0)))
            values = pa.array(shingles[inside].view(np.int64))
            sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(~keep))
            yield pa.record_batch({
                "id": batch.column("id").slice(row, len(size)), "n": size, "shingles": sets,
                "total": (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)})


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets overlap by at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").filter(100 * both >= percent * union).select("a", "b")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              words: int = 4, percent: int = 85) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct shingles of ``words`` lower-cased
    words. Documents link when their sets' intersection is at least
    ``percent`` % of the union; the component is the smallest id that links
    reach. Null and wordless texts have no shingles and link with nothing.
    A row with a null id has a null component and takes no part. Rows that
    share an id share a component; of different texts among them, the one
    with the largest set is compared. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    known = spark.sparkContext.broadcast(repeated_names(
        docs.select("text").mapInArrow(lambda it: _sampled(it, words), "name long, n long")))
    found = fresh_table(docs.mapInArrow(
        lambda it: _candidates(it, words, percent, known),
        f"id {id_type}, n long, shingles array<long>, total long"))

    # Equal sets need no comparison: the smallest id stands for all of them.
    able = found.filter("shingles is not null and id is not null")
    equal = fresh_table(able.groupBy("n", "total").agg(F.min("id").alias("same")))
    copies = able.select("id", "n", "total").join(equal, ["n", "total"]).filter("id != same").select(
        F.col("id").alias("a"), F.col("same").alias("b"))
    sets = fresh_table(able.join(equal.select(F.col("same").alias("id"), "n", "total"), ["id", "n", "total"],
                                 "left_semi").groupBy("id")
                       .agg(F.max("n").alias("n"), F.max_by("shingles", F.struct("n", "total")).alias("shingles")))

    # The shared shingles among the first of each set, rarest first.
    tokens = sets.select("id", "n", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("held")).filter("held > 1")
    spare = F.floor((100 - percent) * F.col("n") / 100)  # places before the last that can start an overlap
    ordered = (tokens.join(shared, "token").groupBy("id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("order"))
               .withColumn("alone", F.col("n") - F.size("order"))
               .filter(F.col("alone") <= spare)
               .withColumn("first", F.expr("slice(order, 1, cast(floor((100 - %d) * n / 100) - alone + 1 as int)).token"
                                           % percent)))
    members = fresh_table(ordered.select("id", "n", "alone", "first", F.xxhash64("n", "alone", "first").alias("group")))
    groups = members.dropDuplicates(["group"]).select("group", "n", "alone", F.posexplode("first").alias("i", "token"))
    places = fresh_table(groups.select("group", "n", "token", (F.col("alone") + F.col("i")).alias("place"),
                                       F.col("alone")))

    # Compare every member with the most typical holder of its shingles.
    typical = members.groupBy("group").agg(F.min("id").alias("hub"))
    hubs = (places.join(typical, "group").groupBy("token").agg(F.min(F.struct("alone", "hub")).alias("hub"))
            .select("token", "hub.hub"))
    to_hub = (places.join(hubs, "token").select("group", "hub").distinct()
              .join(members.select("group", "id"), "group").filter("id != hub")
              .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    links = fresh_table(_linked(to_hub, sets, percent).unionByName(copies))
    label = components(links)

    # Pairs that share a first shingle but are still apart are compared in full.
    apart = fresh_table(members.select("id", "group").join(label, "id", "left")
                        .withColumn("component", F.coalesce("component", "id")))
    of_group = apart.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    held = places.join(of_group, "group")
    mixed = held.groupBy("token").agg(F.min("low").alias("main"), F.max("high").alias("top")).filter("main != top")
    held = fresh_table(held.join(mixed.select("token", "main"), "token"))
    left = held.filter("low != main or high != main").select(
        "token", F.col("group").alias("g"), F.col("n").alias("m"), F.col("place").alias("at"))
    needed = percent * (F.col("n") + F.col("m"))
    pairs = (left.join(held, "token")
             .filter((100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
                     & ((100 + percent) * F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at")) >= needed))
             .select("g", "group").distinct())
    a = apart.select(F.col("group").alias("g"), F.col("id").alias("x"), F.col("component").alias("of_x"))
    rest = (pairs.join(a, "g").join(apart, "group").filter("component != of_x")
            .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct())
    label = components(links.unionByName(_linked(rest, sets, percent)))
    return (found.select("id", F.col("n").alias("n_shingles")).join(label, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
