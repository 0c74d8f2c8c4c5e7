"""A training mix that gives each source its share of words, within a cap on repetition.

Weights set what share of the mix a source should have. A small source can't
fill a large share without repeating its documents too often, so targets are
found by capped water-filling: sources above their cap are clamped to it and
the excess is dealt to the others by weight until none is above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.ranking import numbered
from paperlake.session import fresh_table, read_table

# Each source is cut into this many seeded slices, which are ordered in parallel.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of signs other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size, weight)``.

    Targets add up to the total size and follow the weights, except that none
    is above ``most_epochs`` times its source's size. Each round reads sums
    over the sources; the rounds end when no further source is clamped. If
    the caps can't hold the total (``most_epochs`` below 1), all are clamped.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        held, free, n = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight"))),
                                    F.count(F.when(above, 1))).first()
        if n == clamped or not free:
            level = level if free else float("inf")
            break
        level, clamped = (total - (held or 0.0)) / free, n
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if level != float("inf") else cap)


def _first_that_fit(docs: DataFrame, room: DataFrame) -> DataFrame:
    """``key``, ``source`` and ``size`` of the documents that fill ``room (of, room)`` in seeded order, without exceeding it."""
    docs = docs.join(room, F.col("source").eqNullSafe(F.col("of"))).filter("size > 0 and size <= room").select(
        "key", "source", "size", "slice", "draw", "id", "room")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).select(
        F.col("source").alias("s"), F.col("slice").alias("part"), F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("earlier"))
    so_far = Window.partitionBy("source", "slice").orderBy("draw", "id", "size", "key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (docs.withColumn("own", F.sum("size").over(so_far))
            .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("part")))
            .filter("earlier + own <= room").select("key", "source", "size"))


def _drawn(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``key`` of the documents that together have about ``rest`` words of each source.

    A document too large for what is left is passed over and later ones fill
    the gap, until it is below a thousandth of the target or nothing fits. Then
    the smallest document left is taken if that comes closer.
    """
    wanted = F.greatest(F.col("target") / 1000, F.lit(1.0))
    room = sources.select(F.col("source").alias("of"), F.col("rest").alias("room"), wanted.alias("enough"))
    taken = None
    while True:
        open_ = F.col("room") >= F.col("enough")
        left = docs if taken is None else docs.join(taken.select("key").hint("merge"), "key", "left_anti")
        found = fresh_table(_first_that_fit(left, room.filter(open_).select("of", "room")))
        if found.isEmpty():
            smallest = (left.join(room.filter(open_), F.col("source").eqNullSafe(F.col("of"))).filter("size > 0").groupBy("of", "room")
                        .agg(F.min(F.struct("size", "draw", "id", "key")).alias("next")).filter("next.size < 2 * room").select("next.key"))
            return smallest if taken is None else taken.select("key").unionByName(smallest)
        taken = found if taken is None else taken.unionByName(found)
        used = found.groupBy(F.col("source").alias("by")).agg(F.sum("size").alias("used"))
        room = fresh_table(room.join(used, F.col("of").eqNullSafe(F.col("by")), "left").select(
            "of", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"), "enough"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most_epochs: float = 3.0, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                row_col: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``weights (source, weight)`` has positive weights; without it, sources in
    code-point order (null last) weigh 1, 2, 3, 1, 2, 3 and so on. Returns
    ``id_col``, ``size`` in words, ``source_size``, ``target`` (of the source)
    and ``repeats``: the whole epochs of the source, and one more for
    documents drawn in seeded order until their words make up the rest. The
    words taken miss a source's target by a thousandth at most, or by half the
    smallest document left where none fits the gap.

    A null source is a source like others. Null texts have size 0. Repeated
    rows are drawn one by one. The result depends on the rows and the seed
    alone. ``row_col`` names a column that tells rows of one id apart; it is
    returned as well.
    """
    row = [F.col(row_col).alias("row")] if row_col else []
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), *row)
    draw = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    docs = fresh_table(docs.withColumn("draw", draw).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
                       .withColumn("key", F.monotonically_increasing_id()))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = numbered(sources, F.asc_nulls_last("source")).withColumn(
            "weight", (F.col("number") % 3 + 1).cast("double")).drop("number")
    else:
        weights = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
        sources = sources.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    sources = capped_targets(fresh_table(sources), most_epochs)

    epochs = F.col("target") / F.col("source_size")
    sources = sources.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(epochs)).otherwise(0)).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = fresh_table(sources)
    drawn = _drawn(docs, sources).withColumn("drawn", F.lit(1)).hint("merge")
    per_source = sources.select(F.col("source").alias("s"), "source_size", "target", "whole")
    return (docs.join(per_source, F.col("source").eqNullSafe(F.col("s"))).join(drawn, "key", "left")
            .select(F.col("id").alias(id_col), *([F.col("row").alias(row_col)] if row_col else []), "size", "source_size", "target",
                    (F.col("whole") + F.coalesce("drawn", F.lit(0))).cast("long").alias("repeats")))


def source_mix_report(spark, folder: str) -> DataFrame:
    """Words that the default mix takes from every document."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
