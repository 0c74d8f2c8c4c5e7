"""Ranking helpers that stay correct and balanced when one key is huge.

- ``first_per_key`` keeps one row per key with a grouped ``min`` over a struct,
  so map-side partial aggregation shrinks a hot key before the shuffle.
- ``top_n`` ranks rows inside groups; for small ``n`` Catalyst inserts a
  partial ``WindowGroupLimit`` before the shuffle, and for large ``n`` the rows
  are ranked inside salted sub-groups first.
- ``hash_rank`` gives each row its position in a seeded hash order inside its
  group, computed per hash-prefix bucket plus bucket offsets, so a class that
  holds a third of all rows is still ranked by many tasks.
- ``numbered`` gives each row its place in the order of the whole table.
- ``by_repeats`` sets rows with repeated keys apart, so that only those are
  shuffled to be grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checked_broadcast, cut_lineage, fresh_table


def seeded_hash(seed, id_col: Column | str) -> Column:
    """Hex md5 of ``'<seed>:<id>'``: a repeatable pseudo-random order key."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are smallest.

    ``order`` entries are ascending sort keys (negate or map values to get a
    descending order).  All columns of ``df`` are kept; ties beyond ``order``
    resolve by the remaining column values, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(df.columns)


def by_repeats(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows whose ``key`` no other row has, and all others, or None if there are none.

    Only the keys are shuffled to tell them apart, not what the rows hold
    besides. Nulls count as equal.
    """
    repeated = cut_lineage(df.groupBy(F.col(key).alias("_repeated")).count().filter("count > 1").drop("count"))
    if repeated.isEmpty():
        return df, None
    repeated, same = checked_broadcast(repeated), F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def top_n(df: DataFrame, by: list[str], order: list[Column], n: int,
          rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..n inside each ``by`` group by ``order`` (row_number).

    ``order`` must make the ranking total (end with a unique tie-breaker).
    """
    w = Window.partitionBy(*by).orderBy(*order)
    if n > 1000:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        ws = Window.partitionBy(*by, "_salt").orderBy(*order)
        df = (df.withColumn("_salt", salt)
                .withColumn("_r", F.row_number().over(ws))
                .filter(F.col("_r") <= n).drop("_r", "_salt"))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def hash_rank(df: DataFrame, group: str, id_col: str, seed, rank_col: str = "_rank",
              prefix_len: int = 2) -> DataFrame:
    """1-based rank of each row inside ``group`` by the seeded hash of ``id_col``.

    The rank depends only on the seed and the ids, never on partitioning.
    Rows are ranked inside (group, hash prefix) buckets, and each bucket adds
    the sizes of the buckets before it in the same group.
    """
    h = seeded_hash(seed, id_col)
    keyed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, prefix_len))
    sizes = keyed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wcum = (Window.partitionBy(group).orderBy("_b")
            .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(wcum), F.lit(0))) \
                   .drop("_bn")
    w = Window.partitionBy(group, "_b").orderBy("_h", id_col)
    ranked = keyed.withColumn("_in", F.row_number().over(w))
    out = ranked.join(offsets, [group, "_b"], "left") \
        .withColumn(rank_col, (F.col("_in") + F.col("_off")).cast("long"))
    return out.drop("_h", "_b", "_in", "_off")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``number``: the place of each row in ``order``, from 0.

    Ranges of rows are numbered apart; only the row count of each range is
    added up in one place. Rows equal in ``order`` get neighbouring numbers.
    """
    dealt = fresh_table(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("range").count().select(
        "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return (dealt.withColumn("own", own).join(counts, "range")
            .withColumn("number", F.col("before") + F.col("own")).drop("range", "own", "before"))
