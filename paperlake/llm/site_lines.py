"""Removal of boilerplate: lines that stand on many different sites.

How many sites a line stands on is estimated by merging HyperLogLog sketches
under the hash of the line. The estimate settles lines far from the threshold;
lines close to it get an exact count of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.session import fresh_table, read_table

# Sketches of 2**10 registers are off by about 3%; four times that counts as close.
REGISTERS = 10
CLOSE = 4 * 1.04 / 2 ** (REGISTERS / 2)


def line_name(line: Column) -> Column:
    """Hash of a line without the space around it."""
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, least_sites: int) -> DataFrame:
    """``(name)`` of the lines in ``docs (site, text)`` that stand on ``least_sites`` sites or more."""
    lines = docs.select("site", F.explode(F.split("text", r"\r?\n")).alias("line")).filter(
        (F.trim("line") != "") & F.col("site").isNotNull()).select("site", line_name(F.col("line")).alias("name"))
    spread = fresh_table(lines.groupBy("name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"))
        .filter(F.col("sites") >= least_sites * (1 - CLOSE)))
    sure = spread.filter(F.col("sites") > least_sites * (1 + CLOSE)).select("name")
    close = spread.filter(F.col("sites") <= least_sites * (1 + CLOSE)).select("name")
    counted = (lines.join(close, "name", "left_semi").distinct().groupBy("name").count()
               .filter(F.col("count") >= least_sites).select("name"))
    return sure.unionByName(counted)


def remove_site_boilerplate(docs: DataFrame, least_sites: int = 5, id_col: str = "doc_id", site_col: str = "source",
                            text_col: str = "text") -> DataFrame:
    """Every document without the lines that stand on ``least_sites`` different sites.

    Lines are equal when they are so without the space around them; blank
    lines stay. Returns ``id_col``, ``text``, ``n_lines`` (not blank) and
    ``n_removed``. A null text stays null, a null site counts as no site, and
    null ids are allowed. Rows that share an id are cleaned alike. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                       F.col(text_col).alias("text"))
    common = fresh_table(widespread_lines(docs, least_sites))
    found = (docs.select("id", F.explode(F.array_distinct(F.transform(F.split("text", r"\r?\n"), line_name))).alias("name"))
             .join(common, "name").groupBy(F.col("id").alias("of")).agg(F.collect_set("name").alias("common")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: (F.trim(F.rtrim(line, F.lit("\r"))) == "")
                    | ~F.array_contains("common", line_name(F.rtrim(line, F.lit("\r")))))
    text = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    filled = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"(?m)^.*[^\s].*$"))
    # What was found grows with the documents, so it isn't broadcast however small it looks.
    return (docs.join(found.hint("merge"), F.col("id").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), text.alias("text"), filled.cast("long").alias("n_lines"),
                    F.when(F.col("common").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long")
                    .alias("n_removed")))


def site_boilerplate_report(spark, folder: str) -> DataFrame:
    """Every document without lines that stand on five or more sources."""
    return remove_site_boilerplate(read_table(spark, folder, "documents"))
