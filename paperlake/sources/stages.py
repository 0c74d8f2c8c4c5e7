"""Stage storage: checkpointed corpus stages, embedding sets with a manifest,
saved indexes and models, and evaluation reports.

Everything is Parquet (or MLlib's own format for models) below a folder the
caller names, so each stage can be reloaded by any later job or executor.
Tables are only added: a write to a place that holds a table fails, and what
grows or is replaced over time is a folder of tables with new names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stages in order of richness; the richest one present is reloaded.
STAGES = ("cleaned", "labelled", "topics")
# Candidate text columns, in order of preference.
TEXT_COLUMNS = ("original_abstract", "abstract", "processed_text", "text")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def finished_tables(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Paths of the tables directly below ``folder`` that were written to the end, in order of name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    return [f"{folder}/{name}" for name in names if _exists(spark, f"{folder}/{name}/{marker}")]


def write_stage(df: DataFrame, root: str, stage: str) -> str:
    """Write ``df`` as the Parquet checkpoint of ``stage``; returns its path."""
    path = f"{root.rstrip('/')}/{stage}"
    df.write.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, stages=STAGES):
    """(stage, DataFrame with a ``text`` column) for the richest stage present."""
    for stage in reversed(stages):
        path = f"{root.rstrip('/')}/{stage}"
        if _exists(spark, f"{path}/_SUCCESS"):
            df = spark.read.parquet(path)
            col = next((c for c in TEXT_COLUMNS if c in df.columns), None)
            if col is None:
                raise ValueError(f"stage {stage} has no text column")
            return stage, df.withColumn("text", F.coalesce(F.col(col), F.lit("")))
    raise FileNotFoundError(f"no stage found under {root}")


def embedding_manifest(vectors: DataFrame) -> DataFrame:
    """(method, n_rows, n_papers, dim, n_null, n_bad_dim) per embedding set."""
    per = vectors.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("paper_id").alias("n_papers"),
        F.max(F.size("embedding")).alias("dim"),
        F.count_if(F.col("embedding").isNull()).alias("n_null"))
    sizes = vectors.filter(F.col("embedding").isNotNull()).groupBy(
        "method", F.size("embedding").alias("sz")).agg(F.count(F.lit(1)).alias("c"))
    bad = sizes.join(per.select("method", "dim"), "method").filter(F.col("sz") != F.col("dim")) \
        .groupBy("method").agg(F.sum("c").alias("n_bad_dim"))
    return per.join(bad, "method", "left").select(
        "method", F.col("n_rows").cast("long"), F.col("n_papers").cast("long"),
        F.col("dim").cast("int"), F.col("n_null").cast("long"),
        F.coalesce("n_bad_dim", F.lit(0)).cast("long").alias("n_bad_dim"))


def store_embeddings(vectors: DataFrame, root: str, models: dict[str, str] | None = None):
    """Write vectors partitioned by method and the manifest beside them.

    Returns (vectors path, manifest path).  ``models`` names the model behind
    each method and is recorded in the manifest.
    """
    vpath = f"{root.rstrip('/')}/vectors"
    mpath = f"{root.rstrip('/')}/manifest"
    vectors.write.partitionBy("method").parquet(vpath)
    stored = vectors.sparkSession.read.parquet(vpath)
    man = embedding_manifest(stored)
    names = models or {}
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]) \
        if names else None
    man = man.withColumn("model", F.try_element_at(mapping, F.col("method"))
                         if mapping is not None else F.lit(None).cast("string"))
    man.write.parquet(mpath)
    return vpath, mpath


def load_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """Reuse the finished table saved below ``path``, else build, save and reload it."""
    if not finished_tables(spark, path):
        build().write.parquet(f"{path}/{uuid.uuid4().hex}")
    return spark.read.parquet(finished_tables(spark, path)[0])


def load_or_fit(spark: SparkSession, path: str, fit) -> PipelineModel:
    """Reuse the finished pipeline model saved below ``path``, else fit and save it."""
    if not finished_tables(spark, path, "finished/_SUCCESS"):
        folder = f"{path}/{uuid.uuid4().hex}"
        fit().write().save(f"{folder}/model")
        spark.range(1).write.parquet(f"{folder}/finished")
    return PipelineModel.load(finished_tables(spark, path, "finished/_SUCCESS")[0] + "/model")


def metrics_report(reports: dict[str, DataFrame], path: str) -> DataFrame:
    """Write (task, method, metric, value) rows as JSON and read them back.

    Each report needs ``metric`` and ``value`` columns and may have ``method``.
    """
    parts = []
    for task, df in reports.items():
        method = F.col("method").cast("string") if "method" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(task).alias("task"), method.alias("method"),
                               F.col("metric").cast("string"),
                               F.col("value").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.coalesce(1).write.json(path)
    return out.sparkSession.read.schema(
        "task string, method string, metric string, value double").json(path)


def write_json_summary(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document (run facts such as counts) through Spark."""
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string") \
        .coalesce(1).write.text(path)

