"""Session helpers: building a session, reading tables, shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Conservative defaults for a job session; a cluster submit overrides them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Rows of an id and a number or two that are sent to every task rather than
# shuffling whole vectors to meet them: about 60 MB.
MOST_SENT_IDS = 1_000_000


def build_session(master: str | None = None, app_name: str = "paperlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """True if ``root`` holds a table ``name``; a table that can't be read raises."""
    try:
        read_table(spark, root, name)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that every executor
    sees them and lost executors can be replaced without recomputing lineage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    else:
        # A folder given to SparkContext.setCheckpointDir (Spark adds a
        # per-application subfolder; its parent is the shared root).
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = current.rstrip("/").rsplit("/", 1)[0]
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/paperlake/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scalar_row(df: DataFrame):
    """Collect the single row of a one-row aggregate."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0]


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged, so Spark plans a shuffle
    join (with AQE's skew handling) instead of shipping a large side to every
    executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    Used before CPU-heavy per-row work (exploding whole texts into n-grams)
    on inputs stored as a few large files; a scan that is already split
    wider than the cluster is left alone, so at scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def fresh_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and read it back.

    Iterative jobs use this between rounds: a reloaded table carries no plan
    or inferred constraints from earlier rounds (a checkpointed frame keeps
    its origin's constraints, which compound round after round and make
    planning time grow), and it survives lost executors like a checkpoint.
    """
    path = f"{checkpoint_root(df.sparkSession)}/paperlake/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
