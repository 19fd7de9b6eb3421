"""Session helpers: building a session, and where jobs write tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_DIR_CONF = "spark.pharmaspark.table.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("pharmaspark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def table_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: `spark.pharmaspark.table.dir`, else the warehouse."""
    root = _conf(spark, TABLE_DIR_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark)}/pharmaspark/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When the session names none, a folder under the table root is used, which
    is shared storage on a cluster as well. The setting is read, never changed.
    """
    return _conf(spark, CHECKPOINT_CONF) or f"{table_root(spark)}/_checkpoints"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing `df` to the shared checkpoint folder.

    Survives executor loss (unlike a local checkpoint): a lost partition is
    re-read from the checkpoint files rather than recomputed from the start.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """`df` as a table of its own in the shared checkpoint folder, for loops that build on their last result.

    The planner knows the size of a written table. Of a checkpoint it keeps the estimate, and
    estimates that build on each other grow beyond all bounds within some twenty joins.
    """
    path = f"{checkpoint_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet to `path` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition `df` on `keys` into a fixed number of partitions (default: twice the parallelism).

    Used before compute-heavy grouped pandas steps whose input is small: left
    to adaptive execution, such a shuffle is coalesced into a few partitions and
    all groups' fits would run in a handful of tasks.
    """
    n = partitions or 2 * max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)
