"""Keyed snapshot tables maintained by idempotent merges.

A snapshot holds one row per key: the row with the greatest version column.
It is stored as Parquet partitioned by a hash bucket of the key, so a merge
reads and rewrites only the buckets its batch touches (dynamic partition
overwrite). Merging is "keep the newest row per key" over the old rows and the
batch, so merging the same batch twice, or overlapping batches, changes
nothing, and an older row never replaces a newer one. The merged rows are
checkpointed before the overwrite, so the write never reads the files it
replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pharmaspark.session import reliable_checkpoint

BUCKET = "bucket"


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the one with the greatest version (rows equal in both are identical)."""
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*df.columns)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_into(batch: DataFrame, path: str, key: str, version: str, buckets: int) -> DataFrame:
    """Merge `batch` into the snapshot at `path`; returns the rewritten buckets' rows (with `bucket`)."""
    spark = batch.sparkSession
    incoming = with_bucket(latest_per_key(batch, key, version), key, buckets)
    old = read_snapshot(spark, path)
    if old is not None:
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        old = old.where(F.col(BUCKET).isin(touched)).select(*incoming.columns)
        merged = latest_per_key(old.unionByName(incoming), key, version)
    else:
        merged = incoming
    merged = reliable_checkpoint(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return merged
