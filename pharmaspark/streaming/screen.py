"""Screen measurements as a current snapshot: batch ingest, upserts and streams.

Rows arrive in loaded_at order, some delivered twice and some corrected later
under the same record_id. The snapshot keeps, per record_id, the row with the
greatest loaded_at. Every path here (one batch, several merges, or a stream)
goes through the same idempotent merge, so replays after a failure or a
restart neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from pharmaspark.operators.snapshot import BUCKET, latest_per_key, merge_into, read_snapshot
from pharmaspark.plans.screen import DEFAULT_HI, DEFAULT_LO
from pharmaspark.session import table_path, write_and_read
from pharmaspark.sources.tables import require_columns, screen_from_raw, table

# Declared schema of delivered screen rows.
SCREEN_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("experiment_id", LongType()),
    StructField("master_cpd_id", LongType()), StructField("cpd_name", StringType()),
    StructField("ccl_name", StringType()), StructField("area_under_curve", DoubleType()),
    StructField("avg_auc", DoubleType()), StructField("screened_at", TimestampType()),
    StructField("loaded_at", TimestampType()),
])

SNAPSHOT_BUCKETS = 64
SNAPSHOT_COLUMNS = ["record_id", "experiment_id", "drug", "cell_line", "auc", "avg_auc", "screened_at", "loaded_at"]


def snapshot_of(rows: DataFrame) -> DataFrame:
    """One row per record_id: the delivery with the greatest loaded_at."""
    return latest_per_key(rows.select(*SNAPSHOT_COLUMNS), "record_id", "loaded_at")


def ingest_screen_auc(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The current screen snapshot from all delivered rows, written as a table."""
    delivered = table(spark, tables, "screen_auc")
    require_columns(delivered, SCREEN_SCHEMA.names, "screen_auc")  # a declared schema alone would read them as NULL
    raw = spark.read.schema(SCREEN_SCHEMA).parquet(f"{tables.rstrip('/')}/screen_auc.parquet")
    return write_and_read(snapshot_of(screen_from_raw(raw)), output or table_path(spark, "screen_snapshot"))


INGEST_SCREEN_AUC_SQL = """
SELECT record_id, experiment_id, cpd_name AS drug, ccl_name AS cell_line,
       CASE WHEN lower(CAST(area_under_curve AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE area_under_curve END AS auc,
       CASE WHEN lower(CAST(avg_auc AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE avg_auc END AS avg_auc,
       screened_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS k FROM screen_auc)
WHERE k = 1
"""


def merge_screen_batch(batch: DataFrame, path: str, buckets: int = SNAPSHOT_BUCKETS) -> DataFrame:
    """Merge delivered screen rows (raw columns) into the snapshot at `path`."""
    return merge_into(screen_from_raw(batch).select(*SNAPSHOT_COLUMNS), path, "record_id", "loaded_at", buckets)


def read_screen_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snap = read_snapshot(spark, path)
    if snap is None:
        return spark.createDataFrame([], screen_rows_schema(spark))
    return snap.select(*SNAPSHOT_COLUMNS)


def screen_rows_schema(spark: SparkSession) -> StructType:
    return screen_from_raw(spark.createDataFrame([], SCREEN_SCHEMA)).select(*SNAPSHOT_COLUMNS).schema


def upsert_screen_auc(spark: SparkSession, tables: str, splits: list[str] | None = None,
                      output: str | None = None, buckets: int = SNAPSHOT_BUCKETS) -> DataFrame:
    """Build the snapshot by merging screen_auc in loaded_at batches, one merge per batch, in order.

    `splits` are loaded_at boundaries (timestamps as text); the first batch
    creates the snapshot and each later batch is merged into it. Without
    splits the arrival quartiles (from a quantile sketch) cut four batches.
    """
    raw = table(spark, tables, "screen_auc")
    path = output or table_path(spark, "screen_snapshot_upserts")
    if splits is None:
        micros = raw.select(F.unix_micros("loaded_at").cast("double").alias("t"))
        cuts = sorted(set(micros.approxQuantile("t", [0.25, 0.5, 0.75], 0.001)))
        splits = [r[0] for r in spark.createDataFrame([(int(c),) for c in cuts], "t bigint").select(
            F.date_format(F.timestamp_micros("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    bounds = [None, *splits, None]
    first = True
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.to_timestamp(F.lit(lo)))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.to_timestamp(F.lit(hi)))
        part = raw.where(cond)
        if first:
            write_and_read(with_buckets(snapshot_of(screen_from_raw(part)), buckets), path, partition_by=[BUCKET])
            first = False
        else:
            merge_screen_batch(part, path, buckets)
    return read_screen_snapshot(spark, path)


def with_buckets(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int"))


# ------------------------------------------------------------------ streams


def stream_screen_snapshot(spark: SparkSession, source: str, snapshot: str, checkpoint: str,
                           counts: str | None = None, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI,
                           files_per_batch: int = 1, buckets: int = SNAPSHOT_BUCKETS):
    """Start a stream of screen-row files in `source` that maintains the snapshot at `snapshot`.

    Progress is saved at `checkpoint`; after a stop, a restart with the same
    folders resumes from the saved offsets, and a replayed micro-batch merges
    to the same snapshot. With `counts`, the per-compound count of sensitive
    measurements is republished after every micro-batch, recounted only for
    the snapshot buckets the batch touched. Returns the running query;
    `processAllAvailable()` drains what has arrived.
    """
    if (landed := read_snapshot(spark, source)) is not None:
        require_columns(landed, SCREEN_SCHEMA.names, source)
    stream = spark.readStream.schema(SCREEN_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merged = merge_screen_batch(batch, snapshot, buckets)
        if counts is not None:
            per_bucket = (
                merged.where(F.col("drug").isNotNull() & F.col("avg_auc").between(lo, hi))
                .groupBy(BUCKET, "drug").agg(F.count(F.lit(1)).alias("n"))
            )
            touched = merged.select(BUCKET).distinct()
            # Buckets whose count fell to zero must still be rewritten: carry an empty marker row.
            marker = touched.withColumn("drug", F.lit(None).cast("string")).withColumn("n", F.lit(0).cast("bigint"))
            (per_bucket.unionByName(marker).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET).parquet(counts + "/by_bucket"))
            current = batch.sparkSession.read.parquet(counts + "/by_bucket").where(F.col("drug").isNotNull()) \
                .groupBy("drug").agg(F.sum("n").alias("n_measurements")).where(F.col("n_measurements") > 0)
            current.write.mode("overwrite").parquet(counts + "/current")

    return stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).start()


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    return spark.read.parquet(counts + "/current").select("drug", F.col("n_measurements").cast("bigint"))
