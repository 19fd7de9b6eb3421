import datetime as dt

from pyspark.sql import functions as F

from pharmaspark.sources.tables import screen_rows
from pharmaspark.streaming import screen as S


def _rows(spark, rows):
    return spark.createDataFrame(rows, S.SCREEN_SCHEMA)


def _t(day):
    return dt.datetime(2026, 1, day)


def test_merge_idempotent_and_newest_wins(spark, scratch_dir):
    path = f"{scratch_dir}/snap-merge"
    a = _rows(spark, [(1, 10, 7, "d", "c", 1.0, 1.0, _t(1), _t(2)), (2, 10, 7, "d", "c", 2.0, 2.0, _t(1), _t(2)),
                      (2, 10, 7, "d", "c", 2.0, 2.0, _t(1), _t(2))])
    b = _rows(spark, [(1, 10, 7, "d", "c", 5.0, 5.0, _t(1), _t(9)), (3, 11, 7, "e", "c", float("nan"), 3.0, _t(1), _t(9))])
    old = _rows(spark, [(1, 10, 7, "d", "c", 0.5, 0.5, _t(1), _t(1))])
    for batch in (a, b, b, a, old):
        S.merge_screen_batch(batch, path, buckets=4)
    got = {r.record_id: (r.auc, r.loaded_at) for r in S.read_screen_snapshot(spark, path).collect()}
    assert got == {1: (5.0, _t(9)), 2: (2.0, _t(2)), 3: (None, _t(9))}


def test_upsert_equals_ingest(spark, sf_dir, scratch_dir):
    whole = S.ingest_screen_auc(spark, sf_dir, output=f"{scratch_dir}/snap-whole")
    up = S.upsert_screen_auc(spark, sf_dir, output=f"{scratch_dir}/snap-up")
    cols = S.SNAPSHOT_COLUMNS
    assert whole.select(*cols).exceptAll(up.select(*cols)).count() == 0
    assert up.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert whole.count() == whole.select("record_id").distinct().count()


def test_stream_restart(spark, sf_dir, scratch_dir):
    landing = f"{scratch_dir}/landing"
    raw = spark.read.parquet(f"{sf_dir}/screen_auc.parquet")
    cut = raw.approxQuantile("record_id", [0.5], 0.0)[0]
    raw.where(F.col("record_id") <= cut).coalesce(1).write.mode("append").parquet(landing)
    args = (landing, f"{scratch_dir}/snap-stream", f"{scratch_dir}/ckpt-stream")
    q = S.stream_screen_snapshot(spark, *args, counts=f"{scratch_dir}/counts")
    q.processAllAvailable()
    q.stop()
    raw.where(F.col("record_id") > cut).coalesce(1).write.mode("append").parquet(landing)
    q = S.stream_screen_snapshot(spark, *args, counts=f"{scratch_dir}/counts")
    q.processAllAvailable()
    q.stop()
    snap = S.read_screen_snapshot(spark, args[1])
    whole = S.snapshot_of(screen_rows(spark, sf_dir))
    assert snap.exceptAll(whole).count() == 0 and whole.exceptAll(snap).count() == 0
    from pharmaspark.plans.screen import threshold_counts
    want = {r.drug: r.n_measurements for r in threshold_counts(whole).collect()}
    got = {r.drug: r.n_measurements for r in S.read_counts(spark, f"{scratch_dir}/counts").collect()}
    assert got == want
