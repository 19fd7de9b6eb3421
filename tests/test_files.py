import os

import pytest
from pyspark.sql import functions as F

from pharmaspark.sources import files


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_gct_order_and_checks(spark, scratch_dir, small_splits):
    # A made-up matrix: 40 gene rows by 3 samples, one missing token and one repeated symbol.
    rows = [f"ENSG{i}.1\tG{i % 37}\t{i}\t{'NA' if i == 5 else i * 2}\t{i * 3}" for i in range(40)]
    text = "#1.2\n40\t3\nName\tDescription\tA_LUNG\tB_LUNG\tA_SKIN\n" + "\n".join(rows) + "\n"
    path = _write(os.path.join(scratch_dir, "m.gct"), text)
    m = files.read_gct(spark, path)
    got = {(r.row_ord, r.col_ord): (r.gene_id, r.gene, r.sample, r.value) for r in m.collect()}
    assert len(got) == 120
    assert got[(5, 1)] == ("ENSG5.1", "G5", "B_LUNG", None)
    assert got[(39, 2)] == ("ENSG39.1", "G2", "A_SKIN", 117.0)
    bad = _write(os.path.join(scratch_dir, "bad.gct"), text.replace("40\t3", "41\t3"))
    with pytest.raises(ValueError):
        files.read_gct(spark, bad)


def test_tsv_readers(spark, scratch_dir, small_splits):
    text = "\tX_LUNG\tY\n" + "".join(f"G{i}\t{i}\tnan\n" for i in range(30))
    m = files.read_expression(spark, _write(os.path.join(scratch_dir, "tpm.txt"), text))
    rows = {(r.row_ord, r.col_ord): (r.gene, r.cell_line, r.value) for r in m.collect()}
    assert rows[(29, 0)] == ("G29", "X", 29.0) and rows[(3, 1)] == ("G3", "Y", None)
    q = "gene_id\tgene_name\tS1\tS2\n" + "".join(f"id{i}\tG{i}\t{i}\t1\n" for i in range(3))
    qq = files.read_query_expression(spark, _write(os.path.join(scratch_dir, "new.tsv"), q))
    assert {(r.row_ord, r.col_ord, r.sample) for r in qq.collect()} == {
        (i, c, s) for i in range(3) for c, s in ((2, "S1"), (3, "S2"))}
    with pytest.raises(ValueError):
        files.read_query_expression(spark, _write(os.path.join(scratch_dir, "new.csv"), q))


def test_response_and_registry_csv(spark, scratch_dir, small_splits):
    resp = "cpd_name\tCCL_Name\tarea_under_curve\tAvg_AUC\textra\n" + "".join(
        f"D{i % 3}\tC{i}\t{i}.5\t{'' if i == 4 else i}\tz\n" for i in range(25))
    r = files.read_response(spark, _write(os.path.join(scratch_dir, "auc.txt"), resp))
    got = {x.row_ord: (x.drug, x.avg_auc) for x in r.collect()}
    assert got[4] == ("D1", None) and got[24] == ("D0", 24.0) and len(got) == 25
    reg = ',RMSE,R2,Model,Best_model_params,Top_20_genes_pc1\nd1,0.5,0.1,Ridge,"{\'alpha\': 1.0}","[\'A\', \'B\']"\n'
    m = files.read_model_results(spark, _write(os.path.join(scratch_dir, "reg.csv"), reg)).first()
    assert (m.line_no, m.drug, m.rmse, m.params_text) == (0, "d1", 0.5, "{'alpha': 1.0}")
    ap = "Drug,Actual,Predicted,Difference\nd,1.0,2.0,-1.0\n"
    a = files.read_actual_predicted(spark, _write(os.path.join(scratch_dir, "ap.csv"), ap)).first()
    assert a.difference == 1.0


def test_write_table_round_trip(spark, scratch_dir):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    files.write_table(df, os.path.join(scratch_dir, "out_csv"), "csv")
    back = spark.read.option("header", True).csv(os.path.join(scratch_dir, "out_csv"))
    assert sorted(int(r.x) for r in back.collect()) == [0, 2, 4, 6, 8]
