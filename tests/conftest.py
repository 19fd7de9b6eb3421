"""Shared fixtures: one local Spark session, the table folders, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from pharmaspark.session import build_session

TABLES = (
    "screen_auc", "rpkm_cells", "tpm_cells", "model_registry", "holdout_results",
    "uploads", "upload_cells", "gct_lines",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pharmaspark-test-")
    s = build_session(
        "local[8]",
        8,
        **{
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.pharmaspark.table.dir": f"{scratch}/tables",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "8g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="pharmaspark-scratch-")


@pytest.fixture(scope="session", params=["sf0.01"])
def sf_dir(request):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, tables: str, key: list[str] | None = None, rel: float = 1e-9):
    """The Spark result equals the DuckDB result of `sql`, as a multiset of rows."""
    cols, got = rows_of(spark_df)
    con = duck(tables)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))

    def sort_key(r):
        idx = [cols.index(k) for k in key] if key else range(len(r))
        return tuple((0, "") if _norm(r[i]) is None else (1, str(r[i]) if not isinstance(r[i], (int, float)) else r[i])
                     for i in idx)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
