"""Helpers for writing the plain-SQL statements of the jobs' results.

The statements are written for DuckDB over the raw tables. DuckDB answers some
NaN tests from Parquet statistics, so NaN is recognised through its text form,
which no optimisation can bypass.
"""


def no_nan(col: str) -> str:
    """SQL expression: `col` with NaN made NULL."""
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {col} END"
