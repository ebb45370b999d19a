"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

RAW_TABLES = (
    "case_reports", "vaccine_reports", "risk_metrics", "econ_observations", "code_labels",
    "sheet_cells", "weather_readings", "weather_stations", "price_quotes", "forecast_values",
    "web_metrics", "search_interest",
)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(
                f"CREATE VIEW {name} AS SELECT * EXCLUDE (file_row_number), file_row_number AS _src_row "
                f"FROM read_parquet('{path}', file_row_number = true)"
            )
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.6g}")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v).date())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str) -> int:
    """The Spark DataFrame and the SQL hold the same multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(root, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
    return len(g)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-5, abs_tol=1e-9)
    return x == y
