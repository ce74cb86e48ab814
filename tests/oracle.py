"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets (``EXCEPT ALL`` both ways), so large results are never
collected to the Python process.  Timestamps compare as UTC microseconds,
doubles to nine decimals.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import DataFrame

TABLES = ["user_behavior", "access_lines", "market_events", "ad_clicks", "logins", "order_events",
          "receipts", "landing_lines"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads TO 8")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalized(con: duckdb.DuckDBPyConnection, relation: str) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    exprs = []
    for name, dtype, *_ in cols:
        q = f'"{name}"'
        if dtype.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif dtype in ("DOUBLE", "FLOAT"):
            exprs.append(f"round({q}, 9) AS {q}")
        elif dtype in ("INTEGER", "BIGINT", "SMALLINT", "HUGEINT"):
            exprs.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    return f"SELECT {', '.join(exprs)} FROM {relation}"


def write_result(df: DataFrame) -> str:
    path = tempfile.mkdtemp(prefix="eventlens-result-", dir=os.environ.get("TMPDIR", "/tmp"))
    df.write.mode("overwrite").parquet(path + "/r")
    return path + "/r"


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> int:
    """Assert the multiset of rows of ``df`` equals that of ``sql``; returns the row count."""
    path = write_result(df)
    con = connect(folder)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert got_cols == df.columns, (got_cols, df.columns)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    g, e = _normalized(con, "got"), _normalized(con, "expected")
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {e}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({e} EXCEPT ALL {g}) LIMIT 5").fetchall()
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    if extra or missing or n_got != n_exp:
        raise AssertionError(f"{n_got} rows vs {n_exp} expected; extra {extra}; missing {missing}")
    return n_got


def rows(df: DataFrame) -> list[dict]:
    """Small results as dictionaries (via Arrow, timestamps as UTC-aware datetimes)."""
    return df.toArrow().to_pylist()
