"""Helpers to compare a Spark job with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("fetched_pages", "pdf_words", "pdf_rulings", "cn_stacked_rows", "vat_state",
          "requested_codes", "section_files", "part", "lineitem", "orders", "nation", "customer")


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sql: str, root: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows(got, cols), rows(want, cols)
    if g != w:
        missing = [r for r in w if r not in set(g)][:5]
        extra = [r for r in g if r not in set(w)][:5]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; missing {missing}; extra {extra}")
