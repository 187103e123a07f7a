import math
import os

import duckdb
import pytest


def data_root() -> str:
    """The folder of the test tables, one folder for each size."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(got, want, rel=1e-7, abs_tol=1e-9, key_cols=None):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key_cols is not None:
        got = sorted(got, key=lambda r: tuple(str(r[i]) for i in key_cols))
        want = sorted(want, key=lambda r: tuple(str(r[i]) for i in key_cols))
    else:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
