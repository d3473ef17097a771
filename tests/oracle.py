"""Compare a Spark job with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("ventas", "gastos", "banco", "cxc", "pagos", "contratos", "factores")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-6):
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
