"""Shared helpers: DuckDB views over a table folder and multiset comparison."""

import math

import duckdb
import numpy as np

TABLES = (
    "taxi_trips", "taxi_zones", "census_income", "gradient_shards", "feature_matrix",
    "orders", "customer", "nation", "region", "events",
)


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, (float, np.floating)):
        return ("nan",) if math.isnan(v) else ("num", float(v))
    if isinstance(v, (int, np.integer)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("arr", tuple(norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return ("ts", v.isoformat().replace("T", " "))
    return ("val", v)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def sql_pairs(module):
    """(job name, job, SQL) for every `<NAME>_SQL` constant with a job `<name>`."""
    pairs = []
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            job = getattr(module, name, None)
            if callable(job):
                pairs.append((name, job, getattr(module, attr)))
    return sorted(pairs, key=lambda p: p[0])


def plan_text(df, mode="formatted"):
    """The physical plan as `df.explain` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
