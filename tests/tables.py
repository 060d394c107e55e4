"""Table folders, DuckDB views over them and comparable rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("areas", "rsvp_messages", "rsvp_changelog", "listings", "search_responses", "incubator_sheet",
          "gazetteer", "catalog_responses")


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.01``) or of the odd-rows copy (``odd``) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def ready(rows) -> list[tuple]:
    """Rows in the order and rounding of ``rows_of``."""
    return sorted((tuple(round(v, 6) + 0.0 if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r)
                   for r in rows), key=repr)
