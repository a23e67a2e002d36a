"""Small helpers for tests: write hand-built tables and compare frames."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from cohortflow.sources.tables import SCHEMAS

_ARROW = {T.StringType: pa.string(), T.TimestampNTZType: pa.timestamp("us"), T.IntegerType: pa.int32(),
          T.LongType: pa.int64(), T.DoubleType: pa.float64()}


def write_tables(root: Path, rows: dict[str, list[dict]]) -> str:
    """Write every base table under ``root``; tables not given are written empty."""
    root.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        fields = [pa.field(f.name, _ARROW[type(f.dataType)]) for f in schema.fields]
        data = rows.get(name, [])
        cols = {}
        for f in schema.fields:
            vals = []
            for r in data:
                v = r.get(f.name)
                if isinstance(v, str) and isinstance(f.dataType, T.TimestampNTZType):
                    v = dt.datetime.fromisoformat(v)
                vals.append(v)
            cols[f.name] = vals
        pq.write_table(pa.table(cols, schema=pa.schema(fields)), root / f"{name}.parquet")
    return str(root)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows_of(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sql: str, data_root: str, cols) -> Counter:
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{name}.parquet')")
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q")
    return Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
