"""Reference SQL (DuckDB dialect) stating what some reports return, used to test them.

Each ``plans/sql/<report>.sql`` reads the base tables registered as views under
their own names and computes the report independently of the Spark plan.  A
file may use another report as a subquery by writing ``{{report}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_REF = re.compile(r"\{\{([a-z0-9_]+)\}\}")


def _expand(name: str, texts: dict[str, str], seen: tuple = ()) -> str:
    if name in seen:
        raise ValueError(f"circular reference to {name}")
    return _REF.sub(lambda m: "(" + _expand(m.group(1), texts, (*seen, name)) + ")", texts[name])


def oracle_queries() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
    parts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("_*.sql"))}
    return {n: _expand(n, {**texts, **parts}) for n in texts}
