"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, over the input tables registered as views under their table names
(for example in DuckDB). ``{{name}}`` in a file stands for the result of the
query of that name. The tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda used: f"({statement(used[1])})", text)


def reference_sql() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
