"""Reference SQL for the jobs whose result plain SQL can state.

Each file in ``sql/`` computes one job's full result over the raw tables
(registered as views under their table names) in DuckDB's dialect. They serve as
independent checks of the Spark jobs, never as the way results are computed.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """Text of the reference SQL for job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
