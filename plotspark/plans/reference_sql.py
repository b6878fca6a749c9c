"""Reference SQL of the jobs, for checking them against a second engine.

Each ``<job>.sql`` file beside the job modules states, in plain DuckDB SQL
over the input tables (one view per table name), what the job of that name
returns.  The statements are written independently of the Spark plans,
often by brute force, so agreement is evidence that both are right.  The name
of another job in braces stands for that job's SQL.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return re.sub(r"\{(\w+)\}", lambda m: reference_sql(m[1]), f.read())


def available() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
