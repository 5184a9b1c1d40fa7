"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each ``sql/<job>.sql`` file is a query over the job's input tables,
registered as views under their table names. It is an independent
statement of the job's result, used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("tallyline.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
