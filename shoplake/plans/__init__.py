"""Queries over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

They compose the operators of ``shoplake.operators`` over the raw tables, and
some batch jobs also write their outputs through ``shoplake.sources.sinks``.
Reference SQL for a query, where its result can be stated in SQL, sits beside
the module as ``<query>.sql`` over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of a query, for checking the DataFrame plan against it."""
    return (SQL_DIR / f"{name}.sql").read_text()
