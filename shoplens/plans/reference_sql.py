"""Reference SQL for the reports, written for DuckDB over the same tables.

Each ``.sql`` file in ``sql/`` states what one report returns, computed
independently of the Spark code (its own line splitting and JSON reading), and
is used by the tests to check the report. Files are named after the report.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL, for every ``.sql`` file present."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
