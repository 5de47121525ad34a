"""SQL statements of what several jobs return, over the landed tables as views.

Each ``sql/<job>.sql`` states one job's result in plain SQL (DuckDB dialect)
over views named like the landed tables. They serve as independent checks of
the DataFrame jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
