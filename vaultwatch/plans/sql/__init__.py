"""SQL statements that state what some plans return, for checking them.

Each ``<plan>.sql`` file is plain SQL over views named after the tables (``jobs``,
``job_changes``, ``scrape_history``, ``exposition_lines``), written independently of
the Spark plan it checks: joins where the plan uses windows, brute-force grids where
the plan uses interval arithmetic.  The test suite runs them with DuckDB.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """All statements by plan name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
