"""Plain SQL statements of what several jobs compute, kept beside the plans.

Each ``sql/<job>.sql`` file states one job's result over the input tables
(registered as views named after the tables) in portable SQL. The tests run
these statements on an independent engine and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL statement stating job ``name``'s result."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Every stored statement, keyed by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
