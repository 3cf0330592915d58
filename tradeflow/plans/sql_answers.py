"""Plain-SQL answers to the questions SQL can state directly.

Each ``sql/<question>.sql`` file holds the final query of one question; the
shared ``sql/curated.sql`` defines, as common table expressions, the scan
and curation of the input tables (registered as views under their names).
The dialect is DuckDB's. The SQL states the rules directly (a plain join of
all item-package pairs, exact decimal sums), so comparing a Spark job with
it checks the job's physical shortcuts.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "curated"


def sql_answer_names() -> list[str]:
    """Questions that have a plain-SQL answer."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def sql_answer(name: str) -> str:
    """The complete SQL answer of one question."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {shared}\n{body}"
