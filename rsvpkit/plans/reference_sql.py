"""Reference SQL (DuckDB) for the batch and streaming jobs, used to test them.

Each ``sql/<job>.sql`` states in plain SQL what the job of that name returns
over the same tables, registered as views under their table names.  The
queries share ``sql/messages.sql``, the parse of the log into messages,
written independently of the Spark code: it follows the JSON types of each
field rather than Spark's parser.  A file holds optional further CTEs and a
final ``SELECT``; ``reference_sql`` prefixes the shared CTEs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _body(name)
    prefix = _body("messages")
    if body.upper().startswith("SELECT"):
        return f"WITH {prefix}\n{body}"
    return f"WITH {prefix},\n{body}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "messages")
