"""Reference SQL for the deterministic queries, in DuckDB's dialect.

Each query's SQL is its own file named for the query. The shared steps (the
current games, their enrichment, the played games, settlement, the kept games
and the team-game rows) are the common-table expressions of ``_base.sql``,
which every query file builds on. The tables are expected as views under
their delivered names. Tests run these against the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete statement for one query: shared steps, then the query's own.

    A query file whose first line is ``-- uses: _a, _b`` also gets those
    shared fragments (each a run of further common-table expressions)."""
    base = (_HERE / "_base.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    fragments = ""
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        for part in first.split(":", 1)[1].split(","):
            fragments += (_HERE / f"{part.strip()}.sql").read_text() + "\n"
    return f"WITH {base}\n{fragments}{body}"


def over_shared_steps(select_sql: str) -> str:
    """A statement selecting from the shared steps (current_games, enriched,
    played, settled, kept, tg, ...)."""
    base = (_HERE / "_base.sql").read_text()
    return f"WITH {base}\n{select_sql}"
