"""Reference SQL (DuckDB dialect) for the mart's queries, used to test them.

Each ``<name>.sql`` file in the package states one query as plain SQL over
the raw feeds (``feeder_master``, ``scada_events``, ...) and over other
reference queries, which it lists on a ``-- uses:`` line. ``reference_sql``
resolves those dependencies into one self-contained statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(_files())


def _body_and_uses(name: str) -> tuple[str, list[str]]:
    text = _files()[name].read_text()
    uses: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- uses:"):
            uses += [u.strip() for u in stripped[len("-- uses:"):].split(",") if u.strip()]
        elif not stripped.startswith("--"):
            body.append(line)
    return "\n".join(body).strip().rstrip(";"), uses


def reference_sql(name: str) -> str:
    """One self-contained statement computing ``name`` from the raw feeds."""
    order: list[str] = []

    def visit(n: str, seen: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in seen:
            raise ValueError(f"circular reference SQL: {' -> '.join(seen + (n,))}")
        for dep in _body_and_uses(n)[1]:
            visit(dep, seen + (n,))
        order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{_body_and_uses(n)[0]}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
