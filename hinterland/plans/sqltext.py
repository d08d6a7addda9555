"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is either a fragment (a list of common table
expressions) or the final query of one job. A file's first line may read
``-- uses: a, b``; :func:`query_sql` puts the named fragments, and the
fragments they use, in front of the query as one ``WITH`` clause.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n not in seen:
            _order(_uses(_read(n)), seen)
            seen.append(n)
    return seen


def query_sql(name: str) -> str:
    """The complete query of ``sql/<name>.sql`` with its fragments in front."""
    body = _read(name)
    fragments = _order(_uses(body), [])
    code = "\n".join(line for line in body.splitlines() if not line.strip().startswith("--")).lstrip()
    if not fragments:
        # A query with its own common table expressions starts with a comma.
        return "WITH " + code[1:] if code.startswith(",") else code
    parts = [_read(f).strip() for f in fragments]
    return "WITH " + ",\n".join(parts) + "\n" + code


def available() -> list[str]:
    """Names of the final queries (files that are not fragments)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not _read(p.stem).lstrip().startswith("-- fragment"))
