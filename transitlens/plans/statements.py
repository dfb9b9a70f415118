"""Plain SQL statements of what the jobs compute, for checking them with another engine.

Each `sql/<query>.sql` file holds one statement over the stored tables
(registered as views under their table names).  A first line
`-- needs: a, b` names shared CTE fragments (`sql/<a>.sql`) that are put in
front of it; a following `-- rename: x -> y` line makes the fragments read
table `y` where they read `x`.  The statements use the direct formulations (row-number
positions with a self-join, band joins, correlated top-1 subqueries) rather
than the rewrites the Spark jobs use, so they check those rewrites.
"""

from __future__ import annotations

from importlib import resources

_PKG = "transitlens.plans.sql"


def _read(name: str) -> str:
    return resources.files(_PKG).joinpath(f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def statement(query: str) -> str:
    """The full SQL statement for `query`, shared fragments included."""
    text = _read(query)
    first = text.splitlines()[0] if text else ""
    needs: list[str] = []
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    renames: list[tuple[str, str]] = []
    for line in text.splitlines()[1:3]:
        if line.startswith("-- rename:"):
            old, new = (x.strip() for x in line[len("-- rename:"):].split("->"))
            renames.append((old, new))
    body = _strip_comments(text)
    if not needs:
        return body

    def fragment(name: str) -> str:
        frag = _strip_comments(_read(name))
        if not name.startswith(("responses", "refresh")):
            for old, new in renames:
                frag = frag.replace(f"FROM {old}", f"FROM {new}")
        return frag

    ctes = ",\n".join(fragment(n) for n in needs)
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have a statement."""
    names = []
    for entry in resources.files(_PKG).iterdir():
        n = entry.name
        if n.endswith(".sql") and not n.endswith("_base.sql"):
            names.append(n[:-4])
    return sorted(names)
