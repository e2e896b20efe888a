"""Reference implementations of the deterministic jobs, in plain DuckDB SQL over the input tables.

The queries are not designed to scale and share no code with the jobs, so tests can use them as an independent check.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_TERM_HEADING = re.compile(r"^-- term (\w+).*\n", re.MULTILINE)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_FOLDER.iterdir()
        if not path.name.startswith("_")
    )


def load_sql_definition(job_name: str) -> str:
    """Load the job's SQL query and prepend the shared CTEs it needs from ``_terms.sql``."""
    query = (_SQL_FOLDER / f"{job_name}.sql").read_text(encoding="utf-8")
    _, *parts = _TERM_HEADING.split(
        (_SQL_FOLDER / "_terms.sql").read_text(encoding="utf-8")
    )
    required_ctes: list[str] = []
    for name, body in reversed(list(zip(parts[::2], parts[1::2]))):
        if re.search(rf"\b{name}\b", query + "".join(required_ctes)):
            required_ctes.insert(0, f"{name} AS (\n{body.strip()}\n)")
    cte_sql = ",\n".join(required_ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if required_ctes else query
