"""Reference DuckDB SQL for job results, run against views named after the stored tables.

The statements share no code with the jobs, so they verify the results independently. A job's
statement is ``sql/<job>.sql`` and may reference the CTEs in ``sql/shared`` by file name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(job: str) -> bool:
    """Return whether the job has reference SQL. Estimates, samples and models have no equivalent."""
    return (_SQL_DIR / f"{job}.sql").is_file()


def load_statement(job: str) -> str:
    """Load the job's SQL statement, including the shared CTEs it needs to run."""
    return with_shared_ctes((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on."""
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_required_ctes(query).items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
        if cte_definitions
        else query
    )


def _resolve_required_ctes(query: str) -> dict[str, str]:
    required_ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        sql_file = _SQL_DIR / "shared" / f"{name}.sql"
        if sql_file.is_file():
            cte_sql = sql_file.read_text(encoding="utf-8")
            required_ctes |= _resolve_required_ctes(cte_sql) | {name: cte_sql}
    return required_ctes
