"""Reference implementations of the jobs in plain DuckDB SQL, using the default settings.

``NAME.sql`` corresponds to the job of that name, and the tests compare their results. The SQL favors
obvious correctness over performance. Definitions used by multiple queries live in ``shared/``, and a
``-- uses: a, b`` directive on the first line includes them as common table expressions (CTEs).
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL query."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_sql_query(name: str) -> str:
    """Build a job's SQL query, including all the shared CTEs it depends on."""
    ctes: dict[str, str] = {}

    def load_sql(path: str) -> str:
        sql = (
            resources.files(__name__)
            .joinpath(f"{path}.sql")
            .read_text(encoding="utf-8")
        )
        if not sql.startswith(_USES_DIRECTIVE):
            return sql
        first_line, _, body = sql.partition("\n")
        for cte_name in (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            ctes.setdefault(cte_name, load_sql(f"shared/{cte_name}"))
        return body

    query = load_sql(name)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
