"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark results.

``sql/<name>.sql`` contains one SELECT over the source tables. A ``-- uses: a, b`` directive lists the other
files that it reads as tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_USES_DIRECTIVE = "-- uses:"


def sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the self-contained SQL statement for the query ``name``."""
    return prepend_ctes(f"{_USES_DIRECTIVE} {name}\nSELECT * FROM {name}", *extra_dirs)


def prepend_ctes(statement: str, *extra_dirs: Path) -> str:
    """Prepend a common table expression (CTE) for each SQL file that the statement depends on."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            for table in (
                line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                if table not in ctes:
                    body = _read_sql_file(table, [*extra_dirs, SQL_FOLDER])
                    resolve_dependencies(body)
                    ctes[table] = body

    resolve_dependencies(statement)
    return (
        "WITH "
        + ",\n".join(f"{table} AS (\n{body})" for table, body in ctes.items())
        + f"\n{statement}"
    )


def _read_sql_file(name: str, search_dirs: list[Path]) -> str:
    for directory in search_dirs:
        if (path := directory / f"{name}.sql").exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"{name} has no SQL definition")
