"""Independent DuckDB SQL implementations of the named queries, one per file.

The statements run over a capture's tables registered as views. A file may start with a
`-- uses: a, b` directive to include the files with those names as common table expressions.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Return self-contained SQL for `name`, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
