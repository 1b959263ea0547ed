"""Independent DuckDB SQL reference implementations of the entry points, over the input tables.

Each file contains one SELECT and may reference other files as tables. The tests compare the Spark
results against these queries.
"""

import re
from importlib import resources

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_0-9]+)")


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_file = resources.files(__name__) / f"{cte_name}.sql"
        if cte_name not in ctes and sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            for dependency in _TABLE_NAME_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    if name not in ctes:
        raise LookupError(f"there is no SQL statement for {name}")
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return (resources.files(__name__) / f"{name}.sql").is_file()
