"""Independent DuckDB SQL reference implementations that the tests compare with the named queries.

Each file contains one SELECT over the input tables. It may declare dependencies on other files
in its first line, for example `-- uses: checked_cards, current_documents`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def duckdb_sql(name: str, *search_dirs: Path) -> str:
    """Build the query in `name`.sql with its dependencies as CTEs, searching `search_dirs` before this package."""
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [
            directory / f"{cte_name}.sql"
            for directory in (*search_dirs, Path(__file__).parent)
        ]
        sql = next(filter(Path.exists, paths), paths[-1]).read_text(encoding="utf-8")
        uses_match = _USES_PATTERN.match(sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        statements.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
