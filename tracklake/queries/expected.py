"""Reference implementations of the queries in DuckDB SQL, for verifying results on small data.

Each file in ``sql/`` contains one SELECT and may reference another file by name as a table.
"""

import re
from importlib import resources


def _load_statements() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def expected_sql(name: str) -> str:
    """Build the named query's reference SQL over the input tables, with dependencies as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]):
            if table in statements and table not in ctes:
                add_cte(table)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()
