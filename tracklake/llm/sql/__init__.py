"""DuckDB SQL reference implementations of selected corpus queries, for validation on small data."""

from importlib import resources


def reference_sql(name: str) -> str:
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
