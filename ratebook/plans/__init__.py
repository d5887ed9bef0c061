"""Query plans: catalogs, comparisons and analyses built from the operators.

Each ``.sql`` file beside a module states, in DuckDB SQL over the raw input
tables, what one query returns; the test-suite compares the Spark plans with
them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of the result of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
