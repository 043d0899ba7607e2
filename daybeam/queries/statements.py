"""Reference SQL for the named queries, used to verify their results with DuckDB.

A statement references the input tables by name. Its first line may declare dependencies on other
statements, as in `-- uses: hourly_actuals, latest_weather`, which are then available as CTEs.
"""

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subdir in files(__package__).iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    }


def _iter_dependencies(name: str) -> Iterator[str]:
    header = re.match(r"-- uses: (.+)", _load_statements()[name])
    for dependency in header[1].split(", ") if header else ():
        yield from _iter_dependencies(dependency)
        yield dependency


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies prepended as CTEs."""
    cte_names = dict.fromkeys([*_iter_dependencies(name), name])
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
