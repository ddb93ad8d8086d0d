"""Reference implementations of the queries in plain SQL, which tests run on DuckDB for comparison.

Each definition is a `sql/<name>.sql` file next to the code it mirrors. It can select from the
exported tables and from other definitions.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def statement(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a single SQL statement for the definition, with its dependencies as CTEs.

    Dependencies in `existing_tables` get no CTE and are read from tables of the same name.
    """
    cte_names = _resolve_dependencies(
        name, _load_sql_definitions().keys() - existing_tables
    )
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_definitions()[cte_name]})"
        for cte_name in cte_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str, cte_candidates: Collection[str]) -> list[str]:
    sources = (
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_sql_definitions()[name])
        if table in cte_candidates
    )
    dependencies = (
        dep
        for source in sources
        for dep in _resolve_dependencies(source, cte_candidates)
    )
    return list(dict.fromkeys([*dependencies, name]))
