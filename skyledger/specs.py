"""Reference SQL specifications for the queries, in the DuckDB dialect.

Each package stores them in its `sql` folder, one file per result. They define a query's expected output without
regard for scalability, and the tests compare the Spark jobs against them. A file can select from the input tables
and from any other specification by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_specifications() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_specification(name: str) -> bool:
    return name in _load_specifications()


def build_specification_sql(name: str) -> str:
    """Build a single query over the input tables, with the specification and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = _load_specifications()[spec_name]
        for source in _TABLE_REFERENCE_PATTERN.findall(sql):
            if has_specification(source) and source not in ctes:
                add_cte(source)
        ctes[spec_name] = f"{spec_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
