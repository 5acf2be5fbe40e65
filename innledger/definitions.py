"""Reference SQL implementations of the queries, in the DuckDB dialect.

The files live in the ``sql`` directory next to each package's queries and favor clarity over
scalability. Tests compare the Spark results against them. A file may reference another by name.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources

_PACKAGES = ("innledger.plans", "innledger.jobs")


def load_sql_definitions(*extra_packages: str) -> dict[str, str]:
    """Map each SQL file name to one query over the source tables, with dependencies as CTEs."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in (*_PACKAGES, *extra_packages)
        for file in (resources.files(package) / "sql").iterdir()
    }
    direct_deps = {
        name: sorted(sql_by_name.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
        for name, sql in sql_by_name.items()
    }
    required_ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(direct_deps).static_order():
        upstream_ctes = (cte for dep in direct_deps[name] for cte in required_ctes[dep])
        required_ctes[name] = list(dict.fromkeys([*upstream_ctes, name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in required_ctes[name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
