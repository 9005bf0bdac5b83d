"""Independent reference implementations of the queries in DuckDB SQL, over views named after the tables.

The tests compare each query with its reference statement. Queries that need a distribution function,
a matrix decomposition or random sampling have none. A statement's ``-- uses:`` line lists the other
statements that it depends on.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _load_sql_scripts() -> dict[str, str]:
    script_paths = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in script_paths
    }


def names() -> list[str]:
    """Return the sorted names of all statements, including shared intermediate steps."""
    return sorted(_load_sql_scripts())


def get_statement(name: str) -> str:
    """Return the named statement as self-contained SQL, with its dependencies included as CTEs."""
    scripts = _load_sql_scripts()
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        deps[current] = re.findall(
            r"\w+",
            "".join(re.findall(r"^-- uses:(.*)$", scripts[current], re.MULTILINE)),
        )
        pending += deps[current]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{scripts[cte_name]})"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
