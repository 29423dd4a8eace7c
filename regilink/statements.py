"""Loader for the naive DuckDB reference queries in the ``sql`` directories, used as test oracles.

Each file contains one statement and is named after its result. A ``-- uses: a, b`` line declares
dependencies on other files, whose results it can then read as tables.
"""

import re
from pathlib import Path

LIBRARY = Path(__file__).parent

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*roots: Path) -> dict[str, str]:
    """Load all statements under ``roots``, keyed by name, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots or (LIBRARY,)
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def resolve_deps(name: str) -> list[str]:
        deps = (
            dep for line in _USES.findall(sql_by_name[name]) for dep in line.split(", ")
        )
        return list(
            dict.fromkeys([*(cte for dep in deps for cte in resolve_deps(dep)), name])
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_deps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
