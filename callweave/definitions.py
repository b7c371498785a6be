"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``sql/<name>.sql`` file in a package is the simplest query for one result and is not optimized
for scale. It serves as documentation and as an independent test oracle. A file can reference other
definitions as tables by declaring them on a line starting with ``-- uses:``. Dependencies declared
with ``-- uses before <year>:`` read only the transcript versions published before that year, and
are exposed as ``earlier_<name>``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_USES_BEFORE_PATTERN = re.compile(r"^-- uses before (\d+): (.+)$", re.MULTILINE)
_EARLIER_LISTINGS_SQL = """
WITH transcript_detail AS (
    FROM transcript_detail
    SEMI JOIN (FROM transcript WHERE epoch(created_utc) < epoch(DATE '{}-01-01')) USING (transcriptid)
)"""


def build_definition_query(name: str, **overrides: str) -> str:
    """Build a self-contained query over the source tables, with the definition's dependencies as CTEs.

    ``overrides`` maps the names of dependencies to the SQL to use in their place.
    """
    paths = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        if current not in queries:
            queries[current] = overrides.get(current) or paths[current].read_text(
                encoding="utf-8"
            )
            dependencies[current] = [
                dep
                for line in _USES_PATTERN.findall(queries[current])
                for dep in line.split(", ")
            ]
            pending += dependencies[current]
    for year, line in _USES_BEFORE_PATTERN.findall(queries[name]):
        for dep in line.split(", "):
            queries[f"earlier_{dep}"] = (
                f"{_EARLIER_LISTINGS_SQL.format(year)} FROM ({build_definition_query(dep)})"
            )
            dependencies[name].append(f"earlier_{dep}")
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})" for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
