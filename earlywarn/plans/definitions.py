"""DuckDB reference queries that define the expected output of the jobs.

A ``.sql`` file can declare dependencies on other files in a comment line: ``-- uses: first, second``.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def definition(job_name: str) -> str:
    """Return the reference query for ``job_name`` as a self-contained query over the input tables."""
    return inline_dependencies(find_definition_files()[job_name].read_text())


def inline_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in dict(_iter_dependencies(query)).items()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def _iter_dependencies(query: str) -> Iterator[tuple[str, str]]:
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            sql = find_definition_files()[name].read_text()
            yield from _iter_dependencies(sql)
            yield name, sql
