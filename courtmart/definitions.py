"""SQL definitions of the jobs' results, in DuckDB's dialect.

The ``.sql`` file next to a job is a simple, unoptimised reference query, so that the two can be
checked against each other. It reads the input tables by name and declares dependencies on other
definitions in a ``-- uses:`` line. An entry ``a AS b`` substitutes the definition ``a`` for the
input table ``b`` in the entries that follow.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Load the definition in ``<name>.sql`` as one self-contained statement."""
    return inline_dependencies(_text(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for entry in re.findall(
            r"\w+(?: AS \w+)?", ",".join(_USES_PATTERN.findall(query))
        ):
            name, alias = entry.split()[0], entry.split()[-1]
            if alias not in ctes:
                collect_dependencies(_text(name))
                ctes[alias] = _text(name)

    collect_dependencies(sql)
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


def _text(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
