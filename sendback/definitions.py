"""Reference SQL implementations of the reports.

Each ``.sql`` file sits next to the report of the same name and defines its expected result in
DuckDB SQL, favouring simplicity over scalability. The tests compare the two. A query can
reference another query's result as ``${name}``.
"""

from pathlib import Path
from string import Template


def sql_definitions() -> dict[str, str]:
    """Return all queries by name, with references to other queries inlined as subqueries."""
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8")) for path in paths
    }

    def render_query(name: str) -> str:
        template = templates[name]
        subqueries = {
            ref: f"(\n{render_query(ref)})" for ref in template.get_identifiers()
        }
        return template.substitute(subqueries)

    return {name: render_query(name) for name in templates}
