"""Reference DuckDB SQL queries that specify each job's expected output.

Each query lives in a `sql` directory next to the code it describes. Queries are written for
clarity rather than speed, and the tests compare job output against them. A `${name}` placeholder
expands to the query in `name.sql`.
"""

from pathlib import Path
from string import Template


def load_specifications(*extra_dirs: Path) -> dict[str, str]:
    """Return all queries in the package and `extra_dirs` by name, with placeholders expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {
                dependency: f"({expand(dependency)})"
                for dependency in template.get_identifiers()
            }
        )

    return {name: expand(name) for name in sorted(templates)}
