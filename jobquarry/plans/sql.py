"""Load and render the DuckDB SQL templates stored alongside the queries.

In a ``.sql`` file, ``${name}`` expands to the statement in ``name.sql``, wrapped in parentheses.
``${name old=new}`` does the same, substituting ``new.sql`` wherever it would include ``old.sql``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{([\w =]+)\}")


def render_sql(name: str, **replacements: str) -> str:
    """Render ``name.sql`` with includes expanded. The SQL reads views named after input tables."""

    def expand_include(match: re.Match[str]) -> str:
        include_name, *pairs = match[1].split()
        overrides = {**replacements, **dict(pair.split("=") for pair in pairs)}
        return (
            f"(\n{render_sql(overrides.pop(include_name, include_name), **overrides)})"
        )

    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return _INCLUDE_PATTERN.sub(expand_include, path.read_text(encoding="utf-8"))
