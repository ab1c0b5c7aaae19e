"""DuckDB SQL versions of the queries, using the same table names, for independent validation."""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the statement in ``name.sql``, as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match[1])})", statement)


def load_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and expand its includes."""
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
