"""DuckDB reference SQL to cross-check the exactly specified parts of the corpus queries."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read the SQL statement from the packaged ``<name>.sql`` file."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
