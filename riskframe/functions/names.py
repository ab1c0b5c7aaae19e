"""Naming rules for columns, model features and request keys."""

import re
from collections.abc import Iterable

from riskframe.functions.sql import text


def clean_name(name: str) -> str:
    """Replace each character that is not a Unicode letter or number with an underscore."""
    return re.sub(r"\W", "_", name)


def clean_key(key_expr: str) -> str:
    """Return a SQL expression that applies the :func:`clean_name` rule to a string column."""
    return f"regexp_replace({key_expr}, {text(r'[^\p{L}\p{N}_]')}, '_')"


def _fold_case(name: str) -> str:
    return "".join(character.upper().lower()[0] for character in name)


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique and safe to use in one Spark table.

    Spark resolves names case-insensitively, so a name that collides with an earlier one gets a
    numeric suffix. ``${`` is replaced to prevent Spark SQL variable substitution.
    """
    seen: set[str] = set()
    unique_names = []
    for name in names:
        base = candidate = name.replace("${", "_{")
        suffix = 1
        while _fold_case(candidate) in seen:
            suffix += 1
            candidate = f"{base}__{suffix}"
        seen.add(_fold_case(candidate))
        unique_names.append(candidate)
    return unique_names
