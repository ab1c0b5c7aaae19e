"""Helpers for safely building SQL expression strings."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Backslash and quote end or alter a literal; a dollar sign could start a variable substitution.
_UNSAFE_IN_LITERAL = re.compile(r"[\\'$]")


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return (
        "'"
        + _UNSAFE_IN_LITERAL.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
        + "'"
    )


def double(value: float | None) -> str:
    """Return ``value`` as an exact SQL double constant. Infinities and None are allowed."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def texts(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal, which may be empty."""
    return f"CAST({array(map(text, values))} AS array<string>)"


def constant(values: Sequence, data_type: str) -> Column:
    """Build a constant column from nested lists of finite numbers.

    Parsing one JSON literal is much faster than building an expression per element.
    """
    return F.from_json(F.lit(json.dumps(values, allow_nan=False)), data_type)


def is_in(value: str, choices: Iterable[int] | Iterable[str]) -> str:
    """Build an ``IN`` predicate over integers or strings, or ``false`` if ``choices`` is empty."""
    literals = ", ".join(
        text(choice) if isinstance(choice, str) else str(choice)
        for choice in sorted(choices)
    )
    return f"{value} IN ({literals})" if literals else "false"


def struct(**fields: str) -> str:
    """Build a SQL struct from the given named expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"


def explode_structs(structs: Iterable[str]) -> str:
    """Build an expression that explodes each input row into one row per struct."""
    return f"inline({array(structs)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``select`` and ``agg``."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]
