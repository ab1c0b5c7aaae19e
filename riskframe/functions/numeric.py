"""Numeric SQL expressions that represent missing values as null and never return NaN."""

INFINITY = "double('inf')"


def number(expr: str) -> str:
    """Cast a numeric expression to double, replacing NaN with null."""
    return f"nanvl(double({expr}), NULL)"


def finite_or_null(expr: str) -> str:
    """Cast a numeric expression to double, replacing NaN and infinities with null."""
    return f"if(abs(double({expr})) < {INFINITY}, double({expr}), NULL)"


def parse_number(expr: str) -> str:
    """Parse a string as a double, returning null if it is not a valid number."""
    return f"nanvl(try_cast({expr} AS double), NULL)"


def null_if_sentinel(expr: str, sentinel: float) -> str:
    """Cast to double, replacing the source's missing-value sentinel with null."""
    return f"nullif({number(expr)}, {sentinel})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning signed infinity for nonzero / zero and null for zero / zero."""
    dividend = f"double({numerator})"
    divisor = f"double({denominator})"
    return number(
        f"if({divisor} = 0, {dividend} * {INFINITY}, try_divide({dividend}, {divisor}))"
    )


def share(part: str, total: str) -> str:
    """Divide ``part`` by ``total``, returning null when ``total`` is zero."""
    return f"try_divide(double({part}), double({total}))"


def difference(left: str, right: str) -> str:
    """Compute ``left - right`` as a double so that narrow integer types cannot overflow."""
    return number(f"double({left}) - double({right})")


def excess(left: str, right: str) -> str:
    """Compute ``max(left - right, 0)``, returning zero if either operand is null or NaN."""
    return f"greatest({difference(left, right)}, 0D)"
