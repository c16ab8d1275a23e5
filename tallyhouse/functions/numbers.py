"""Expressions for monetary amounts, totals and ratios. Amounts stay decimal until division converts them to double."""

from collections.abc import Mapping

from tallyhouse.functions.expressions import literal, one_of

# Doubles below this magnitude are treated as floating-point error from amounts that cancel out.
NEGLIGIBLE = 1e-6


def money(expression: str, scale: int = 2) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"cast({expression} AS decimal(28, {scale}))"


def sum_where(expression: str, where: str | None = None) -> str:
    """Sum over the rows matching an optional filter. Returns null if there are no non-null values."""
    return (
        f"sum({expression}) FILTER (WHERE {where})" if where else f"sum({expression})"
    )


def total(expression: str, where: str | None = None) -> str:
    """Like :func:`sum_where`, but return 0 instead of null."""
    return f"coalesce({sum_where(expression, where)}, 0)"


def money_total(expression: str, where: str | None = None) -> str:
    """Compute a :func:`total` and cast it to the monetary decimal type."""
    return money(total(expression, where))


def ratio(numerator: str, denominator: str) -> str:
    """Divide at double precision. Returns null if the denominator is zero or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def exact_ratio(numerator: str, denominator: str) -> str:
    """Divide a monetary amount, truncating to eight decimal places so that rounding to fewer is exact.

    Returns null if the denominator is zero.
    """
    scaled = f"({money(numerator)} * 100000000)"
    quotient = f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    return f"(cast({quotient} AS decimal(29, 0)) * 0.00000001)"


def snap_to_zero(expression: str, tolerance: float = NEGLIGIBLE) -> str:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point error."""
    return f"if(abs({expression}) < {literal(tolerance)}, 0D, {expression})"


def clamp(expression: str, lower: int, upper: int) -> str:
    """Clamp a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"if({expression} < {lower}, {lower}, if({expression} > {upper}, {upper}, {expression}))"


def converted_total(amount: str, currency: str, rates: Mapping[str, float]) -> str:
    """Sum amounts in the reporting currency. ``rates`` gives units of each currency per unit of reporting currency.

    Each currency is summed exactly and converted once, so offsetting amounts total exactly 0. Currencies
    without a rate are included unconverted.
    """
    if any(rate <= 0 for rate in rates.values()):
        raise ValueError(f"exchange rates must be positive: {dict(rates)}")
    unconverted = total(amount, f"{one_of(currency, rates)} IS NOT TRUE")
    terms = [f"double({unconverted})"]
    for code, rate in rates.items():
        subtotal = total(amount, f"{currency} = {literal(code)}")
        terms.append(f"double({subtotal}) / {literal(float(rate))}")
    return "(" + " + ".join(terms) + ")"
