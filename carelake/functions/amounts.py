"""Exact summation and rounding of monetary amounts.

Amounts are stored as doubles but summed as decimals, so totals are independent of partitioning, corrections
exactly offset the values they replace, and half-cent rounding is deterministic.
Totals are themselves amounts and can be re-aggregated the same way.
"""

from decimal import Decimal

# Amounts of this magnitude or more are summed as doubles: they have no cent precision and could overflow a decimal.
_LARGE_AMOUNT_THRESHOLD = "1e15"


def _split_amount(amount: str) -> tuple[str, str]:
    """Split an amount into decimal and double expressions, one of which is 0 depending on its magnitude."""
    is_large = f"abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}"
    return (
        f"CAST(IF({is_large}, 0, {amount}) AS DECIMAL(28, 10))",
        f"IF({is_large}, {amount}, 0D)",
    )


def _sum_exprs(amount: str, over_clause: str = "") -> tuple[str, str]:
    decimal_part, double_part = _split_amount(amount)
    return f"sum({decimal_part}) {over_clause}", f"sum({double_part}) {over_clause}"


def total(amount: str, over_clause: str = "") -> str:
    """Build an aggregate for the sum of non-null amounts (null if none). Pass an OVER clause for a window sum."""
    decimal_sum, double_sum = _sum_exprs(amount, over_clause)
    return f"(double({decimal_sum}) + {double_sum})"


def mean(amount: str) -> str:
    """Build an aggregate for the unrounded mean of non-null amounts."""
    return f"try_divide({total(amount)}, count({amount}))"


def rounded_total(amount: str, places: int = 2) -> str:
    """Build an aggregate for the exact sum, rounded half away from zero."""
    decimal_sum, double_sum = _sum_exprs(amount)
    return f"(double(round({decimal_sum}, {places})) + {double_sum})"


def rounded_mean(amount: str, places: int = 2, count: str | None = None) -> str:
    """Build an aggregate for the exact mean, rounded half away from zero.

    The denominator is `count` if given, otherwise the number of non-null amounts.
    """
    (decimal_sum, double_sum), count = _sum_exprs(amount), count or f"count({amount})"
    return f"({rounded_ratio(decimal_sum, count, places)} + try_divide({double_sum}, {count}))"


def rounded_balance(*amounts: str, places: int = 2) -> str:
    """Return the exact row-wise sum of the amounts, rounded half away from zero."""
    decimal_sum, double_sum = (
        " + ".join(terms) for terms in zip(*map(_split_amount, amounts))
    )
    return f"(double(round({decimal_sum}, {places})) + ({double_sum}))"


def rounded_ratio(numerator: str, count: str, places: int) -> str:
    """Divide an integer or decimal by a count, rounding half away from zero. The result is null if the count is 0.

    Integer division produces the rounded digits directly, avoiding the double rounding of regular division.
    Quotients too large for it are left unrounded, since a double has no precision at that decimal place.
    """
    quantum = Decimal(1).scaleb(-places)
    scaled_quotient = f"(abs({numerator}) + ({count}) * {quantum / 2:f}) DIV (nullif({count}, 0) * {quantum:f})"
    rounded = f"CAST(sign({numerator}) AS BIGINT) * ({scaled_quotient}) / {10**places}D"
    quotient = f"try_divide(double({numerator}), {count})"
    return f"IF(abs({quotient}) < 1e{18 - places}, {rounded}, {quotient})"
