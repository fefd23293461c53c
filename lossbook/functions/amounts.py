"""Column expressions for exact totals, ratios and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.schemas import MONEY_TOTAL

MONEY_COLUMNS = ("earnedprem", "incclaims")


def money_total(amount: str) -> Column:
    """Sum a monetary SQL expression as an exact decimal, returning 0 if all values are null."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL.simpleString()})")


def count_total(count: str) -> Column:
    """Sum an integer SQL expression, returning 0 if all values are null."""
    return F.expr(f"coalesce(sum({count}), 0L)")


def totals(*measures: str) -> list[Column]:
    """Build a sum aggregate for each measure, aliased to the measure's name."""
    return [
        (money_total if name in MONEY_COLUMNS else count_total)(name).alias(name)
        for name in measures
    ]


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def loss_ratio() -> Column:
    """Divide incurred claims by earned premium. Apply to totals, since an average of ratios is not a loss ratio."""
    return ratio("incclaims", "earnedprem").alias("loss_ratio")


def format_currency(amount: Column | str) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-1,234.50``, regardless of locale."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_percent(fraction: Column) -> Column:
    """Format a ratio as ``1,250.00%`` using half-even rounding, or as ``n/a`` if it is null."""
    return F.coalesce(
        F.concat(F.format_number(fraction * 100, 2), F.lit("%")), F.lit("n/a")
    )
