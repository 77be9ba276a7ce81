"""Exact monetary arithmetic. Amounts use decimal types so that totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_number, lit

from martwright.schemas import LINE_AMOUNT, TOTAL


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    return (col(quantity) * col(price)).cast(LINE_AMOUNT)


def total(amount: Column | str) -> Column:
    """Sum the amounts. Return null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def total_or_zero(amount: Column | str) -> Column:
    return sum_or_zero(amount).cast(TOTAL)


def euro_label(amount: Column | str) -> Column:
    """Format an amount in euros for display, such as '1,234.50 €'."""
    return concat(format_number(amount, 2), lit(" €"))
