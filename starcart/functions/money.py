"""Monetary amounts, stored as doubles rounded to cents and summed as 64-bit integer cents.

Integer sums do not depend on partitioning or row order, so totals are deterministic and equal
revenues compare equal. An outlier too large for cent precision in a double is summed as a double
instead, so it cannot fail a report that later filters it out. If the remaining amounts total more
than 9.2e16, the sum raises an overflow error.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, as_column
from starcart.functions.numbers import finite

_LARGEST_EXACT_AMOUNT = 2**53 / 100


def round_cents(amount: ColumnOrName) -> Column:
    """Scale by 100, round half to even in binary and scale back: 0.125 -> 0.12, 0.545 -> 0.55.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on such amounts.
    """
    return F.rint(as_column(amount) * 100) / 100


def gross_amount(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return price times quantity, rounded to cents."""
    return round_cents(as_column(price) * as_column(quantity))


def discount_amount(gross: ColumnOrName, discount_pct: ColumnOrName) -> Column:
    """Return the discount on a gross amount, rounded to cents."""
    return round_cents(as_column(gross) * as_column(discount_pct) / 100)


def line_amounts(
    price: ColumnOrName, quantity: ColumnOrName, discount_pct: ColumnOrName
) -> dict[str, Column]:
    """Return a line's gross, discount and net by column name; null if missing or non-finite."""
    gross = gross_amount(price, quantity)
    discount = discount_amount(gross, discount_pct)
    return {
        "valor_bruto": finite(gross),
        "valor_desconto": finite(discount),
        "valor_liquido": finite(round_cents(gross - discount)),
    }


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return F.rint(as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount."""
    return as_column(cents) / 100


def sum_cents(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the exact sum in cents over a group or window, as a double; null if all are null."""
    amount = as_column(amount)
    is_exact = F.abs(amount) <= _LARGEST_EXACT_AMOUNT
    sums = F.sum(F.when(is_exact, to_cents(amount))), F.sum(
        F.when(~is_exact, amount * 100)
    )
    exact_sum, outlier_sum = (
        expr if window is None else expr.over(window) for expr in sums
    )
    return F.coalesce(exact_sum + outlier_sum, exact_sum, outlier_sum)


def sum_money(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the exact sum of amounts over a group or window; null if all are null."""
    return from_cents(sum_cents(amount, window))


def total_money(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Like :func:`sum_money`, but return 0 if there are no non-null amounts."""
    return F.coalesce(sum_money(amount, window), F.lit(0.0))


def average_money(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``amount / count`` rounded to cents, half away from zero; null if the count is 0."""
    return _divide_half_up(to_cents(amount), as_column(count))


def rounded_percent(amount: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage of ``total`` to two decimals, half away from zero; null if total is 0."""
    return _divide_half_up(
        to_cents(amount).cast("decimal(19,0)") * 10_000, to_cents(total)
    )


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Round an integer quotient half away from zero without float error, then divide by 100."""
    dividend = dividend.cast("decimal(30,0)")
    divisor = divisor.cast("decimal(30,0)")
    doubled_divisor = F.when(divisor != 0, 2 * F.abs(divisor))
    magnitude = F.call_function(
        "div", 2 * F.abs(dividend) + F.abs(divisor), doubled_divisor
    )
    return (
        F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(-magnitude) / 100
    )
