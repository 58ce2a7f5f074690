"""Sums, ratios and exactly rounded quotients."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double. Division by zero returns null instead of failing the job."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_quotient(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    *,
    half_even: bool = False,
) -> Column:
    """Divide two counts or amounts, rounding the exact quotient once to ``scale`` decimal places (at most six).

    Ties round away from zero, or to the even digit with ``half_even``. Division by zero returns null.

    ``round(a / b)`` would round twice, because the division itself keeps as few as six places and
    can turn 0.12499999 into a tie. This function rounds based on the exact remainder instead.
    """
    decimal_numerator = _to_column(numerator).cast(MONEY_TYPE)
    decimal_denominator = _to_column(denominator).cast(MONEY_TYPE)
    dividend = F.abs(decimal_numerator) * 10**scale
    divisor = F.abs(decimal_denominator)
    quotient = F.floor(F.try_divide(dividend, divisor))
    twice_remainder = (dividend - quotient * divisor) * 2
    should_round_up = twice_remainder >= divisor
    if half_even:
        should_round_up &= (twice_remainder > divisor) | (quotient % 2 == 1)
    unit = Decimal(1).scaleb(-scale)
    signed_unit = F.when(
        (decimal_numerator < 0) == (decimal_denominator < 0), unit
    ).otherwise(-unit)
    return ((quotient + should_round_up.cast("int")) * signed_unit).cast(
        f"decimal(38,{scale})"
    )


def log_bucket(value: Column | str, resolution: int) -> Column:
    """Return a monotonically non-decreasing bucket index, with buckets ``1 / resolution`` wide on a log scale.

    This assigns any set of numbers to ordered buckets without scanning the data first.
    """
    number = _to_column(value).cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * resolution)
