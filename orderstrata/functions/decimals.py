"""Exact decimal sums and division for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderstrata.schemas import MONEY_SUM


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_SUM)


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def safe_divide(dividend: str, divisor: str, result_type: DataType) -> Column:
    """Divide as decimals and round once, half away from zero. Return null if the divisor is zero.

    This avoids the double rounding of ``avg``, which first rounds to four extra decimal places and can push a mean
    across a half-cent boundary.
    """
    decimal_dividend = F.col(dividend) + F.expr("0BD")
    return F.try_divide(decimal_dividend, divisor).cast(result_type)
