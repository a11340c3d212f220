"""Numeric parsing, and monetary sums that do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    repeat,
    rint,
    rpad,
    substr,
    when,
)

from tiffin.functions.columns import ColumnOrName, column

_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DECIMAL_PATTERN = rf"^{_NUMBER_PATTERN}\z"
_SCIENTIFIC_PATTERN = rf"^{_NUMBER_PATTERN}(?:[eE][+-]?\d{{1,2}})?\z"

# Wide enough to compute and sum quantity times price without losing precision.
_UNIT_PRICE_TYPE = "decimal(24,10)"
EXACT_AMOUNT_TYPE = "decimal(37,10)"


def parse_decimal(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse plain decimal notation; null otherwise, even for values a cast accepts, such as ``NaN`` or ``1d``."""
    text = column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Cast a number to a string without scientific notation, so it round-trips through ``parse_decimal``."""
    text = column(number).cast("string")
    sign, leading_digit, fraction, exponent_str = (
        regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", group)
        for group in range(1, 5)
    )
    exponent = exponent_str.try_cast("int")
    small_str = concat(
        sign, lit("0."), repeat(lit("0"), -exponent - 1), leading_digit, fraction
    )
    large_str = concat(
        sign,
        leading_digit,
        rpad(fraction, exponent, "0"),
        lit("."),
        substr(fraction, exponent + 1),
        lit("0"),
    )
    return when(exponent < 0, small_str).when(exponent > 0, large_str).otherwise(text)


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse like ``parse_decimal``, but also accept the scientific notation that JSON writers emit."""
    text = column(text)
    return when(text.rlike(_SCIENTIFIC_PATTERN), text.try_cast(data_type))


def parse_whole(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer without losing precision; null if it has a fractional part or overflows ``data_type``."""
    decimal_value = parse_number(text, "decimal(38,18)")
    return coalesce(
        column(text).try_cast(data_type),
        when(decimal_value % 1 == 0, decimal_value.try_cast(data_type)),
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value`` over a group, returning 0 if the group is empty or all null."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: ColumnOrName, times: ColumnOrName | None = None) -> Column:
    """Sum ``amount`` over a group, multiplying each value by ``times`` if given; nulls count as 0.

    Whole-cent amounts are summed as integer values, which is exact in double precision. The result is thus
    independent of partitioning and batching, without the cost of decimals. Fractional cents are preserved.
    """
    amount = column(amount)
    rounded_cents = rint(amount * 100)
    cents = when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)
    return sum_or_zero(cents if times is None else cents * column(times)) / 100


def exact_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by unit price using decimal arithmetic."""
    return (quantity * price.try_cast(_UNIT_PRICE_TYPE)).cast(EXACT_AMOUNT_TYPE)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return ``current`` minus ``previous``; null unless ``previous`` is positive."""
    return when(column(previous) > 0, column(current) - column(previous))
