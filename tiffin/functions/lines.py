"""Expressions over an order's line items: the ``items`` array of ``(product_id, quantity, price)`` structs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    lit,
    sort_array,
    when,
)

from tiffin.functions.columns import ColumnOrName, column
from tiffin.functions.numbers import EXACT_AMOUNT_TYPE, exact_amount, round_to_cents


def total_quantity(items: ColumnOrName) -> Column:
    """Sum the line item quantities, treating nulls as 0; null if the array is null."""
    return aggregate(
        column(items)["quantity"],
        lit(0).cast("bigint"),
        lambda acc, quantity: acc + coalesce(quantity, lit(0)),
    )


def line_total(items: ColumnOrName) -> Column:
    """Sum the line item amounts, rounded to cents; null if there are no items or any quantity or price is null."""
    total = aggregate(
        items,
        lit(0).cast(EXACT_AMOUNT_TYPE),
        lambda acc, item: (acc + exact_amount(item["quantity"], item["price"])).cast(
            EXACT_AMOUNT_TYPE
        ),
    )
    return when(array_size(items) > 0, round_to_cents(total))


def distinct_products(items: ColumnOrName) -> Column:
    """Return the distinct non-null product ids of the line items, sorted."""
    return sort_array(array_distinct(array_compact(column(items)["product_id"])))
