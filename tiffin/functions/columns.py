"""Small helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*(column(value).alias(name) for name, value in fields.items()))


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It cannot inline a generator's output, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def coalesce_array(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def collect_in_order(
    position: ColumnOrName, value: Column, condition: Column | None = None
) -> Column:
    """Aggregate ``value`` into an array sorted by ``position``, optionally filtering rows by ``condition``."""
    entry = make_struct(position=position, value=value)
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["value"]
