"""Export the scraped catalog as CSV or JSON Lines for loading into other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_entries

from tiffin.functions.numbers import format_plain_decimal
from tiffin.sources.csv_import import (
    PRODUCTS_CSV_LAYOUT,
    load_dimension_csv,
    read_csv_files,
)
from tiffin.sources.quarantine import ValidationResult

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_catalog_csv(products: DataFrame, path: str) -> None:
    """Write name, description, price, category and image as CSV with a header, in the product loader's format."""
    df = products.select(
        "name",
        "description",
        format_plain_decimal("price").alias("price"),
        "category",
        "image",
    )
    df.write.options(**_CSV_OPTIONS).csv(path)


def round_trip_catalog_csv(products: DataFrame, base_dir: str) -> ValidationResult:
    """Export sorted products to ``<base_dir>/csv`` and load them into a table with sequential IDs in that order."""
    export_catalog_csv(products, f"{base_dir}/csv")
    records = read_csv_files(
        products.sparkSession, f"{base_dir}/csv", PRODUCTS_CSV_LAYOUT
    )
    return load_dimension_csv(records, PRODUCTS_CSV_LAYOUT, base_dir)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files written by ``export_catalog_csv``."""
    schema = (
        "name string, description string, price double, category string, image string"
    )
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
        .fillna("")
    )


def export_catalog_json(products: DataFrame, path: str) -> None:
    """Write products as JSON Lines, with prices as a map keyed by size. Null fields are omitted."""
    records = products.select(
        "name",
        "description",
        "price",
        "category",
        "image",
        "crusts",
        col("crust_sizes").alias("crustSizes"),
        map_from_entries("prices").alias("prices"),
    )
    records.write.option("ignoreNullFields", True).json(path)
