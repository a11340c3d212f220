"""Builders for small test input tables. All names, addresses and messages are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.plans.inputs import REPORT_TIME
from tiffin.schemas import INPUT_SCHEMAS


def at(seconds: float) -> datetime:
    """Return the timestamp offset by ``seconds`` from the default report time."""
    return REPORT_TIME + timedelta(seconds=seconds)


def iso_at(seconds: float) -> str:
    """Return ``at(seconds)`` in the producers' format: ISO 8601 in UTC, without an offset."""
    return at(seconds).astimezone(UTC).replace(tzinfo=None).isoformat()


def line(
    product_id: str | None, quantity: int | None = 1, price: float | None = 10.0
) -> dict:
    return {"product_id": product_id, "quantity": quantity, "price": price}


def order(order_id: str | None, seconds: float, **fields) -> dict:
    return {
        "order_id": order_id,
        "created_at": iso_at(seconds),
        "received_at": at(seconds),
        "price": 10.0,
        **fields,
    }


def event(
    order_id: str | None, seconds: float, status: str | None = None, **fields
) -> dict:
    return {
        "order_id": order_id,
        "updated_at": iso_at(seconds),
        "received_at": at(seconds),
        "status": status,
        **fields,
    }


def ping_event(
    order_id: str, seconds: float, lat: object = 13, lon: object = 77.6, **fields
) -> dict:
    return event(
        order_id, seconds, delivery_lat=str(lat), delivery_lon=str(lon), **fields
    )


def change(product_id: str, seconds: float, price: float | None, **fields) -> dict:
    """Build a product CDC record. A ``price`` of ``None`` produces a delete."""
    after_row = (
        None
        if price is None
        else {"id": product_id, "name": product_id, "category": "pies", "price": price}
    )
    timestamp = at(seconds)
    ts_ms = round(timestamp.timestamp() * 1000)
    return {
        "product_id": product_id,
        "after_row": after_row,
        "ts_ms": ts_ms,
        "received_at": timestamp,
        **fields,
    }


def message(topic: str, value: str | None, key: str | None = "k") -> dict:
    return {
        "topic": topic,
        "record_key": key,
        "record_value": value,
        "received_at": at(0),
    }


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema or input table name. Missing fields are null; ``seq`` starts at 1."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(rows, 1)],
        to_arrow_schema(spark_schema),
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given input table. All other input table directories are created without data."""
    for name in INPUT_SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in tables:
            # Write to a temporary name, then rename, so a running job never sees a partial file.
            path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(make_arrow_table(name, tables[name]), table_dir / "_draft")
            (table_dir / "_draft").rename(path)
    return str(folder)
