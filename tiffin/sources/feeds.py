"""Read and write feeds of keyed JSON records, backed by a directory or a Kafka topic.

Each record has a string ``key``, a JSON ``value`` and ``headers`` with lineage metadata. Directory feeds
are stored as Parquet and can be streamed by downstream jobs. Kafka feeds require Spark's
``spark-sql-kafka`` package on the classpath and provide at-least-once delivery.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    map_entries,
    map_from_entries,
    shiftleft,
    transform,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions.columns import ColumnOrName, column, make_struct
from tiffin.sources.files import COMPRESSION, STAGING_PREFIX, Folder
from tiffin.sources.store import Batch

RECORD_SCHEMA = "key string, value string, headers map<string, bigint>"
_KAFKA_PARTITION_BITS = 16
_BATCH_RECORDS_PER_CORE = 200_000


class KafkaTopic(NamedTuple):
    """A Kafka topic and its cluster's bootstrap servers."""

    servers: str
    topic: str


Feed = str | KafkaTopic


def parse_feed(location: str) -> Feed:
    """Parse a feed location, either ``kafka://<servers>/<topic>`` or a directory path."""
    if location.startswith("kafka://"):
        return KafkaTopic(*location.removeprefix("kafka://").split("/", 1))
    return location


def build_keyed_records(
    df: DataFrame, key: ColumnOrName, value: Column, headers: tuple[str, ...] = ()
) -> DataFrame:
    """Build one keyed record per row. ``headers`` lists the integer columns to attach as record headers."""
    header_entries = [
        expr for name in headers for expr in (lit(name), col(name).cast("bigint"))
    ]
    return df.select(
        column(key).alias("key"),
        value.alias("value"),
        create_map(*header_entries).cast("map<string, bigint>").alias("headers"),
    )


def write_events(records: DataFrame, target: Feed, batch: Batch | None = None) -> None:
    """Append records to a feed. Micro-batch writes to a directory are atomic and idempotent."""
    if isinstance(target, KafkaTopic):
        to_kafka_rows(records).write.format("kafka").options(
            **_producer_options(target)
        ).save()
    elif batch is None:
        records.write.mode("append").parquet(target, compression=COMPRESSION)
    else:
        folder = Folder(records.sparkSession, target)
        batch_dir = f"batch={batch.query}-{batch.number:010d}"
        if not folder.exists(batch_dir):
            staging_dir = folder.new_name(STAGING_PREFIX)
            records.write.parquet(folder / staging_dir, compression=COMPRESSION)
            folder.publish(staging_dir, batch_dir)


def create_event_writer(records: DataFrame, target: Feed) -> DataStreamWriter:
    """Create a stream writer that appends records to a feed."""
    if isinstance(target, KafkaTopic):
        return (
            to_kafka_rows(records)
            .writeStream.format("kafka")
            .options(**_producer_options(target))
        )
    return records.writeStream.format("parquet").options(
        path=target, compression=COMPRESSION
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory feed's current records as a batch DataFrame."""
    return (
        spark.read.schema(RECORD_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_events(spark: SparkSession, feed: Feed) -> DataFrame:
    """Stream a feed, starting from its earliest record."""
    if not isinstance(feed, KafkaTopic):
        return (
            spark.readStream.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(feed)
        )
    return from_kafka_rows(read_kafka_stream(spark, feed, includeHeaders="true"))


def read_kafka_stream(
    spark: SparkSession, source: KafkaTopic, **options: str
) -> DataFrame:
    """Stream a topic from the earliest offset, with the Kafka source schema and a bounded micro-batch size."""
    default_options = {
        "kafka.bootstrap.servers": source.servers,
        "subscribe": source.topic,
        "startingOffsets": "earliest",
    }
    default_options["maxOffsetsPerTrigger"] = str(
        _BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.format("kafka").options(**default_options | options).load()


def from_kafka_rows(kafka_rows: DataFrame) -> DataFrame:
    """Convert Kafka rows to feed records; the inverse of ``to_kafka_rows``."""
    headers = (
        map_from_entries("headers")
        .cast("map<string, string>")
        .try_cast("map<string, bigint>")
    )
    return kafka_rows.select(
        col("key").cast("string"), col("value").cast("string"), headers.alias("headers")
    )


def to_topic_records(kafka_rows: DataFrame, logical_topic: str) -> DataFrame:
    """Convert Kafka rows to ``topic_records`` for ``logical_topic``; ``seq`` is unique and increases per key."""
    return kafka_rows.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("seq"),
        lit(logical_topic).alias("topic"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
        col("timestamp").alias("received_at"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert feed records to the schema expected by the Kafka sink."""
    headers = transform(
        map_entries("headers"),
        lambda entry: make_struct(
            key=entry["key"], value=entry["value"].cast("string").cast("binary")
        ),
    )
    return records.select("key", "value", headers.alias("headers"))


def _producer_options(target: KafkaTopic) -> dict[str, str]:
    return {"kafka.bootstrap.servers": target.servers, "topic": target.topic}
