"""Input sources for streaming jobs, backed by a directory of input tables or by Kafka."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tiffin.schemas import INPUT_SCHEMAS
from tiffin.sources import quarantine, topics
from tiffin.sources.feeds import KafkaTopic, to_topic_records, read_kafka_stream
from tiffin.sources.tables import read_stream, read_table

_DECODERS = {
    "order_events": (topics.ORDERS, topics.decode_orders),
    "status_events": (topics.STATUSES, topics.decode_statuses),
    "courier_pings": (topics.COURIER_PINGS, topics.decode_pings),
    "product_changes": (topics.PRODUCT_ENVELOPES, topics.read_cdc),
    "legacy_orders": (topics.LEGACY_ORDERS, topics.decode_legacy_orders),
}


@dataclass(frozen=True)
class LiveSources:
    """Reads static tables from ``data_dir``, and feeds from Kafka if ``kafka_servers`` is set, else from ``data_dir``.

    ``topic_names`` maps the logical names in ``tiffin.sources.topics`` to Kafka topic names, where they differ.
    ``options`` are passed to the Spark source, for example to limit the micro-batch size.
    """

    spark: SparkSession
    data_dir: str
    kafka_servers: str | None = None
    topic_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a static input table."""
        return read_table(self.spark, self.data_dir, name)

    def records(self, *logical_topics: str) -> DataFrame:
        """Stream the raw records of the given topics."""
        if self.kafka_servers is None:
            return topics.filter_by_topic(self.feed("topic_records"), *logical_topics)
        return reduce(DataFrame.union, map(self._from_kafka, logical_topics))

    def feed(self, name: str) -> DataFrame:
        """Stream a typed feed. For Kafka, this excludes the ``undecodable`` records."""
        if self.kafka_servers is None:
            return read_stream(self.spark, self.data_dir, name, **self.options)
        return decode_feed(self.records(_DECODERS[name][0]), name)

    def undecodable(self, name: str) -> DataFrame | None:
        """Stream the Kafka records that ``feed`` excludes, with their rejection reason. Return None for file input."""
        return (
            get_undecodable_records(self.records(_DECODERS[name][0]), name)
            if self.kafka_servers
            else None
        )

    def _from_kafka(self, logical_topic: str) -> DataFrame:
        source = KafkaTopic(
            self.kafka_servers, self.topic_names.get(logical_topic, logical_topic)
        )
        return to_topic_records(
            read_kafka_stream(self.spark, source, **self.options), logical_topic
        )


def decode_feed(records: DataFrame, name: str) -> DataFrame:
    """Decode a topic's records into its input table's schema, keeping events that lack an id or a timestamp."""
    return quarantine.accepted(_decode_and_validate(records, name)).select(
        StructType.fromDDL(INPUT_SCHEMAS[name]).names
    )


def get_undecodable_records(records: DataFrame, name: str) -> DataFrame:
    """Return the records that ``decode_feed`` rejects, with their raw text and a ``reason``."""
    return quarantine.rejected(_decode_and_validate(records, name)).select(
        *records.columns, "reason"
    )


def _decode_and_validate(records: DataFrame, name: str) -> DataFrame:
    """Decode records, leaving incomplete events for each job to handle. Product changes always require an id."""
    decoded_df = _DECODERS[name][1](records)
    if name == "product_changes":
        return decoded_df
    reason = col("reason")
    order_id = when(~reason.eqNullSafe("no_id"), col("order_id"))
    return decoded_df.withColumns(
        {
            "order_id": order_id,
            "reason": when(~reason.isin("no_id", "bad_time"), reason),
        }
    )
