"""Quarantine invalid records. A ``checked`` DataFrame has a ``reason`` column that is null for valid rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_if,
    format_string,
    isnull,
    when,
)


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validated input."""

    accepted: DataFrame
    rejected: DataFrame

    def counts(self, key: str) -> DataFrame:
        """Count the ``accepted`` and ``rejected`` rows per key."""
        combined_df = self.accepted.select(key).unionByName(
            self.rejected.select(key, "reason"), allowMissingColumns=True
        )
        return combined_df.groupBy(key).agg(
            count_if(isnull("reason")).alias("accepted"),
            count("reason").alias("rejected"),
        )


def accepted(checked: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` column."""
    return checked.where(col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection reason."""
    return checked.where(col("reason").isNotNull())


def fail_on_rejected(checked: DataFrame, id_column: str = "seq") -> DataFrame:
    """Fail the job on the first invalid row (strict mode), reporting its ``id_column`` value and rejection reason."""
    message = format_string(f"bad record with {id_column} %s: %s", id_column, "reason")
    return checked.where(assert_true(col("reason").isNull(), message).isNull())


def clear_valid_raw_text(checked: DataFrame, text_column: str) -> DataFrame:
    """Set the raw text of valid rows to null, since it is not needed after decoding."""
    return checked.withColumn(
        text_column, when(col("reason").isNotNull(), col(text_column))
    )


def split_and_quarantine(
    checked: DataFrame, output_dir: str, text_column: str
) -> ValidationResult:
    """Write valid and invalid rows to separate partitions in a single pass over the input, and return both.

    The quarantine table is ``<output_dir>/outcome=rejected``; its rows keep their raw ``text_column``.
    """
    outcome = when(col("reason").isNull(), "accepted").otherwise("rejected")
    labelled_df = clear_valid_raw_text(checked, text_column).withColumn(
        "outcome", outcome
    )
    labelled_df.write.partitionBy("outcome").parquet(output_dir)
    stored_df = checked.sparkSession.read.schema(labelled_df.schema).parquet(output_dir)
    return ValidationResult(
        stored_df.where(col("outcome") == "accepted").drop(
            "outcome", "reason", text_column
        ),
        stored_df.where(col("outcome") == "rejected").drop("outcome"),
    )
