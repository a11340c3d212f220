"""Read input tables from ``<data_dir>/<name>.parquet``, either a single Parquet file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import INPUT_SCHEMAS

# Session config keys that limit the micro-batch size. If neither is set, the limit is 64 MB of files per core.
MAX_BATCH_BYTES_KEY = "spark.tiffin.maxBytesPerBatch"
MAX_BATCH_FILES_KEY = "spark.tiffin.maxFilesPerBatch"
_BATCH_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table, starting with its existing files and picking up new ones as they arrive.

    A backlog is processed in bounded micro-batches, and records may be out of order across its files. ``options`` are
    passed to Spark's file source.
    """
    if not {"maxbytespertrigger", "maxfilespertrigger"} & set(map(str.lower, options)):
        max_files = spark.conf.get(MAX_BATCH_FILES_KEY, None)
        max_bytes = spark.conf.get(
            MAX_BATCH_BYTES_KEY,
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
        options |= (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": max_bytes}
        )
    # The streaming file source rejects a direct path to a single file, but accepts a glob that matches it.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
