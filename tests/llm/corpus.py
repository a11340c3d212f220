"""Helpers for building small test corpora from synthetic words."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id start end length size score spans blob row path set words seed shard block label draw features ids
    offset sequence_id component root n_tokens severity grade listed_id right_key rank kind a b s""".split()


def words(count: int, seed: object) -> list[str]:
    """Generate random words of one to four syllables. Short words repeat frequently."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_words(original: list[str], positions: list[int], seed: object) -> list[str]:
    """Return a copy of ``original`` with a new word substituted at each index in ``positions``."""
    return [
        f"new{seed}x{index}" if index in positions else word
        for index, word in enumerate(original)
    ]


def documents(
    spark: SparkSession, texts: dict | list[tuple], column: str = "text"
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id`` and a text column."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    schema = pa.schema({"doc_id": pa.int64(), column: pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
