"""Load the product and user tables from CSV, mapping fields by position, validating them and assigning sequential ids."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
    zeroifnull,
)

from tiffin.functions.columns import (
    collect_in_order,
    make_struct,
    with_column_no_inline,
)
from tiffin.functions.numbers import parse_decimal
from tiffin.functions.times import instant
from tiffin.operators.skew import (
    add_global_row_number,
    add_running_max,
    add_running_sum,
    sort_into_range_partitions,
)
from tiffin.sources.quarantine import ValidationResult, split_and_quarantine
from tiffin.workspace import materialize

# A field is either quoted, with embedded quotes escaped by doubling, or unquoted up to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN}[^,]*+,)*+"[^"]*+(?:""[^"]*+)*+\z'


class TextField(NamedTuple):
    """A string column with a maximum length."""

    name: str
    max_length: int

    def value(self, raw_value: Column) -> Column:
        """Return the field text unchanged."""
        return raw_value

    def problem(self, raw_value: Column) -> Column:
        """Return the rejection reason, or null if the field is valid."""
        return when(length(raw_value) > self.max_length, f"{self.name}_too_long")


class NumericField(NamedTuple):
    """A numeric column with an optional limit on its absolute value. Empty fields load as null."""

    name: str
    data_type: str = "double"
    limit: float = float("inf")

    def value(self, raw_value: Column) -> Column:
        """Parse the field text as ``data_type``."""
        return parse_decimal(raw_value, self.data_type)

    def problem(self, raw_value: Column) -> Column:
        """Return the rejection reason, or null if the field is valid."""
        number = parse_decimal(raw_value)
        reason = when((raw_value != "") & number.isNull(), f"{self.name}_not_a_number")
        return reason.when(F.abs(number) > self.limit, f"{self.name}_out_of_range")


class CsvLayout(NamedTuple):
    """The layout of a CSV import: target table, surrogate key column and fields in file order."""

    table: str
    id_column: str
    fields: tuple[TextField | NumericField, ...]


PRODUCTS_CSV_LAYOUT = CsvLayout(
    "products",
    "product_id",
    (
        TextField("name", 100),
        TextField("description", 500),
        NumericField("price"),
        TextField("category", 100),
        TextField("image", 200),
    ),
)
USERS_CSV_LAYOUT = CsvLayout(
    "users",
    "user_id",
    (
        TextField("first_name", 255),
        TextField("last_name", 255),
        TextField("email", 255),
        TextField("residence", 500),
        NumericField("lat", "decimal(11,8)", limit=90),
        NumericField("lon", "decimal(11,8)", limit=180),
    ),
)


def read_csv_files(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read CSV files into the ``import_lines`` schema, one row per record, including multiline records.

    Spark's multiline reader processes each file in a single task. This reader splits files by line instead, and
    computes whether each line ends inside quotes for both start states: outside and inside quotes. For most lines the
    result is the same. The rest preserve or toggle the state, so running aggregates can locate the record boundaries.
    """
    line_text = col("line_text")
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("in_split"),
        col("value").alias("line_text"),
    )
    lines = sort_into_range_partitions(lines, ["file_name", "split", "in_split"])
    opens_quote, stays_quoted = (
        text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
        for text in (line_text, concat(lit('"'), line_text))
    )
    lines = add_running_sum(
        lines, "file_name", (opens_quote > stays_quoted).cast("int"), "flips"
    )
    known_state = when(
        opens_quote == stays_quoted,
        make_struct(row="row", state=opens_quote + col("flips")),
    )
    lines = add_running_max(lines, "file_name", known_state, "settled")
    is_record_end = (zeroifnull("settled.state") + col("flips")) % 2 == 0
    lines = materialize(
        lines.select(
            "file_name",
            "part",
            "row",
            "line_text",
            is_record_end.cast("int").alias("is_last"),
        )
    )
    lines = add_running_sum(lines, "file_name", col("is_last"), "ended")

    # Only an unclosed quote makes a record span more lines than its fields allow. Such lines are validated individually.
    lines = lines.withColumn("line_no", col("ended") - col("is_last") + 1)
    line_counts = lines.groupBy("file_name", "line_no").count().where(col("count") > 1)
    max_record_lines = 1 + sum(
        field.max_length for field in layout.fields if isinstance(field, TextField)
    )
    split_key = when(col("count") > max_record_lines, col("row"))
    record_text = regexp_replace(
        array_join(collect_in_order("row", line_text), "\n"), r"\r\z", ""
    )
    return (
        lines.join(line_counts, ["file_name", "line_no"], "left")
        .groupBy("file_name", "line_no", split_key)
        .agg(F.min("row").alias("line_id"), record_text.alias("line_text"))
        .select(
            "line_id",
            lit(layout.table).alias("dest_table"),
            "file_name",
            "line_no",
            "line_text",
        )
    )


def validate_csv_lines(import_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the table's non-header lines into typed columns and set ``reason`` on invalid lines."""
    lines = import_lines.where(
        (col("dest_table") == layout.table) & (col("line_no") != 1)
    ).drop("dest_table")
    line = col("line_text")
    # Parse with regexes because Spark's CSV reader silently repairs short lines and stray quotes, and alters line breaks.
    is_well_formed = line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(layout.fields) - 1}}}\z"
    )
    fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})")),
        _unquote_field,
    )
    parsed_df = with_column_no_inline(lines, "fields", when(is_well_formed, fields))

    raw_values = {
        field: coalesce(get("fields", index), lit(""))
        for index, field in enumerate(layout.fields)
    }
    format_error = when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), "wrong_field_count"
    ).otherwise("bad_quoting")
    field_errors = [field.problem(raw_value) for field, raw_value in raw_values.items()]
    typed_columns = [
        field.value(raw_value).alias(field.name)
        for field, raw_value in raw_values.items()
    ]
    reason = coalesce(when(isnull("fields"), format_error), *field_errors)
    return parsed_df.select(*lines.columns, *typed_columns, reason.alias("reason"))


def load_dimension_csv(
    import_lines: DataFrame,
    layout: CsvLayout,
    output_dir: str,
    loaded_at: datetime | None = None,
) -> ValidationResult:
    """Write valid rows to ``<output_dir>/<table>``, quarantine invalid lines, and return both, read back from storage.

    Ids are assigned from 1 in file order. ``created_at`` and ``updated_at`` are set to the load time.
    """
    validation = split_and_quarantine(
        validate_csv_lines(import_lines, layout),
        f"{output_dir}/{layout.table}_lines",
        "line_text",
    )
    load_time = instant(loaded_at or datetime.now(UTC))
    dimension_df = add_global_row_number(
        validation.accepted, ["file_name", "line_no", "line_id"], layout.id_column
    ).select(
        layout.id_column,
        "line_id",
        *(field.name for field in layout.fields),
        load_time.alias("created_at"),
        load_time.alias("updated_at"),
    )
    path = f"{output_dir}/{layout.table}"
    dimension_df.write.parquet(path)
    return ValidationResult(
        dimension_df.sparkSession.read.schema(dimension_df.schema).parquet(path),
        validation.rejected,
    )


def _unquote_field(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
