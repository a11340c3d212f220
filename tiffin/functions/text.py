"""String and JSON expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    when,
)

from tiffin.functions.columns import ColumnOrName, column, make_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse the fields declared in ``fields_ddl`` from a JSON object; null unless the text is exactly one object.

    Declare fields as ``string`` or ``variant``, which accept any JSON value, so that a type mismatch in one
    field does not invalidate the others.

    On its own, ``from_json`` ignores trailing content after the first value and skips syntax errors inside
    a field. The text is therefore parsed as the first of two array elements, and the corrupt record column is checked.
    """

    def extract_single_object(parsed: Column) -> Column:
        elements = parsed["elements"]
        is_valid = (
            parsed["error"].isNull()
            & (array_size(elements) == 2)
            & get(elements, 1).isNull()
        )
        return when(is_valid, get(elements, 0))

    wrapped = concat(lit('{"elements":['), column(text), lit(",null]}"))
    parsed = from_json(
        wrapped,
        f"elements array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable so the JSON is parsed once rather than once per reference.
    return transform(array(parsed), extract_single_object)[0]


def get_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def to_json_object(**fields: ColumnOrName) -> Column:
    """Serialise the given fields as a JSON object, including null fields."""
    return to_json(make_struct(**fields), {"ignoreNullFields": "false"})
