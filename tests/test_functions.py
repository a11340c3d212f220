"""Edge-case tests for column expressions. The malformed inputs are deliberately synthetic."""

import json
import random
from datetime import datetime

from pyspark.sql.functions import isnotnull

from tests.builders import make_df
from tests.support import assert_rows_equal
from tiffin.functions.numbers import parse_decimal, parse_number, parse_whole, sum_money
from tiffin.functions.text import parse_json_object, strip
from tiffin.functions.times import parse_time


def assert_maps_to(spark, column_fn, expected: dict) -> None:
    input_df = make_df(spark, "text string", [{"text": text} for text in expected])
    assert_rows_equal(
        input_df.select("text", column_fn("text")), list(expected.items())
    )


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-01T00:00:01.5": datetime(2024, 1, 1, 0, 0, 1, 500_000),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    }
    invalid_suffixes = (
        "T24:00:00",
        "T00:00:60",
        " 00:00:00",
        "T00:00",
        "T0:00:00",
        "T00:00:00.",
        "T00:00:00.1234567",
    )
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00\n",
        "now",
        "",
        None,
    ]
    assert_maps_to(
        spark,
        parse_time,
        valid
        | dict.fromkeys(
            invalid + [f"2024-01-01{suffix}" for suffix in invalid_suffixes]
        ),
    )


def test_numbers_are_parsed_strictly(spark):
    invalid = dict.fromkeys(["NaN", "Infinity", "1d", "0x1", "1,5", " 1", ".", "-", ""])
    assert_maps_to(
        spark, parse_decimal, {"-.5": -0.5, "+3.": 3.0, "1e2": None} | invalid
    )
    assert_maps_to(spark, parse_number, {"1e2": 100.0, "1.0E-5": 0.00001} | invalid)
    assert_maps_to(
        spark,
        parse_whole,
        {
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "2.0": 2,
            "2.5": None,
            "n/a": None,
        },
    )


def test_sum_money_is_independent_of_partitioning(spark):
    cents = [random.Random(seed).randrange(-(10**7), 10**7) for seed in range(2000)]
    amounts_df = make_df(
        spark, "price double", [{"price": amount / 100} for amount in cents] + [{}]
    )
    assert {
        amounts_df.repartition(n).agg(sum_money("price")).first()[0] for n in (1, 3, 7)
    } == {sum(cents) / 100}


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = {'{"id": "a"}': True, " {}\n": True, '{"id": {"deep": [1]}, "id": 2}': True}
    invalid = [
        "{} {}",
        "{},{}",
        "{},null",
        "{}]",
        "[{}]",
        "{'id': 1}",
        '{"x": NaN}',
        '{"x": 1,}',
        "null",
        "",
        None,
    ]
    assert_maps_to(
        spark,
        lambda text: isnotnull(parse_json_object(text, "id string")),
        valid | dict.fromkeys(invalid, False),
    )


def test_json_validation_matches_stdlib_on_mutated_input(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = '{"id": "a\\n", "items": [1, {"q": 2.5e1, "r": [true]}, null], "other": {"x": "\\u00e9"}, "price": [-1]}'
    edits = ["", " ", *'{}[],:"\\1x']
    mutations = [
        valid_json[:pos] + edit + valid_json[pos + skip :]
        for pos in range(len(valid_json))
        for edit in edits
        for skip in (0, 1)
    ]
    schema = "id variant, items variant, price string"
    assert_maps_to(
        spark,
        lambda text: isnotnull(parse_json_object(text, schema)),
        {t: is_json_object(t) for t in mutations},
    )


def test_strip_trims_unicode_whitespace_in_linear_time(spark):
    spaces = " " * 200_000
    assert_maps_to(
        spark, strip, {"\n  a b\t": "a b", " \n": "", f" a{spaces}b ": f"a{spaces}b"}
    )
