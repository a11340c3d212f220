"""Tests for CSV loading, message decoding and publishing. The malformed inputs are deliberately synthetic."""

import csv
import itertools
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.builders import at, make_df, iso_at, message
from tests.support import assert_rows_equal, to_sorted_rows
from tiffin.plans import loading
from tiffin.sources import csv_import, feeds, topics
from tiffin.sources.catalog_export import round_trip_catalog_csv
from tiffin.sources.live import decode_feed, get_undecodable_records
from tiffin.sources.tables import read_table

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def reference_load(lines_df, table: str, convert) -> list[tuple]:
    rows = []
    for line in sorted(
        lines_df.collect(),
        key=lambda line: (line.file_name, line.line_no, line.line_id),
    ):
        if line.dest_table == table and line.line_no != 1:
            try:
                rows.append(
                    (
                        len(rows) + 1,
                        line.line_id,
                        *convert(next(csv.reader([line.line_text], strict=True))),
                    )
                )
            except (ValueError, csv.Error):
                continue
    return rows


def text(value: str, limit: int) -> str:
    if len(value) > limit:
        raise ValueError(value)
    return value


def number(value: str, limit: float = float("inf")) -> Decimal | None:
    if value and (not DECIMAL.fullmatch(value) or abs(Decimal(value)) > limit):
        raise ValueError(value)
    return Decimal(value).quantize(Decimal("1e-8"), ROUND_HALF_UP) if value else None


def product(fields: list[str]) -> tuple:
    name, description, price, category, image = fields
    amount = float(number(price)) if price else None
    return (
        text(name, 100),
        text(description, 500),
        amount,
        text(category, 100),
        text(image, 200),
    )


def user(fields: list[str]) -> tuple:
    first_name, last_name, email, residence, lat, lon = fields
    return (
        *(text(value, 255) for value in (first_name, last_name, email)),
        text(residence, 500),
        number(lat, 90),
        number(lon, 180),
    )


def import_lines(table: str, csv_lines: list[str]) -> list[dict]:
    rows = [
        {
            "line_id": 1000 - n,
            "dest_table": table,
            "file_name": f"{n % 2}.csv",
            "line_no": n // 4 + 1,
            "line_text": line,
        }
        for n, line in enumerate(["header"] * 4 + csv_lines)
    ]
    return random.Random(0).sample(rows, len(rows))


EDGE_CASE_PRODUCTS = {
    '"a, ""b""", c\\,1.5,"",\U0001f336': None,
    ",,,,": None,
    '12" pie,#,-.5,c,"""i"""': None,
    "\U0001f336" * 100 + ",d,1,c,i": None,
    "n" * 101 + ",d,1,c,i": "name_too_long",
    'n,"' + '""' * 5000 + '",1,c,i': "description_too_long",
    "n,d,NaN,c,i": "price_not_a_number",
    "n,d,1f,c,i": "price_not_a_number",
    'n,d,1,c,"open': "bad_quoting",
    "n,d,1,c": "wrong_field_count",
    "n,d,1,c,i,": "wrong_field_count",
    "": "wrong_field_count",
}
EDGE_CASE_USERS = [
    f"a,b,c,d,{point}"
    for point in (
        "0.000000005,-0.000000005",
        "90,-180",
        "90.000000001,0",
        "0,1000",
        ",",
        "1.,x",
    )
]


@pytest.mark.parametrize("use_sample", [True, False])
@pytest.mark.parametrize(
    ("job", "table", "convert", "odd"),
    [
        (loading.load_products_csv, "products", product, [*EDGE_CASE_PRODUCTS] * 2),
        (loading.load_users_csv, "users", user, EDGE_CASE_USERS),
    ],
    ids=["products", "users"],
)
def test_csv_load_matches_stdlib(
    spark, sample_dir, tables, use_sample, job, table, convert, odd
):
    data_dir = (
        sample_dir if use_sample else tables(import_lines=import_lines(table, odd))
    )
    assert_rows_equal(
        job(spark, data_dir),
        reference_load(read_table(spark, data_dir, "import_lines"), table, convert),
    )


def test_short_quote_and_comma_combinations_match_stdlib(spark, tables):
    fragments = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('a", \\', repeat=length)
    ]
    csv_lines = [
        line
        for fragment in fragments
        for line in (f"{fragment},d,1,c,i", f"n,d,1,c,{fragment}", f"n,d,1,{fragment}")
    ]
    data_dir = tables(import_lines=import_lines("products", csv_lines))
    expected = reference_load(
        read_table(spark, data_dir, "import_lines"), "products", product
    )
    assert_rows_equal(loading.load_products_csv(spark, data_dir), expected)


def test_csv_load_sets_rejection_reasons_and_audit_timestamps(spark, tmp_path):
    lines_df = make_df(
        spark, "import_lines", import_lines("products", list(EDGE_CASE_PRODUCTS))
    )
    result = csv_import.load_dimension_csv(
        lines_df, csv_import.PRODUCTS_CSV_LAYOUT, str(tmp_path), loaded_at=at(0)
    )
    assert_rows_equal(
        result.rejected.select("line_text", "reason"),
        [item for item in EDGE_CASE_PRODUCTS.items() if item[1]],
    )
    assert_rows_equal(
        result.accepted.select("created_at", "updated_at").distinct(), [(at(0), at(0))]
    )


def test_csv_files_are_loaded_in_file_order_across_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    names_by_file = {file: [f"{file}{n}" for n in range(200, 0, -1)] for file in "ab"}
    for file in names_by_file:
        (tmp_path / f"{file}.csv").write_text(
            "header\r\n" + "".join(f"{name},,1,,\r\n" for name in names_by_file[file])
        )
    lines_df = csv_import.read_csv_files(
        spark, f"{tmp_path}/*.csv", csv_import.PRODUCTS_CSV_LAYOUT
    )
    result = csv_import.load_dimension_csv(
        lines_df, csv_import.PRODUCTS_CSV_LAYOUT, str(tmp_path / "out")
    )
    assert_rows_equal(
        result.accepted.select("product_id", "name"),
        list(enumerate(names_by_file["a"] + names_by_file["b"], 1)),
    )
    assert result.rejected.isEmpty()


def test_multiline_quoted_fields_match_stdlib(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    choice = random.Random(0).choice
    fields = [
        "plain",
        '12" pie',
        '"a,\nb"',
        '"\n"',
        '"ends\n"',
        '"\n\n,""\r\n"""',
        '"x\n,\n"',
        '""',
        '",\n,"',
    ]
    for file in "ab":
        records = (
            f"{choice(fields)},{choice(fields)},{price},{choice(fields)},{choice(fields)}"
            for price in range(150)
        )
        (tmp_path / f"{file}.csv").write_text(
            "header\n" + "\r\n".join(records), newline=""
        )
    expected = [
        product(record)
        for file in "ab"
        for record in list(
            csv.reader(
                (tmp_path / f"{file}.csv").read_bytes().decode().splitlines(True)
            )
        )[1:]
    ]
    lines_df = csv_import.read_csv_files(
        spark, f"{tmp_path}/*.csv", csv_import.PRODUCTS_CSV_LAYOUT
    )
    result = csv_import.load_dimension_csv(
        lines_df, csv_import.PRODUCTS_CSV_LAYOUT, str(tmp_path / "out")
    )
    actual_df = result.accepted.drop("line_id", "created_at", "updated_at")
    assert_rows_equal(
        actual_df, [(product_id, *row) for product_id, row in enumerate(expected, 1)]
    )


def test_unclosed_quote_rejects_only_the_malformed_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('header\n"open,,1,,\n' + "fine,,1,,\n" * 1000)
    lines_df = csv_import.read_csv_files(
        spark, f"{tmp_path}/a.csv", csv_import.PRODUCTS_CSV_LAYOUT
    )
    result = csv_import.load_dimension_csv(
        lines_df, csv_import.PRODUCTS_CSV_LAYOUT, str(tmp_path / "out")
    )
    assert_rows_equal(
        result.rejected.select("line_text", "reason"), [('"open,,1,,', "bad_quoting")]
    )
    assert result.accepted.count() == 1000


def test_catalog_csv_round_trip_preserves_valid_rows(spark, tmp_path):
    strings = [
        "a,\nb",
        "\r",
        "x\r\n",
        ' "q" ',
        "\\",
        '\\"',
        "#",
        "\0",
        "\N{LINE SEPARATOR}\U0001f336",
        "",
        "\n\n",
        '"',
    ]
    prices = [
        0.1,
        -2.5e-7,
        1.0e7,
        1.2345678912345e10,
        1e300,
        5e-324,
        None,
        0.0,
        1 / 3,
        -12345678.9,
        1e-3,
        9e-4,
    ]
    valid_rows = [
        (value, value, price, value, value) for value, price in zip(strings, prices)
    ]
    invalid_rows = [
        ("a", "", float("nan"), "", ""),
        ("a", "", float("-inf"), "", ""),
        ("a", "\n" * 501, 1.0, "", ""),
    ]
    columns = ("product_id", "name", "description", "price", "category", "image")
    rows = [
        dict(zip(columns, (f"{n:02d}", *row)))
        for n, row in enumerate(invalid_rows + valid_rows)
    ]
    result = round_trip_catalog_csv(
        make_df(spark, "menu_products", rows).orderBy("product_id"), str(tmp_path)
    )
    assert to_sorted_rows(result.accepted.select(*columns)) == [
        (product_id, *row) for product_id, row in enumerate(valid_rows, 1)
    ]
    assert_rows_equal(
        result.rejected.select("reason"),
        [("price_not_a_number",)] * 2 + [("description_too_long",)],
    )


def test_decode_feed_keeps_incomplete_events_and_rejects_only_malformed_or_null_json(
    spark,
):
    values = [
        '{"id": "a", "createdAt": "soon"}',
        '{"id": 7, "price": 3}',
        '{"id": "cut',
        None,
    ]
    records_df = make_df(
        spark, "topic_records", [message("orders", value) for value in values]
    )
    decoded_df = decode_feed(records_df, "order_events")
    assert_rows_equal(
        decoded_df.select("order_id", "created_at", "price"),
        [("a", "soon", None), (None, None, 3.0)],
    )
    rejected_df = get_undecodable_records(records_df, "order_events")
    assert_rows_equal(
        rejected_df.select("record_value", "reason"),
        [(values[2], "bad_json"), (None, "null_value")],
    )


def test_decoders_tolerate_duplicate_json_keys(spark):
    order_json = f'{{"id": "a", "createdAt": "{iso_at(0)}", "items": [{{"productId": "p", "note": 1, "note": 2}}]}}'
    cdc_json = '{"payload": {"name": "old", "name": "Pie", "after": {"name": "Pie", "x": 1, "x": 2}}}'
    key = '{"payload": {"id": 1, "x": 1, "x": 2}}'
    messages = [
        message("orders", order_json),
        message("products_cdc", cdc_json, key),
        message("products_flat", cdc_json, key),
    ]
    records_df = make_df(spark.newSession(), "topic_records", messages)
    assert_rows_equal(
        topics.decode_orders(records_df).select("items.product_id", "reason"),
        [(["p"], None)],
    )
    for decode in (topics.read_cdc, topics.read_flat_cdc):
        assert_rows_equal(
            decode(records_df).select("product_id", "after_row.name", "reason"),
            [("1", "Pie", None)],
        )


def test_validation_reports_counts_and_raises_in_strict_mode(spark, tables, tmp_path):
    valid_message = message("orders", json.dumps({"id": "a", "createdAt": iso_at(0)}))
    data_dir = tables(topic_records=[valid_message, valid_message])
    assert loading.validate_topic_records(spark, data_dir, strict=True).isEmpty()

    tables(topic_records=[message("order_statuses", "{'id': 'a'}")])
    loading.validate_topic_records(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/counts")),
        [("orders", 2, 0), ("order_statuses", 0, 1)],
    )
    with pytest.raises(Exception, match="bad record with seq 1: bad_json"):
        loading.validate_topic_records(spark, data_dir, strict=True)


def test_cdc_decoder_quarantines_with_raw_value_and_reason(spark, tables, tmp_path):
    records = [
        message("products_cdc", "{}", "{"),
        message("products_cdc", "null", '{"payload": {"id": 1}}'),
    ]
    assert loading.decode_product_changes(
        spark, tables(topic_records=records), str(tmp_path / "out")
    ).isEmpty()
    quarantined_df = spark.read.parquet(str(tmp_path / "out/outcome=rejected"))
    assert_rows_equal(
        quarantined_df.select("record_value", "reason"),
        [("{}", "no_id"), ("null", "bad_json")],
    )


def test_legacy_topic_decodes_to_input_table_schema(spark):
    payload = {
        "id": "a",
        "createdAt": iso_at(0),
        "userId": "7",
        "productId": 3,
        "quantity": 2.0,
        "total": 1e-5,
        "status": "S",
    }
    records_df = make_df(
        spark, "topic_records", [message(topics.LEGACY_ORDERS, json.dumps(payload))]
    )
    assert_rows_equal(
        decode_feed(records_df, "legacy_orders"),
        [(1, "a", iso_at(0), 7, "3", 2, 1e-5, "S", at(0))],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_published_product_snapshot_matches_source_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    published_df = loading.publish_product_snapshot(spark, data_dir)
    products_df = read_table(spark, data_dir, "menu_products").withColumnRenamed(
        "product_id", "id"
    )
    assert_rows_equal(published_df.select(products_df.columns), products_df)
    for record in published_df.collect():
        assert record.record_key == record.id
        assert json.loads(record.record_value) == {
            name: record[name] for name in products_df.columns
        }


def test_kafka_columns_map_to_records_and_back(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    consumed_rows = [
        {"key": b"k", "partition": p, "offset": o, "timestamp": at(0)}
        for p, o in ((1, 0), (0, 1), (1, 1))
    ]
    records_df = feeds.to_topic_records(make_df(spark, schema, consumed_rows), "orders")
    assert_rows_equal(
        records_df, [(seq, "orders", "k", None, at(0)) for seq in (1, 65536, 65537)]
    )

    keyed_df = feeds.build_keyed_records(
        records_df, "record_key", records_df["topic"], headers=("seq",)
    )
    produced_df = feeds.to_kafka_rows(keyed_df)
    assert to_sorted_rows(produced_df)[0] == ("k", "orders", (("seq", b"1"),))
    assert_rows_equal(feeds.from_kafka_rows(produced_df), keyed_df)
    assert feeds.parse_feed("kafka://a:9092,b:9092/orders") == feeds.KafkaTopic(
        "a:9092,b:9092", "orders"
    )
