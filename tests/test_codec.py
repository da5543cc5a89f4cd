"""Tests for decoding, encoding and cleaning readings. The malformed payloads are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.display import format_alert, format_decimal, format_local_time
from sondeline.operators import codec, quality
from tests.support import (
    at,
    messages,
    make_payload,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"link up",
    b"null",
    b"42",
    b'[{"sensor_id": 1}]',
    b'{"sensor_id": 1',
    b'{"sensor_id": 1,}',
    b'{"sensor_id": 1} and more',
    b'{"sensor_id": 1},{"sensor_id": 2}',
    b'{"sensor_id": 1}]',
    b'{"sensor_id":1,"status":"warning"},{}] junk',
    b'{"sensor_id":1},null]',
    b'{"sensor_id":1},{"_end":"0"}]',
    b"{'sensor_id': 1}",
    b'{"sensor_id": 1, "device_type": "\xff"}',
]


def decode_field_values(spark, field: str, *json_values: str, **options) -> list:
    messages_df = messages(
        spark,
        *(
            f'{{"{field}": {json_value}, "pressure": 1}}'.encode()
            for json_value in json_values
        ),
    )
    rows = collect_sorted_rows(
        codec.decode(messages_df, **options), "topic_offset", "pressure", field
    )
    assert all(pressure == 1 for _, pressure, _ in rows)
    return [value for *_, value in rows]


def test_malformed_messages_decode_to_nulls_with_normal_status(spark):
    expected_row = tuple(
        "normal" if name == "status" else None for name in codec.FIELDS
    )
    assert collect_sorted_rows(
        codec.decode(messages(spark, *MALFORMED_PAYLOADS)), *codec.FIELDS
    ) == [expected_row] * len(MALFORMED_PAYLOADS)


def test_invalid_value_nulls_only_its_own_field(spark):
    assert (
        decode_field_values(
            spark, "sensor_id", "-4", '"4"', "4.0", "1e2", "true", "[4]", "9" * 20
        )
        == [-4] + [None] * 6
    )
    invalid_numbers = (
        '"1.5"',
        '"NaN"',
        "NaN",
        "Infinity",
        "-Infinity",
        "1e999",
        '{"v": 1}',
        '""',
    )
    assert (
        decode_field_values(spark, "co2_level", "0", "1.5e2", *invalid_numbers)
        == [0.0, 150.0] + [None] * 8
    )


def test_status_defaults_to_normal_without_exact_match(spark):
    statuses = ('"warning"', '"malfunction"', '"Warning"', '"warning "', "null", "1")
    assert (
        decode_field_values(spark, "status", *statuses)
        == ["warning", "malfunction"] + ["normal"] * 4
    )


def test_non_string_device_type_is_preserved_as_json(spark):
    assert decode_field_values(
        spark, "device_type", '"m\\u00e9t\\u00e9o"', "12", '["a",1]'
    ) == ["météo", "12", '["a",1]']


@pytest.mark.parametrize("whole_seconds", [False, True])
def test_timestamps_must_be_valid_and_match_format_exactly(spark, whole_seconds):
    valid = (
        "2025-05-14T02:00:07.5",
        "2025-05-14T02:00:07.000001",
        "2025-05-14T02:00:07",
    )
    invalid_suffixes = (".", ".1234567", ".5Z", ".5+01:00", ".5 ", ".5\\n")
    out_of_range = (
        "2025-02-30T02:00:07.5",
        "2025-05-14T24:00:00.0",
        "2025-05-14T02:00:60.0",
        "0000-01-01T00:00:00.0",
    )
    inputs = (
        *valid,
        *(valid[2] + suffix for suffix in invalid_suffixes),
        *out_of_range,
        "2025-05-14 02:00:07.5",
        "2025-05-14",
    )
    timestamps = decode_field_values(
        spark,
        "timestamp",
        *(f'"{text}"' for text in inputs),
        whole_seconds=whole_seconds,
    )
    assert (
        timestamps
        == [at(7.5), at(7.000001), at(7) if whole_seconds else None] + [None] * 12
    )


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        (
            at(7),
            2**62,
            '空気 🌡 "q" \\ \n',
            0.1 + 0.2,
            5e-324,
            1.7976931348623157e308,
            0.0,
            -1.5,
            "warning",
            1.0,
            2.0,
        ),
        (at(0.000001), None, "", None, None, None, None, None, "normal", None, None),
    ]
    assert set(
        collect_sorted_rows(
            codec.decode(codec.encode(table(spark, schemas.READING, rows)))
        )
    ) == set(rows)


def test_filters_do_not_duplicate_json_parsing(spark):
    payloads_df = spark.range(3).select(
        F.col("id").cast("string").cast("binary").alias("value")
    )
    plan = get_physical_plan(
        codec.decode(payloads_df).filter("sensor_id > 1 AND timestamp IS NOT NULL")
    )
    assert plan.count("from_json") == plan.count("RLIKE") == 1


def test_validation_reports_first_rejection_reason(spark):
    invalid_payloads = (
        b"[]",
        b"{}",
        make_payload(0, None, status="ok"),
        make_payload(0, status="", device_type="d" * 51),
    )
    length_boundary_payloads = (
        make_payload(0, device_type="d" * 51),
        make_payload(0, device_type="🌡" * 50, status=None),
    )
    reasons = collect_sorted_rows(
        quality.validate_messages(
            messages(spark, *invalid_payloads, *length_boundary_payloads)
        ),
        "topic_offset",
        "reason",
    )
    expected = [
        "unreadable",
        "bad_timestamp",
        "bad_sensor",
        "unknown_status",
        "long_device_type",
        None,
    ]
    assert reasons == list(enumerate(expected))


def test_clean_samples_rounds_clamps_and_derives_status(spark):
    cases = {
        (1, 50.125, -2.0, "warning"): (1, 50.12, 0.0, "malfunction"),
        (2, 50.375, 5.0, "odd"): (2, 50.38, 5.0, "odd"),
        (3, math.nan, -math.inf, None): (3, None, None, None),
        (4, None, 101.0, "normal"): (4, None, 101.0, "normal"),
    }
    columns = ("sensor_id", "humidity", "battery_level", "status")
    samples_df = table(
        spark, schemas.READING, [dict(zip(columns, case)) for case in cases]
    )
    assert collect_sorted_rows(quality.clean_samples(samples_df), *columns) == list(
        cases.values()
    )


def test_display_formatting(spark):
    cases = {
        "0.3": format_decimal(F.lit(0.35), 1),
        "-0.2": format_decimal(F.lit(-0.25), 1),
        "-0.0": format_decimal(F.lit(-0.04), 1),
        "1013.00": format_decimal(F.lit(1013.005), 2),
        "12345678": format_decimal(F.lit(12345678.5), 0),
        None: format_decimal(F.lit(math.inf), 1),
        "Capteur 7 - PANNE": format_alert(F.lit(7), F.lit("malfunction")),
        "2025-05-14 03:00:00": format_local_time(
            F.lit("2025-05-14 02:00:00.999Z").cast("timestamp")
        ),
        "2008-07-01 02:00:00": format_local_time(
            F.lit("2008-07-01 00:00:00Z").cast("timestamp")
        ),
    }
    assert list(spark.range(1).select(*cases.values()).first()) == list(cases)
