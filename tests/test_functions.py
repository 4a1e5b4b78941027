from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from tests.awkward_data import (
    INVALID_PAYLOADS,
    INVALID_TIMESTAMP_STRINGS,
    PASSBACK_PARAMS,
)
from tests.support import SUNDAY_2, make_fetch_log, parse_passback_value, rows
from weekmart.functions import flags, json_text, times, weeks
from weekmart.functions.passback import extract_passback_value
from weekmart.session import create_local_dataframe
from weekmart.sources.payloads import profile_schema_drift, parse_chunks


def value():
    return col("value")


def evaluate_expression(spark, expression, values, schema="value string") -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), schema)
        .select(expression)
        .collect()
    ]


def make_payloads_df(spark, *bodies):
    return make_fetch_log(spark, (SUNDAY_2, 200, *bodies)).payloads


def infer_field_types(spark, *bodies) -> dict[str, str]:
    profile = (
        profile_schema_drift(make_payloads_df(spark, *bodies))
        .filter("json_type != 'missing'")
        .collect()
    )
    assert len(profile) == len({row.field_name for row in profile})
    return {row.field_name: row.json_type for row in profile}


@pytest.mark.parametrize(
    ("day", "monday", "sunday"),
    [
        ("2026-05-10", "2026-05-04", "2026-05-10"),
        ("2026-05-04", "2026-05-04", "2026-05-10"),
        ("2025-01-01", "2024-12-30", "2025-01-05"),
        ("2024-02-29", "2024-02-26", "2024-03-03"),
        ("1969-12-31", "1969-12-29", "1970-01-04"),
    ],
)
def test_week_bounds(spark, day, monday, sunday):
    ds = date.fromisoformat(day)
    assert (str(weeks.get_week_start(ds)), str(weeks.get_week_end(ds))) == (
        monday,
        sunday,
    )
    bounds = (
        weeks.format_date(bound(weeks.parse_date(value())))
        for bound in (weeks.week_start, weeks.week_end)
    )
    assert evaluate_expression(spark, array(*bounds), [day]) == [[monday, sunday]]


def test_parse_timestamp_accepts_only_valid_timestamps_in_exact_format(spark):
    assert set(
        evaluate_expression(
            spark,
            times.parse_timestamp(value()),
            [*INVALID_TIMESTAMP_STRINGS, "٢٠٢٤-01-08 00:00:00"],
        )
    ) == {None}
    texts = [
        "2024-03-10 02:30:00.5",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
    ]
    assert evaluate_expression(spark, times.parse_timestamp(value()), texts) == [
        datetime.fromisoformat(text) for text in texts
    ]


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    midnight = times.refresh_timestamp(datetime(2024, 3, 10))
    expression = struct(
        times.truncate_to_hour(value()),
        times.seconds_between(midnight, value()).cast("string"),
        times.time_bucket(value(), timedelta(minutes=30))
        - times.time_bucket(midnight, timedelta(minutes=30)),
        times.refresh_timestamp(dst_gap_ts),
    )
    assert evaluate_expression(
        spark, expression, [dst_gap_ts], "value timestamp_ntz"
    ) == [(datetime(2024, 3, 10, 2), "9000.000001", 5, dst_gap_ts)]


@pytest.mark.parametrize("null_as", [True, False, None])
def test_flags_are_parsed_by_truthiness(spark, null_as):
    numbers = [0.0, -0.0, 1.0, 0.5, -1.0, None, float("nan")]
    actual = evaluate_expression(
        spark, flags.flag_from_number(value(), null_as), numbers, "value double"
    )
    assert actual == [False, False, True, True, True, null_as, null_as]

    falsy = ["false", "0", "-0.0", "0e5", '""']
    truthy = ["true", "1e-9", '"0"', '"false"', '"null"', "[]", "{}"]
    body = (
        "["
        + "".join(f'{{"is_correct": {flag}}}, ' for flag in [*falsy, *truthy, "null"])
        + "{}]"
    )
    records = parse_chunks(make_payloads_df(spark, body)).orderBy("record_no")
    actual = [
        flag
        for (flag,) in records.select(
            flags.flag_from_json(col("is_correct"), null_as)
        ).collect()
    ]
    assert actual == [False] * len(falsy) + [True] * len(truthy) + [null_as] * 2


def test_correct_ratio_keeps_full_precision_and_counts_null_as_incorrect(spark):
    values = [True] * 1033 + [False] * 1500 + [None] * 48
    assert evaluate_expression(
        spark, flags.correct_ratio(), values, "is_correct boolean"
    ) == [1033 / 2581]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["&", "=", "k", "k=", "xk=", "\n", " ", "é"])).map(
            "".join
        ),
        min_size=40,
    )
)
def test_extract_passback_value_matches_reference_parser(spark, texts):
    texts = [*texts, *PASSBACK_PARAMS]
    actual = evaluate_expression(
        spark, extract_passback_value("k"), texts, "passback_params string"
    )
    assert actual == [parse_passback_value(text, "k") for text in texts]


def test_payload_must_be_single_json_array_of_objects(spark):
    # Synthetic malformed payloads, some of which look like complete JSON once wrapped in an outer array.
    bodies = [
        *INVALID_PAYLOADS,
        "[{}]]",
        "[{}],[{}]",
        '[],[{"end":"0"}]]',
        '[""]',
        "[{},]",
        '[{"a":NaN}]',
        '[{"a":01}]',
    ]
    assert evaluate_expression(
        spark, json_text.parse_json_objects(value()), bodies
    ) == [None] * len(bodies)
    assert profile_schema_drift(make_payloads_df(spark, *bodies)).isEmpty()


def test_value_tagging_does_not_repair_malformed_json(spark):
    # Synthetic payloads with syntax errors in the values that are tagged before parsing.
    pairs = [f'"lti_user_id":{number}' for number in ("01", "1.", "1 2", "\f1")] + [
        r'"is_correct": "\x"'
    ]
    bodies = [f"[{{{pair}}}]" for pair in pairs]
    assert rows(
        parse_chunks(make_payloads_df(spark, *bodies)).select("body", "is_readable")
    ) == rows((b, False) for b in bodies)


def test_parse_chunks_handles_escaped_keys_and_preserves_embedded_json(spark):
    embedded_json = '{"lti_user_id": 1.50, "is_correct": "0"}'
    body = rf'[{{"is_c\u006Frrect": "0", "lti\u005fuser_id": 2.50, "passback_params": {json.dumps(embedded_json)}}}]'
    record = parse_chunks(make_payloads_df(spark, body)).first()
    assert (record.is_correct, record.lti_user_id, record.passback_params) == (
        '"0"',
        "2.50",
        embedded_json,
    )


def test_field_types_match_source_json_and_use_last_duplicate_key(spark):
    body = r'[{"a": 1, "a": "1", "b\"": "\\", "c": {"x": 1, "x": 2}, "": [], "e": -1.0, "f": null, "g": true}]'
    expected = {
        "a": "string",
        'b"': "string",
        "c": "object",
        "": "array",
        "e": "number",
        "f": "null",
        "g": "boolean",
    }
    assert infer_field_types(spark, body) == expected


def test_long_escaped_strings_are_parsed_without_truncation(spark):
    text = 'я"\\' * 100_000
    body = json.dumps([{"passback_params": text, "is_correct": text}])
    assert infer_field_types(spark, body) == {
        "passback_params": "string",
        "is_correct": "string",
    }
    assert parse_chunks(make_payloads_df(spark, body)).first().passback_params == text
