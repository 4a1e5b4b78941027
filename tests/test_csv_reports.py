from __future__ import annotations

import csv
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import WEEK_1, read_report_lines, rows
from weekmart.session import create_local_dataframe, temporary_settings
from weekmart.sources.csv_reports import PART_BYTES_SETTING, read_csv, write_csv

TEXT_STRATEGY = st.text(
    st.sampled_from([*"a,\"\\ \t\n\r#'я😀", "\0", "﻿", " "]), max_size=6
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=60))
@example(
    [
        ('""', '"'),
        ("x" * 100_000, "\\"),
        ("first", "second"),
        (" ", " "),
        ('"\0', '\0"'),
    ]
)
def test_text_round_trips_through_spark_and_stdlib_readers(
    spark, tmp_path_factory, pairs
):
    report_dir = tmp_path_factory.mktemp("report")
    schema = "first string, second string"
    write_csv(create_local_dataframe(spark, pairs, schema), str(report_dir))

    assert rows(read_csv(spark, schema, str(report_dir))) == rows(
        (a or None, b or None) for a, b in pairs
    )
    parsed_rows = []
    for part in report_dir.glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            parsed_rows += list(csv.reader(csv_file))[1:]
    assert rows(parsed_rows) == rows(pairs)


def test_formats_values_and_skips_empty_export(spark, tmp_path):
    schema = "day date, time timestamp_ntz, ratio double, note string"
    values = [
        (WEEK_1, datetime(2024, 3, 10, 2, 30, 0, 7), 1 / 3, ""),
        (None, None, 1.0, None),
    ]
    assert write_csv(create_local_dataframe(spark, values, schema), str(tmp_path))
    assert not write_csv(create_local_dataframe(spark, [], schema), str(tmp_path))
    assert read_report_lines(str(tmp_path)) == [
        "day,time,ratio,note",
        ",,1.0,",
        "2024-01-01,2024-03-10 02:30:00.000007,0.3333333333333333,",
    ]


def test_overwrites_only_existing_reports(spark, tmp_path):
    report_path = tmp_path / "report.csv"
    notes_path = tmp_path / "notes.txt"
    report_path.write_text("an older report in one file")
    notes_path.write_text("kept")
    for value in (1, 2):
        write_csv(create_local_dataframe(spark, [(value,)], "n int"), str(report_path))
    for non_report_path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(non_report_path))
    assert (read_report_lines(str(report_path)), notes_path.read_text()) == (
        ["n", "2"],
        "kept",
    )


def test_failed_export_preserves_existing_report_and_removes_staging_files(
    spark, tmp_path
):
    report_path = str(tmp_path / "report.csv")
    write_csv(spark.range(2), report_path)
    with pytest.raises(PySparkException):
        write_csv(
            spark.range(100, numPartitions=4).selectExpr("1 / (99 - id) AS id"),
            report_path,
        )
    assert read_report_lines(report_path) == ["id", "0", "1"]
    assert [path.name for path in tmp_path.iterdir()] == ["report.csv"]


@pytest.mark.parametrize(
    ("count", "length"),
    [
        (100_000, "20"),
        (50, "100000"),
        (70_000, "if(id < 60000, 1, 200)"),
        (100_000, "if(id = 7, 500000, 10)"),
    ],
    ids=["many short rows", "few long rows", "a stretch of long rows", "one long row"],
)
def test_splits_single_partition_into_size_limited_part_files(
    spark, tmp_path, count, length
):
    max_part_bytes = 1 << 20
    schema = "id bigint, `my.note` string"
    notes_df = spark.range(count, numPartitions=1).selectExpr(
        "id", f"repeat('x', {length}) || chr(10) AS `my.note`"
    )
    with temporary_settings(spark, {PART_BYTES_SETTING: str(max_part_bytes)}):
        for _ in range(2):
            assert write_csv(notes_df, str(tmp_path))

    part_sizes = [part.stat().st_size for part in tmp_path.glob("*.csv")]
    assert max(part_sizes) <= max_part_bytes
    assert len(part_sizes) < 25
    assert rows(read_csv(spark, schema, str(tmp_path))) == rows(notes_df)


@pytest.mark.parametrize(
    ("settings", "parts"),
    [
        ({}, 1),
        ({PART_BYTES_SETTING: "1"}, 4),
        ({"spark.sql.files.maxRecordsPerFile": "2"}, 2),
    ],
)
def test_small_report_part_count_follows_session_config(
    spark, tmp_path, settings, parts
):
    with temporary_settings(spark, settings):
        write_csv(spark.range(4, numPartitions=1), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == parts
    assert read_report_lines(str(tmp_path)) == ["id", "0", "1", "2", "3"]
