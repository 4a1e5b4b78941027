from __future__ import annotations

from datetime import date

import pytest

from tests.awkward_data import write_dataset
from tests.support import (
    SUNDAY_2,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    attempt,
    to_local_path,
    make_raw_df,
    read_report_lines,
    rows,
)
from weekmart.cli import main
from weekmart.plans.reconciliation import reconcile_reports
from weekmart.queries.sandbox import embedded_database
from weekmart.schemas import AGG_STATS, RAW_STATS, STAGED_ATTEMPTS
from weekmart.session import create_local_dataframe
from weekmart.streaming.live_marts import TYPE_METRICS


@pytest.fixture
def run(warehouse):
    def run_command(command, *args):
        return main(
            [
                command,
                "--root",
                warehouse.root,
                "--namespace",
                warehouse.namespace,
                *map(str, args),
            ]
        )

    return run_command


@pytest.fixture
def raw(spark, warehouse):
    table = warehouse.table(RAW_STATS)
    table.append(
        make_raw_df(
            spark,
            [
                attempt("gone", week=WEEK_1),
                attempt("gone"),
                attempt(),
                attempt(week=WEEK_3),
            ],
        )
    )
    return table


def test_cycle_exports_three_reports_and_passes_readiness_check(
    run, warehouse, datasets
):
    readiness_query = "SELECT count(*) FROM agg_user_attempts WHERE report_date = :ds"
    assert run("gate", "--ds", "2024-01-14", readiness_query) == 1
    assert run("cycle", "--ds", "2024-01-14", "--recorded", datasets / "sf0.001") == 0
    assert run("gate", "--ds", "2024-01-14", readiness_query) == 0
    assert (
        len(list(to_local_path(warehouse.root).glob("reports/**/*_2024-01-14.csv")))
        == 3
    )


def test_command_fails_on_http_error(run, datasets, capsys):
    assert run("report", "--ds", "2023-10-29", "--recorded", datasets / "sf0.001") == 1
    assert "HTTP status 500" in capsys.readouterr().err


def test_command_fails_when_service_is_unreachable(run, tmp_path, capsys):
    config_path = tmp_path / "service.toml"
    config_path.write_text(f'url = "{(tmp_path / "nothing").as_uri()}"')
    assert run("cycle", "--ds", "2024-01-10", "--service", config_path) == 1
    assert "for 2024-01-10 has HTTP status None" in capsys.readouterr().err


def test_backfill_loads_valid_weeks_and_reports_failures(
    run, warehouse, datasets, capsys
):
    assert (
        run("backfill", "2024-01-08", "2024-02-04", "--recorded", datasets / "sf0.001")
        == 1
    )
    # Of these four weeks, one loads, one is empty, one was never fetched and one contains invalid values.
    stderr = capsys.readouterr().err
    assert "week 2024-01-22: no_answer" in stderr
    assert "week 2024-01-29: fetch 106" in stderr
    assert rows(warehouse.table(AGG_STATS).read().select("period")) == [(WEEK_2,)]


def test_failed_fetch_does_not_reload_stale_response(
    spark, run, warehouse, datasets, tmp_path
):
    assert run("backfill", WEEK_2, SUNDAY_2, "--recorded", datasets / "sf0.001") == 0
    raw_table = warehouse.table(RAW_STATS)
    raw_table.overwrite_partitions(make_raw_df(spark, [attempt("newer")]))
    assert (
        run("backfill", WEEK_2, SUNDAY_2, "--recorded", write_dataset(tmp_path, {}))
        == 1
    )
    assert rows(raw_table.read()) == [(1, *attempt("newer"))]


def test_query_writes_csv(spark, datasets, tmp_path):
    assert (
        main(
            [
                "query",
                "user_attempts",
                str(datasets / "sf0.001"),
                "--csv",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        read_report_lines(str(tmp_path))[0] == "report_date,lti_user_id,attempts_count"
    )


def test_query_runs_against_warehouse_with_date_override(warehouse, raw, tmp_path):
    report_path = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                "user_attempts",
                warehouse.root,
                "ds=2024-01-16",
                "--csv",
                report_path,
            ]
        )
        == 0
    )
    assert read_report_lines(report_path)[1:] == ["2024-01-16,ann,1"]
    assert main(["query", "user_attempts", warehouse.root, "day=2024-01-16"]) == 1


def test_export_writes_full_table(run, warehouse, raw):
    assert (run("export", "raw_stats"), run("export", "nowhere")) == (0, 1)
    assert (
        len(read_report_lines(f"{warehouse.root}/reports/tables/raw_stats.csv"))
        == 1 + 4
    )


def test_stream_processes_raw_table_incrementally(spark, run, warehouse, raw):
    assert run("stream", "type_metrics", warehouse.root) == 0
    raw.append(make_raw_df(spark, [attempt(correct=False)], first_id=9))
    assert run("stream", "type_metrics", warehouse.root) == 0
    assert rows(warehouse.table(TYPE_METRICS).read().drop("shard")) == [
        ("submit", 5, 0.8, WEEK_3)
    ]


def test_publish_and_extract_round_trip(spark, run, warehouse, raw, tmp_path):
    config_path = tmp_path / "database.toml"
    with embedded_database(spark) as database:
        config_path.write_text(f'url = "{database.url}"')
        common_args = ["--ds", SUNDAY_2, "--database", config_path]
        assert run("marts", "--ds", SUNDAY_2) == run("publish", *common_args) == 0
        query = 'SELECT * FROM agg_user_attempts WHERE "report_date" = $ds'
        assert (
            run(
                "extract",
                query,
                *common_args,
                "--into",
                "copy",
                "--split-column",
                "attempts_count",
            )
            == 0
        )
    assert rows(warehouse.sql("TABLE copy", SUNDAY_2)) == [
        (SUNDAY_2, "ann", 1),
        (SUNDAY_2, "gone", 1),
    ]


def test_updates_and_deletes_rows_by_predicate(run, raw, tmp_path):
    common_args = ["raw_stats", "--ds", SUNDAY_2]
    assert run("delete", *common_args, "--where", "upload_period < :week_start") == 0
    assert (
        run(
            "update",
            *common_args,
            "--where",
            "id::int = 2",
            "--set",
            "lti_user_id",
            "':ds ' || :ds",
        )
        == 0
    )
    assert run("update", *common_args, "--where", "true", "--set", "id", "7") == 1
    (tmp_path / "changes.toml").write_text(
        '[[change]]\ndelete_where = "upload_period > :week_end"'
    )
    assert (
        run("change", *common_args, tmp_path / "changes.toml")
        == run("compact", "raw_stats")
        == 0
    )
    assert rows(raw.read().select("id", "lti_user_id")) == [
        (2, ":ds 2024-01-14"),
        (3, "ann"),
    ]


def test_raw_week_is_published_atomically(spark, run, raw, tmp_path):
    config_path = tmp_path / "database.toml"
    delivery_path = str(tmp_path / "delivery")
    create_local_dataframe(
        spark, [(1, WEEK_2, 1, "bo", None, 1.0, "run", "noon")], STAGED_ATTEMPTS
    ).write.parquet(delivery_path)
    with embedded_database(spark) as database:
        config_path.write_text(f'url = "{database.url}"')
        for ds in (WEEK_2, WEEK_3, SUNDAY_2):
            assert run("publish", "--ds", ds, "--database", config_path, "--raw") == 0
        assert (
            run(
                "publish",
                "--ds",
                WEEK_2,
                "--database",
                config_path,
                "--delivery",
                delivery_path,
            )
            == 1
        )
        published_rows = database.select("SELECT * FROM raw_stats").collect()
    assert len({row.id for row in published_rows}) == 3
    assert rows(row[1:] for row in published_rows) == rows(
        raw.read([WEEK_2, WEEK_3]).drop("id")
    )


def test_reconcile_reexports_only_missing_and_stale_reports(run, warehouse, raw):
    assert run("marts", "--ds", "2024-01-07", "--until", SUNDAY_2) == 0
    update_args = [
        "--where",
        "report_date < :ds OR lti_user_id = 'ann'",
        "--set",
        "report_date",
        ":ds + 1",
    ]
    assert run("update", "agg_user_attempts", "--ds", SUNDAY_2, *update_args) == 0
    unaffected_files = set(
        to_local_path(warehouse.root).glob("reports/dynamic/agg_type_metrics*/*")
    )
    assert rows(reconcile_reports(warehouse).filter("status != 'ok'").drop("mart")) == [
        (date(2024, 1, 7), "orphaned", 0, 1, 0, 1),
        (SUNDAY_2, "stale", 0, 1, 0, 1),
        (WEEK_3, "missing", 2, 0, 0, 2),
    ]
    assert run("reconcile") == 0
    assert {row.status for row in reconcile_reports(warehouse).collect()} == {
        "ok",
        "orphaned",
    }
    assert all(path.exists() for path in unaffected_files)
