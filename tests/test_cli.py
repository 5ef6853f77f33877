import json
import os

import pytest

from stationcast.cli import COMMANDS, main
from stationcast.plans import exploration_sql
from stationcast.sources import feeds
from tests.support import assert_matches_sql, make_station_record, payload


@pytest.fixture
def run(spark, store, capsys):
    """Return a function that runs a CLI command against the test store and parses its JSON Lines output."""

    def run_command(*args):
        assert main([*args, "--store", store.root]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "--store" in capsys.readouterr().out


def test_import_to_dataset_build_end_to_end(run, tiny_dir, tmp_path):
    (tmp_path / "1.json").write_text(payload(make_station_record(), {}))
    records_path = feeds.RECORDS.path_in(tiny_dir)

    [imported] = run("import-tables", "--source", tiny_dir)
    [totals] = run(
        "ingest", "--snapshots", str(tmp_path / "1.json"), "--format", "json"
    )
    assert (totals["valid_observations"], totals["invalid_records"]) == (1, 1)

    run("build-labelled")
    [loaded] = run("load-records", "--records", records_path)
    assert [
        line["outcome"] for line in run("build-labelled", "--since", "2026-03-01")
    ] == ["inserted", "updated"]
    assert len(run("compact", "history")[0]["superseded_folders"]) == 3

    audit = run("audit")
    assert {line["violations"] for line in audit} == {0}
    assert (
        max(line["checked_rows"] for line in audit)
        == imported["readings"] + 1 + loaded["new_readings"]
    )
    [dataset] = run("build-training", "--start", "2026-03-05", "--lags", "clock")
    assert dataset["dataset_version"] == "training_2026-03-05_to_2026-03-16"


def test_import_exports_aborts_in_strict_mode_and_loads_valid_rows_by_default(
    run, store, tiny_dir, capsys
):
    assert (
        main(
            ["import-exports", "--source", tiny_dir, "--strict", "--store", store.root]
        )
        == 1
    )
    assert "duplicate_key in availability_history" in capsys.readouterr().err
    assert not os.path.exists(store.root)

    loaded_counts = [
        line["count"]
        for line in run("import-exports", "--source", tiny_dir)
        if line["outcome"] == "loaded"
    ]
    assert loaded_counts == [
        store.history.read().count(),
        store.stations.read().count(),
    ]
    assert {line["violations"] for line in run("audit")} == {0}


def test_evaluation_to_forecast_end_to_end(run, store, tiny_dir):
    base_args = ("--base", tiny_dir)
    features_path = feeds.FEATURE_REQUESTS.path_in(tiny_dir)
    states_path = feeds.STATE_REQUESTS.path_in(tiny_dir)

    assert [
        line["fold"]
        for line in run(
            "cross-validate", *base_args, "--model", "persistence", "--folds", "2"
        )
    ] == [1, 2]
    run(
        "evaluate",
        *base_args,
        "--params",
        '{"trees": 1, "max_depth": 1}',
        "--run-id",
        "stump",
    )
    run(
        "evaluate",
        *base_args,
        "--model",
        "linear",
        "--lags",
        "clock",
        "--run-id",
        "line",
    )
    assert [line["run_id"] for line in run("leaderboard")] == ["line", "stump"]

    assert run("status") == [{"model_promoted": False}]
    assert run("promote", "--run-id", "line")[0]["model_name"] == "linear"
    assert [
        line["status"] for line in run("score-features", "--requests", features_path)
    ] == ["invalid_request", "ok"]
    run("stream-state-scores", *base_args, "--requests", states_path)
    assert (
        store.state_answers.read().count()
        == feeds.STATE_REQUESTS.read(store.spark, states_path).count()
    )
    assert all(
        line["matched_requests"] <= line["scored_requests"]
        for line in run("backtest", *base_args)
    )
    assert "ok" in [line["status"] for line in run("forecast", *base_args)]


@pytest.mark.parametrize(
    ("name", "flag", "feed", "table"),
    [
        ("stream-ingest", "--snapshots", feeds.SNAPSHOTS, "history"),
        ("stream-records", "--records", feeds.RECORDS, "history"),
        ("stream-hourly", "--readings", feeds.HISTORY, "hourly"),
        ("stream-settled-hours", "--readings", feeds.HISTORY, "settled_hours"),
        ("stream-closed-hours", "--records", feeds.RECORDS, "closed_hours"),
    ],
)
def test_stream_processes_input_exactly_once(
    run, store, tiny_dir, name, flag, feed, table
):
    for _ in range(2):
        run(name, flag, feed.path_in(tiny_dir))
    sink_table = store.tables()[table]
    assert sink_table.head().number == 1
    assert not sink_table.read().isEmpty()


def test_exploration_saves_every_report(run, store, tiny_dir):
    [findings] = run("explore", "--base", tiny_dir)
    assert store.report("findings").first().asDict() == findings

    reports = set(os.listdir(f"{store.root}/reports")) - {"findings"}
    assert len(reports) == 11
    for name in reports:
        assert_matches_sql(
            store.report(name), tiny_dir, getattr(exploration_sql, name.upper())
        )


def test_plan_result_is_saved_as_report(run, store, tiny_dir):
    assert run(
        "plan", "dataset_profile", "--data", tiny_dir, "--start", "2026-03-15"
    ) == [{"report": "dataset_profile", "rows": 2}]
    assert (
        store.report("dataset_profile").filter("extent = 'block'").first().hour_count
        == 24
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["promote", "--run-id", "unknown"], "No candidate"),
        (["forecast"], "No model is promoted"),
        (["evaluate"], "has no rows"),
        (["evaluate", "--run-id", "a/b"], "run id"),
        (["evaluate", "--params", '{"depth": 2}'], "max_depth"),
        (["explore", "--start", "2027-01-01"], "not before its end"),
        (["compact", "everything"], "Unknown tables"),
    ],
)
def test_failure_prints_error_without_traceback(store, capsys, arguments, message):
    assert main([*arguments, "--store", store.root]) == 1
    assert message in capsys.readouterr().err
