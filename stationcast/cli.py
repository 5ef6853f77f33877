"""Command-line interface: `python -m stationcast <command> --store <folder> ...`.

Every command prints a summary as JSON Lines. The full results are written to the store.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.config import FEATURE_SETS, SERVED_FEATURE_SET, Periods
from stationcast.errors import ConfigurationError, ModelNotFoundError, StationcastError
from stationcast.jobs import (
    backtests,
    datasets,
    exploration,
    importing,
    ingestion,
    life_cycle,
    serving,
    training,
)
from stationcast.jobs.study import run_study
from stationcast.models import tracking
from stationcast.models.learners import (
    SELECTED_BOOSTING,
    Forest,
    Linear,
    Persistence,
    Recipe,
)
from stationcast.models.registry import Registry
from stationcast.operators.records import count_stored_table_violations
from stationcast.operators.splits import FOLD_COUNT
from stationcast.plans.catalogue import PLANS
from stationcast.session import build_session
from stationcast.sources import feeds
from stationcast.sources.store import Store
from stationcast.streaming import closed_hours, hourly, scoring, settled_hours
from stationcast.streaming.ingestion import (
    start_record_ingestion,
    start_snapshot_ingestion,
)

LEARNERS = {
    learner.name: learner
    for learner in (SELECTED_BOOSTING, Forest(), Linear(), Persistence())
}

CommandResult = DataFrame | dict
Option = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    run: Callable[[Store, Namespace], CommandResult]
    options: Sequence[Option]


COMMANDS: dict[str, Command] = {}


def option(flag: str, **settings: object) -> Option:
    return flag, settings


def command(*options: Option) -> Callable:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(handler: Callable[[Store, Namespace], CommandResult]) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(handler, options)
        return handler

    return register


STORE_OPTIONS = (
    option(
        "--store", required=True, help="folder of the tables, models and checkpoints"
    ),
    option(
        "--base",
        help="export folder whose stations and history the store builds on without copying them",
    ),
)
PERIOD_OPTIONS = tuple(
    option(
        f"--{field.name.replace('_', '-')}",
        type=datetime.fromisoformat,
        default=field.default,
        help="ISO-8601, UTC unless it has an offset (default: %(default)s)",
    )
    for field in fields(Periods)
)
RECIPE_OPTIONS = (
    option("--model", choices=LEARNERS, default=SELECTED_BOOSTING.name),
    option("--feature-set", choices=FEATURE_SETS, default=SERVED_FEATURE_SET),
    option(
        "--params",
        type=json.loads,
        default={},
        help="model settings to change, such as '{\"trees\": 300}'",
    ),
)
LAGS_OPTION = option(
    "--lags",
    choices=datasets.LAG_MODES,
    default="rows",
    help="count lags in rows or in clock hours",
)
RUN_ID_OPTION = option(
    "--run-id", help="the name to save the candidate under; by default a new id"
)
SNAPSHOT_OPTIONS = (
    option("--snapshots", required=True, help="the landed snapshots"),
    option(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="feed rows, or a document per file",
    ),
)
RECORDS_OPTION = option(
    "--records", required=True, help="Parquet files of the record queue"
)
READINGS_OPTION = option(
    "--readings", required=True, help="folder in which duplicate-free readings land"
)
REQUESTS_OPTION = option("--requests", required=True, help="Parquet files of requests")
MODELS_OPTION = option(
    "--models", help="folder of the models, if not that of the store"
)
DATASETS_OPTION = option(
    "--datasets",
    action="store_true",
    help="keep the hourly and labelled tables current too",
)
TRIGGER_OPTIONS = (
    option(
        "--every",
        help="keep running at this interval, such as '1 minute'; else drain the input and end",
    ),
    option(
        "--files-per-batch", type=int, help="the most input files in one micro-batch"
    ),
)


def _periods_from_args(args: Namespace) -> Periods:
    return Periods(
        **{field.name: getattr(args, field.name) for field in fields(Periods)}
    )


def _recipe_from_args(args: Namespace) -> Recipe:
    learner = LEARNERS[args.model]
    valid_params = list(asdict(learner))
    if unknown_params := set(args.params) - set(valid_params):
        raise ConfigurationError(
            f"Unknown settings {sorted(unknown_params)}; the {args.model} model has {valid_params}."
        )
    return Recipe(replace(learner, **args.params), args.feature_set)


def _registry_from_args(store: Store, args: Namespace) -> Registry:
    return Registry(store.spark, args.models or store.models_folder)


def _read_snapshots(store: Store, args: Namespace) -> DataFrame:
    reader = (
        feeds.read_snapshot_files if args.format == "json" else feeds.SNAPSHOTS.read
    )
    return reader(store.spark, args.snapshots)


def _count_by_status(responses_df: DataFrame) -> DataFrame:
    return responses_df.groupBy("status").count().orderBy("status")


def _summarize_query(query: StreamingQuery) -> dict:
    query.awaitTermination()
    return {"query_id": query.id}


# Ingestion


@command(
    option(
        "--source",
        required=True,
        help="export folder with the stations and their history",
    )
)
def import_tables(store: Store, args: Namespace) -> CommandResult:
    """Overwrite the store with existing stations and history tables, provided they pass validation."""
    stations_df, history_df = (
        feed.read_checked(store.spark, args.source)
        for feed in (feeds.STATIONS, feeds.HISTORY)
    )
    importing.import_tables(store, stations_df, history_df)
    return {
        "stations": store.stations.read().count(),
        "readings": store.history.read().count(),
    }


@command(
    option(
        "--source",
        required=True,
        help="folder with exported_stations and exported_history",
    ),
    option(
        "--strict", action="store_true", help="import nothing if any row breaks a rule"
    ),
)
def import_exports(store: Store, args: Namespace) -> CommandResult:
    """Reinitialize the store from another store's unvalidated exports, and quarantine invalid rows."""
    export_dfs = (
        feed.read_checked(store.spark, args.source)
        for feed in (feeds.EXPORTED_STATIONS, feeds.EXPORTED_HISTORY)
    )
    outcomes_df = importing.import_exports(store, *export_dfs, strict=args.strict)
    return (
        outcomes_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


@command(*SNAPSHOT_OPTIONS)
def ingest(store: Store, args: Namespace) -> CommandResult:
    """Ingest valid records from JSON snapshots and quarantine the rest."""
    return ingestion.sum_ingestion_counts(
        ingestion.ingest_snapshots(store, _read_snapshots(store, args))
    )


@command(RECORDS_OPTION)
def load_records(store: Store, args: Namespace) -> CommandResult:
    """Load valid records from the queue and quarantine the rest."""
    return {
        "new_readings": ingestion.load_records(
            store, feeds.RECORDS.read(store.spark, args.records)
        )
    }


@command()
def audit(store: Store, args: Namespace) -> CommandResult:
    """Count the stored stations and readings that violate a not-null, range, key or station constraint."""
    return count_stored_table_violations(store.stations.read(), store.history.read())


@command(
    option("tables", nargs="*", help="such as history or labelled; by default all")
)
def compact(store: Store, args: Namespace) -> CommandResult:
    """Compact each table's appends and upserts into a single version, and list the superseded folders."""
    tables = store.tables()
    if unknown_tables := set(args.tables) - set(tables):
        raise ConfigurationError(
            f"Unknown tables {sorted(unknown_tables)}; choose from {list(tables)}."
        )
    superseded = []
    for name in args.tables or tables:
        tables[name].compact()
        superseded += tables[name].superseded_folders()
    return {"superseded_folders": superseded}


# Datasets and exploration


@command(
    option(
        "--since",
        type=datetime.fromisoformat,
        help="recompute only what arrivals since then changed",
    )
)
def build_labelled(store: Store, args: Namespace) -> CommandResult:
    """Rebuild the labelled table, or refresh it incrementally."""
    if not args.since:
        return {"rows": datasets.build_labelled(store).count()}
    changes_df = datasets.refresh_labelled(
        store, ingestion.read_ingested_readings(store, args.since)
    )
    return changes_df.groupBy("outcome").count().orderBy("outcome")


@command(*PERIOD_OPTIONS, LAGS_OPTION)
def build_training(store: Store, args: Namespace) -> CommandResult:
    """Write the training dataset for a time range."""
    periods = _periods_from_args(args)
    training_df = datasets.build_training(store, periods, args.lags)
    return {"dataset_version": periods.dataset_version, "rows": training_df.count()}


@command(*PERIOD_OPTIONS)
def split(store: Store, args: Namespace) -> CommandResult:
    """Write the train, validation and test splits separately."""
    return datasets.write_splits(store, _periods_from_args(args))


@command(*PERIOD_OPTIONS)
def explore(store: Store, args: Namespace) -> CommandResult:
    """Write the coverage, seasonality and station reports."""
    return exploration.explore(store, _periods_from_args(args))


# Models


@command(*PERIOD_OPTIONS)
def study(store: Store, args: Namespace) -> CommandResult:
    """Compare model families, tune the best one, select its features and analyse its residuals."""
    return run_study(store, _periods_from_args(args)).orderBy("step", "rmse_rank")


@command(
    *PERIOD_OPTIONS,
    *RECIPE_OPTIONS,
    LAGS_OPTION,
    option("--folds", type=int, default=FOLD_COUNT),
)
def cross_validate(store: Store, args: Namespace) -> CommandResult:
    """Cross-validate a model on expanding-window folds and log the run."""
    return training.cross_validate(
        store,
        _periods_from_args(args),
        [_recipe_from_args(args)],
        args.folds,
        args.lags,
    )


@command(*PERIOD_OPTIONS, *RECIPE_OPTIONS, LAGS_OPTION, RUN_ID_OPTION)
def evaluate(store: Store, args: Namespace) -> CommandResult:
    """Fit a model on the development period, evaluate it on the test period and save it as a candidate."""
    run = training.evaluate(
        store, _periods_from_args(args), _recipe_from_args(args), args.run_id, args.lags
    ).run
    return {"run_id": run.run_id, **run.metrics}


@command(option("--metric", default="test_rmse"), option("--top", type=int, default=20))
def leaderboard(store: Store, args: Namespace) -> CommandResult:
    """List the best logged runs, ranked by a metric."""
    return tracking.leaderboard(store.runs.read(), args.metric).limit(args.top)


@command(MODELS_OPTION, option("--run-id", required=True))
def promote(store: Store, args: Namespace) -> CommandResult:
    """Promote a saved candidate model to serving."""
    _registry_from_args(store, args).promote(args.run_id)
    return status(store, args)


@command(MODELS_OPTION)
def status(store: Store, args: Namespace) -> CommandResult:
    """Show the currently promoted model, if any."""
    try:
        return {"model_promoted": True} | asdict(
            _registry_from_args(store, args).promoted_card()
        )
    except ModelNotFoundError:
        return {"model_promoted": False}


# Forecasts


@command(MODELS_OPTION, REQUESTS_OPTION)
def score_features(store: Store, args: Namespace) -> CommandResult:
    """Score precomputed feature vectors with the promoted model."""
    requests_df = feeds.FEATURE_REQUESTS.read(store.spark, args.requests)
    return _count_by_status(
        serving.score_feature_requests(
            store, _registry_from_args(store, args).load_promoted(), requests_df
        )
    )


@command(MODELS_OPTION, REQUESTS_OPTION)
def score_states(store: Store, args: Namespace) -> CommandResult:
    """Score station-state requests with the promoted model, using lag features from the stored history."""
    requests_df = feeds.STATE_REQUESTS.read(store.spark, args.requests)
    return _count_by_status(
        serving.answer_state_requests(
            store, _registry_from_args(store, args).load_promoted(), requests_df
        )
    )


@command(
    MODELS_OPTION,
    option(
        "--at", type=datetime.fromisoformat, help="by default the newest stored hour"
    ),
)
def forecast(store: Store, args: Namespace) -> CommandResult:
    """Forecast the next hour for every station."""
    return _count_by_status(
        serving.forecast_network(
            store, _registry_from_args(store, args).load_promoted(), args.at
        )
    )


@command(*PERIOD_OPTIONS)
def backtest(store: Store, args: Namespace) -> CommandResult:
    """Compare the stored predictions for state requests with the actual readings."""
    return backtests.backtest_served_predictions(
        store, _periods_from_args(args)
    ).orderBy("utc_date")


@command(
    *SNAPSHOT_OPTIONS, REQUESTS_OPTION, *PERIOD_OPTIONS, *RECIPE_OPTIONS, RUN_ID_OPTION
)
def run_all(store: Store, args: Namespace) -> CommandResult:
    """Ingest snapshots, evaluate and promote a model, and score station-state requests."""
    snapshots_df = _read_snapshots(store, args)
    requests_df = feeds.STATE_REQUESTS.read(store.spark, args.requests)
    return _count_by_status(
        life_cycle.run_life_cycle(
            store,
            snapshots_df,
            requests_df,
            _periods_from_args(args),
            _recipe_from_args(args),
            args.run_id,
        )
    )


# Streaming


@command(*SNAPSHOT_OPTIONS, *TRIGGER_OPTIONS, DATASETS_OPTION)
def stream_ingest(store: Store, args: Namespace) -> CommandResult:
    """Ingest snapshots as they arrive."""
    stream_reader = (
        feeds.stream_snapshot_files if args.format == "json" else feeds.SNAPSHOTS.stream
    )
    snapshots_df = stream_reader(store.spark, args.snapshots, args.files_per_batch)
    return _summarize_query(
        start_snapshot_ingestion(store, snapshots_df, args.every, args.datasets)
    )


@command(RECORDS_OPTION, *TRIGGER_OPTIONS, DATASETS_OPTION)
def stream_records(store: Store, args: Namespace) -> CommandResult:
    """Load records from the queue as they arrive."""
    records_df = feeds.RECORDS.stream(store.spark, args.records, args.files_per_batch)
    return _summarize_query(
        start_record_ingestion(store, records_df, args.every, args.datasets)
    )


@command(
    READINGS_OPTION,
    *TRIGGER_OPTIONS,
    option("--label", action="store_true", help="keep the labelled table current too"),
)
def stream_hourly(store: Store, args: Namespace) -> CommandResult:
    """Maintain the hourly states incrementally, allowing late readings to update any hour."""
    readings_df = feeds.HISTORY.stream(store.spark, args.readings, args.files_per_batch)
    return _summarize_query(
        hourly.start_hourly_state(store, readings_df, args.every, args.label)
    )


@command(
    READINGS_OPTION,
    *TRIGGER_OPTIONS,
    option(
        "--delay-hours",
        type=int,
        default=settled_hours.DELAY_HOURS,
        help="the wait (default: %(default)s)",
    ),
)
def stream_settled_hours(store: Store, args: Namespace) -> CommandResult:
    """Append each hourly state once most stations have reported --delay-hours past the end of that hour."""
    readings_df = feeds.HISTORY.stream(store.spark, args.readings, args.files_per_batch)
    return _summarize_query(
        settled_hours.start_settled_hours(
            store, readings_df, args.every, args.delay_hours
        )
    )


@command(
    RECORDS_OPTION,
    *TRIGGER_OPTIONS,
    option(
        "--disorder-minutes",
        type=int,
        default=closed_hours.MAX_OUT_OF_ORDERNESS // timedelta(minutes=1),
        help="how far out of order the queue may be, and so how long publication waits (default: %(default)s)",
    ),
    option(
        "--end-of-input",
        action="store_true",
        help="no more records will come: publish every closed hour",
    ),
)
def stream_closed_hours(store: Store, args: Namespace) -> CommandResult:
    """Publish each hourly state as final two hours after the hour ends, based on the queue's timestamps."""
    records_df = feeds.RECORDS.stream(store.spark, args.records, args.files_per_batch)
    if not args.end_of_input:
        max_out_of_orderness = timedelta(minutes=args.disorder_minutes)
        return _summarize_query(
            closed_hours.start_closed_hours(
                store, records_df, args.every, max_out_of_orderness
            )
        )
    if args.every:
        raise ConfigurationError(
            "A stream cannot keep running after the end of its input."
        )
    return _summarize_query(closed_hours.finish_closed_hours(store, records_df))


@command(MODELS_OPTION, REQUESTS_OPTION, *TRIGGER_OPTIONS)
def stream_feature_scores(store: Store, args: Namespace) -> CommandResult:
    """Score feature vectors as they arrive."""
    promoted_model = _registry_from_args(store, args).load_promoted()
    requests_df = feeds.FEATURE_REQUESTS.stream(
        store.spark, args.requests, args.files_per_batch
    )
    return _summarize_query(
        scoring.start_feature_scoring(store, promoted_model, requests_df, args.every)
    )


@command(MODELS_OPTION, REQUESTS_OPTION, *TRIGGER_OPTIONS)
def stream_state_scores(store: Store, args: Namespace) -> CommandResult:
    """Score station-state requests as they arrive."""
    promoted_model = _registry_from_args(store, args).load_promoted()
    requests_df = feeds.STATE_REQUESTS.stream(
        store.spark, args.requests, args.files_per_batch
    )
    return _summarize_query(
        scoring.start_state_scoring(store, promoted_model, requests_df, args.every)
    )


# Plans


@command(
    option("name", choices=PLANS, metavar="name", help="one of: %(choices)s"),
    option("--data", required=True, help="the export folder to run on"),
    *PERIOD_OPTIONS,
)
def plan(store: Store, args: Namespace) -> CommandResult:
    """Run a predefined plan on an export folder, and save its result in the store as a report."""
    plan_fn = PLANS[args.name]
    plan_kwargs = (
        {"periods": _periods_from_args(args)}
        if "periods" in inspect.signature(plan_fn).parameters
        else {}
    )
    report_df = store.save_report(
        args.name, plan_fn(store.spark, args.data, **plan_kwargs)
    )
    return {"report": args.name, "rows": report_df.count()}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationcast", description="Ingest, explore and forecast bike counts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, cmd in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=cmd.run.__doc__, description=cmd.run.__doc__
        )
        for flag, settings in (*STORE_OPTIONS, *cmd.options):
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    try:
        result = COMMANDS[args.command].run(
            Store(build_session(), args.store, args.base), args
        )
    except StationcastError as error:
        print(f"stationcast: {error}", file=sys.stderr)
        return 1
    for row in (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else [result]
    ):
        print(json.dumps(row, default=str))
    return 0
