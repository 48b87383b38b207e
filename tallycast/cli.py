"""Command-line interface with subcommands for batch jobs, streams and predefined queries."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallycast import streaming
from tallycast.config import (
    FeatureOptions,
    ForestSettings,
    GrowthRates,
    Periods,
    SplitSettings,
    TrainingSettings,
)
from tallycast.core.session import build_session
from tallycast.core.workspace import scratch_scope
from tallycast.ml.model import WinnerModel
from tallycast.plans import experiments
from tallycast.plans.archive import MergedResults, append_projected_period
from tallycast.plans.end_to_end import files_to_forecast
from tallycast.plans.evaluation import evaluate_from_csv
from tallycast.plans.forecast import explain, forecast_from_csv
from tallycast.plans.output import JobOutput
from tallycast.plans.preprocess import preprocess_files
from tallycast.plans.review import review_forecast
from tallycast.plans.training import load_results, train_from_csv
from tallycast.queries import (
    archive,
    features,
    ingest,
    models,
    predictions,
    projection,
    standings,
    streams,
)
from tallycast.sources.bucketed_archive import BucketedArchive
from tallycast.sources.csv_tables import read_party_groups
from tallycast.sources.period_store import PeriodStore
from tallycast.sources.records import MAX_RECORD_LINES
from tallycast.sources.sheet_files import SheetFile
from tallycast.sources.tables import read_archive, read_table, stream_table

Settings = TypeVar("Settings")

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingest,
        archive,
        standings,
        features,
        projection,
        predictions,
        models,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(query).return_annotation is DataFrame
}

# Source table for each streaming job.
_STREAM_SOURCES = {
    "sheet-ingest": "sheet_lines",
    "latest-counts": "count_updates",
    "seat-tally": "count_updates",
    "count-audit": "count_updates",
    "forecast": "nominations",
    "class-accuracy": "logged_predictions",
}

_PATHS = {
    "results": "the long results table, as CSV or as the folder that `bucket` made",
    "party-groups": "CSV of party,group_name with the national and regional parties",
    "model": "folder of the saved model",
    "forecast": "the forecast as it was published, as CSV",
    "output": "folder for the job's output",
    "data": "folder of the input tables, each named <table>.parquet",
    "store": "folder of the stored results table; the first run fills it from the archive",
}

_MAX_DISPLAY_ROWS = 100


def _build_settings(settings_cls: type[Settings], args: Namespace) -> Settings:
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _build_training_settings(args: Namespace) -> TrainingSettings:
    settings_classes = (Periods, FeatureOptions, SplitSettings, ForestSettings)
    return TrainingSettings(*[_build_settings(cls, args) for cls in settings_classes])


def _parse_sheet_files(args: Namespace) -> list[SheetFile]:
    return [SheetFile(path, int(year), layout) for path, year, layout in args.sheet]


def _read_groups(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_party_groups(spark, args.party_groups)


def _preprocess(spark: SparkSession, args: Namespace) -> JobOutput:
    """Unpivot wide result sheets into the long-format results table."""
    files = _parse_sheet_files(args)
    return preprocess_files(
        spark,
        files,
        args.output,
        args.strict,
        args.max_record_lines,
        args.isolate_stray_quotes,
    )


def _bucket(spark: SparkSession, args: Namespace) -> JobOutput:
    """Bucket the results by constituency to avoid shuffles in downstream jobs."""
    store = BucketedArchive(spark, args.output)
    store.load(load_results(spark, args.results), args.buckets)
    return JobOutput(store.read())


def _train(spark: SparkSession, args: Namespace) -> JobOutput:
    """Train and save the winner model."""
    return train_from_csv(
        spark,
        args.results,
        _read_groups(spark, args),
        args.model,
        _build_training_settings(args),
    )


def _evaluate(spark: SparkSession, args: Namespace) -> JobOutput:
    """Evaluate the saved model against the current election's winners."""
    return evaluate_from_csv(
        spark, args.results, _read_groups(spark, args), args.model, args.output
    )


def _forecast(spark: SparkSession, args: Namespace) -> JobOutput:
    """Predict the winner of each constituency in the next election."""
    groups = _read_groups(spark, args)
    growth = _build_settings(GrowthRates, args)
    options = None
    if args.local_strength:
        training_options = WinnerModel.load(spark, args.model).settings.features
        options = replace(
            training_options, strength_scope="contest", unopposed_margin="zero"
        )
    return forecast_from_csv(
        spark, args.results, groups, args.model, args.output, growth, options
    )


def _explain(spark: SparkSession, args: Namespace) -> JobOutput:
    """Show the feature contributions for each prediction in the forecast."""
    return explain(
        load_results(spark, args.results),
        _read_groups(spark, args),
        args.model,
        args.output,
    )


def _review(spark: SparkSession, args: Namespace) -> JobOutput:
    """Evaluate a published forecast against the count feed."""
    results = read_archive(spark, args.data)
    updates = read_table(spark, args.data, "count_updates")
    periods = _build_settings(Periods, args)
    growth = _build_settings(GrowthRates, args)
    return review_forecast(
        results, updates, args.forecast, args.output, periods, growth
    )


def _all(spark: SparkSession, args: Namespace) -> JobOutput:
    """Preprocess, train, evaluate and forecast, resuming after the last finished stage."""
    files = _parse_sheet_files(args)
    groups = _read_groups(spark, args)
    growth = _build_settings(GrowthRates, args)
    return JobOutput(
        files_to_forecast(
            spark,
            files,
            groups,
            args.output,
            _build_training_settings(args),
            growth,
            args.strict,
        )
    )


def _backtest(spark: SparkSession, args: Namespace) -> JobOutput:
    """Predict the current election using only earlier elections."""
    results = load_results(spark, args.results)
    return experiments.backtest(
        results, _read_groups(spark, args), args.output, _build_training_settings(args)
    )


def _cross_validate(spark: SparkSession, args: Namespace) -> JobOutput:
    """Measure accuracy on held-out constituencies."""
    results = load_results(spark, args.results)
    return experiments.cross_validate(
        results, _read_groups(spark, args), args.output, _build_training_settings(args)
    )


def _baseline(spark: SparkSession, args: Namespace) -> JobOutput:
    """Compare the saved model with a logistic regression."""
    results = load_results(spark, args.results)
    model = WinnerModel.load(spark, args.model)
    return experiments.compare_with_logistic(
        results, _read_groups(spark, args), model, args.output
    )


def _tune(spark: SparkSession, args: Namespace) -> JobOutput:
    """Tune the random forest hyperparameters and save the best model."""
    results = load_results(spark, args.results)
    settings = TrainingSettings(
        _build_settings(Periods, args), _build_settings(FeatureOptions, args)
    )
    return experiments.tune(results, _read_groups(spark, args), args.model, settings)


def _merge(spark: SparkSession, args: Namespace) -> JobOutput:
    """Upsert the count feed into the stored results."""
    store = MergedResults(spark, args.store)
    store.start_from(read_archive(spark, args.data))
    store.merge(read_table(spark, args.data, "count_updates"))
    return JobOutput(store.read())


def _project(spark: SparkSession, args: Namespace) -> JobOutput:
    """Append the projected next election to the year-partitioned results."""
    store = PeriodStore(spark, args.store)
    if not store.is_loaded():
        store.load(load_results(spark, args.results))
    periods = _build_settings(Periods, args)
    growth = _build_settings(GrowthRates, args)
    return JobOutput(append_projected_period(store, periods, growth))


def _build_stream_job(spark: SparkSession, args: Namespace) -> streaming.StreamJob:
    match args.name:
        case "sheet-ingest":
            return streaming.SheetIngest(
                read_table(spark, args.data, "sheets"), args.output
            )
        case "latest-counts":
            return streaming.LatestCounts(spark, args.output)
        case "seat-tally":
            periods = _build_settings(Periods, args)
            return streaming.SeatTally(
                read_archive(spark, args.data), args.output, periods
            )
        case "count-audit":
            return streaming.CountAudit(spark, args.output)
        case "class-accuracy":
            return streaming.ClassAccuracy(spark, args.output)
    if args.model is None:
        raise SystemExit("the forecast stream needs --model")
    results = read_archive(spark, args.data)
    groups = read_table(spark, args.data, "party_groups")
    return streaming.LiveForecast(results, groups, args.model, args.output)


def _stream(spark: SparkSession, args: Namespace) -> JobOutput:
    """Start or resume a streaming job."""
    job = _build_stream_job(spark, args)
    source_df = stream_table(spark, args.data, _STREAM_SOURCES[args.name])
    job.start(source_df, args.interval).awaitTermination()
    return JobOutput(job.result())


def _query(spark: SparkSession, args: Namespace) -> JobOutput:
    """Run a predefined query over a data folder."""
    df = QUERIES[args.name](spark, args.data)
    if args.save:
        df.write.parquet(args.save)
        df = spark.read.schema(df.schema).parquet(args.save)
    return JobOutput(df)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, exposing each job settings field as an option."""
    parser = argparse.ArgumentParser(prog="tallycast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, paths: str, *defaults: object
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path in paths.split():
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATHS[path]
            )
        options = {
            key: value for settings in defaults for key, value in vars(settings).items()
        }
        for option, value in options.items():
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return command

    training_defaults = vars(TrainingSettings()).values()
    held_out_defaults = vars(experiments.HELD_OUT_SETTINGS).values()
    preprocess = add_command("preprocess", _preprocess, "output")
    bucket = add_command("bucket", _bucket, "results output")
    add_command("train", _train, "results party-groups model", *training_defaults)
    add_command("evaluate", _evaluate, "results party-groups model output")
    forecast = add_command(
        "forecast", _forecast, "results party-groups model output", GrowthRates()
    )
    add_command("explain", _explain, "results party-groups model output")
    add_command("review", _review, "forecast data output", Periods(), GrowthRates())
    run_all = add_command(
        "all", _all, "party-groups output", *training_defaults, GrowthRates()
    )
    add_command(
        "backtest", _backtest, "results party-groups output", *held_out_defaults
    )
    add_command(
        "cross-validate",
        _cross_validate,
        "results party-groups output",
        *held_out_defaults,
    )
    add_command("baseline", _baseline, "results party-groups model output")
    add_command(
        "tune", _tune, "results party-groups model", Periods(), FeatureOptions()
    )
    add_command("merge", _merge, "data store")
    add_command("project", _project, "results store", Periods(), GrowthRates())
    stream = add_command("stream", _stream, "data output", Periods())
    query = add_command("query", _query, "data")

    for command in (preprocess, run_all):
        command.add_argument(
            "--sheet",
            nargs=3,
            action="append",
            required=True,
            metavar=("PATH", "YEAR", "LAYOUT"),
            help="a wide CSV file, its election year and its layout (pair or triplet); repeatable",
        )
        command.add_argument(
            "--strict", action="store_true", help="stop at a garbled line"
        )
    preprocess.add_argument(
        "--max-record-lines",
        type=int,
        default=MAX_RECORD_LINES,
        help="a quote that stays open over more lines than this costs only its own line",
    )
    preprocess.add_argument(
        "--isolate-stray-quotes",
        action="store_true",
        help="do not let the opening quote of a later line's cell close a quote left open",
    )
    bucket.add_argument(
        "--buckets", type=int, help="default: one per shuffle partition"
    )
    forecast.add_argument(
        "--local-strength",
        action="store_true",
        help="score with party strength per constituency and no margin for unopposed winners",
    )
    stream.add_argument("name", choices=_STREAM_SOURCES)
    stream.add_argument("--model", metavar="PATH", help=_PATHS["model"])
    stream.add_argument(
        "--interval", help="keep running, such as '1 minute'; default: catch up"
    )
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument(
        "--save", metavar="PATH", help="new folder to write all rows to as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its reports, or the first rows of its table if it has none."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        output = args.run(spark, args)
        for name, df in (output.reports or {"result": output.table}).items():
            print(name.replace("_", " "))
            df.show(_MAX_DISPLAY_ROWS, truncate=40)
