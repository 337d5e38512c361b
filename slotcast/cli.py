"""Command-line interface. Run ``python -m slotcast <command> --help`` for usage."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slotcast import models, plans, reports, streaming
from slotcast.config import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_FOLDS,
    Boosting,
    FeatureOptions,
)
from slotcast.dataset import Dataset
from slotcast.models.explanations import NUM_PERMUTATIONS
from slotcast.operators.folds import assign_folds
from slotcast.operators.movements import count_movements
from slotcast.plans.compaction import compact_feeds, read_compact_feeds
from slotcast.plans.end_to_end import STAGES, ForecastRun
from slotcast.plans.explaining import explain_test_features, permute_held_out_features
from slotcast.plans.features import (
    TRAIN_FEATURES,
    read_features,
    run_feature_stage,
    store_estimates,
)
from slotcast.plans.flight_tables import FlightTables
from slotcast.plans.forecast import run_baseline_forecast, run_forecast_stage
from slotcast.plans.ingest import (
    export_archives,
    export_deliveries,
    land_archive_folder,
    land_csv_folder,
)
from slotcast.plans.merge import LandedStore
from slotcast.plans.monitoring import score_unseen_days
from slotcast.plans.onboarding import add_airports
from slotcast.plans.refresh import (
    BucketCounts,
    feature_store,
    movement_store,
    refresh_features,
    refresh_movements,
)
from slotcast.plans.retraining import ModelRegistry
from slotcast.plans.scoring import score_submission_file
from slotcast.plans.training import run_training_stage
from slotcast.plans.upsert import EstimateStore
from slotcast.session import materialize, session_builder
from slotcast.sources.feeds import Feeds
from slotcast.sources.recipes import Recipe
from slotcast.sources.template import scan_template, write_template
from slotcast.streaming.backfill import backfill, inbox_folder
from slotcast.streaming.deadlines import DeadlineForecastStream
from slotcast.streaming.estimates import ExpectedArrivalStream, FlightEstimateStream
from slotcast.streaming.files import FileIngestStream
from slotcast.streaming.forecasts import CycleForecastStream
from slotcast.streaming.job import Inbox, StreamJob
from slotcast.streaming.landings import LandingErrorStream
from slotcast.streaming.movements import HourlyRateStream, MovementCountStream
from slotcast.streaming.overdue import OverdueFlightStream
from slotcast.streaming.sessions import FeedSessionStream
from slotcast.streaming.settling import SettlingMovementStream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

PATH_HELP = {
    "archives": "folder with the ZIP archives in train/ and test/",
    "files": "folder with the daily CSV files anywhere below train/ and test/",
    "data": "data folder with the landed tables",
    "template": "ID,Value CSV file with the requests",
    "features": "folder that the features command wrote",
    "models": "folder that the train or retrain command wrote",
    "submission": "ID,Value CSV file with forecasts",
    "output": "folder to write to",
}

# Feed readers, keyed by the command that wrote the data.
FEED_READERS = {
    "ingest": lambda spark, folder: Dataset(spark, folder).feeds(),
    "merge": lambda spark, folder: Feeds.parse(LandedStore(spark, folder).read()),
    "compact": read_compact_feeds,
    "bucket": FlightTables.read,
}

# Streaming jobs whose only required setting is an output folder.
SIMPLE_STREAM_JOBS = {
    "files": FileIngestStream,
    "flight-estimates": FlightEstimateStream,
    "expected-arrivals": ExpectedArrivalStream,
    "movement-counts": MovementCountStream,
    "settled-movement-counts": SettlingMovementStream,
    "hourly-rate": HourlyRateStream,
    "landing-errors": LandingErrorStream,
    "feed-sessions": FeedSessionStream,
    "overdue-flights": OverdueFlightStream,
    "deadline-forecasts": DeadlineForecastStream,
}


def discover_queries() -> dict[str, Query]:
    """Return the library's public functions with signature ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, reports, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = list(inspect.signature(function).parameters)
                if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                    queries[name] = function
    return queries


def _build_feature_options(args: Arguments) -> FeatureOptions:
    return FeatureOptions(
        args.point_in_time, args.within_cycle, args.fallback_on_blank, args.max_gap_days
    )


def _build_boosting_config(args: Arguments) -> Boosting:
    return Boosting(
        max_rounds=args.max_trees, learning_rate=args.learning_rate, depth=args.depth
    )


def _airports(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return args.airports and spark.createDataFrame(zip(args.airports), "airport string")


def _build_forecast_run(spark: SparkSession, args: Arguments) -> ForecastRun:
    settings = _build_feature_options(args), _build_boosting_config(args), args.folds
    return ForecastRun(spark, args.archives, args.template, args.output, *settings)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the ingest, feature, training and forecast stages, skipping completed ones."""
    replace(_build_forecast_run(spark, args), airports=_airports(spark, args)).run(
        args.until
    )


def _onboard(spark: SparkSession, args: Arguments) -> None:
    """Add airports to the output of the run command without modifying existing ones."""
    add_airports(_build_forecast_run(spark, args), _airports(spark, args))


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Score trained models on labelled days after their training period."""
    features = read_features(spark, args.features)
    recipe = Recipe.read(spark, args.features)
    score_unseen_days(features, args.models, recipe.options).write.parquet(args.output)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest zipped daily files into one table per feed."""
    land_archive_folder(
        spark, args.archives, args.output, _airports(spark, args), args.where
    )


def _ingest_folder(spark: SparkSession, args: Arguments) -> None:
    """Ingest extracted daily files into one table per feed."""
    land_csv_folder(spark, args.files, args.output, args.where)


def _estimates(spark: SparkSession, args: Arguments) -> None:
    """Extract each flight's latest estimates from the messages and count malformed timestamps."""
    store_estimates(Dataset(spark, args.data), args.output, args.max_malformed)


def _features(spark: SparkSession, args: Arguments) -> None:
    """Build train and test features from the landed feeds."""
    feeds = FEED_READERS[args.stored_by](spark, args.data)
    requests = scan_template(spark, args.template)
    run_feature_stage(
        feeds, requests, args.output, _build_feature_options(args), args.csv
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save one model per airport and fold."""
    run_training_stage(
        spark, args.features, args.output, _build_boosting_config(args), args.folds
    )


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Fill the template with the saved ensembles' forecasts."""
    run_forecast_stage(spark, args.models, args.features, args.template, args.output)


def _explain(spark: SparkSession, args: Arguments) -> None:
    """Compute feature contributions for each of the saved ensembles' test forecasts."""
    explain_test_features(spark, args.models, args.features).write.parquet(args.output)


def _permute(spark: SparkSession, args: Arguments) -> None:
    """Compute permutation feature importance for the saved ensembles on held-out data."""
    permute_held_out_features(spark, args.models, args.permutations).write.parquet(
        args.output
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a submission against the date-range runway files in the archives."""
    score_submission_file(
        spark, args.submission, args.archives, args.output, args.forecast
    )


def _baseline(spark: SparkSession, args: Arguments) -> None:
    """Fill the template from bias-corrected counts, without trained models."""
    run_baseline_forecast(
        read_features(spark, args.features), args.template, args.output
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the landed feeds as typed, deduplicated tables."""
    compact_feeds(Dataset(spark, args.data), args.output)


def _bucket(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the landed feeds as typed tables bucketed by flight."""
    FlightTables.write(Dataset(spark, args.data).feeds(), args.output, args.buckets)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge delivered files into a copy of the landed feeds, overwriting the days they cover."""
    dataset = Dataset(spark, args.data)
    store = LandedStore(spark, args.output)
    store.initialize(dataset)
    store.merge(dataset.deliveries())


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert flight estimates from deliveries that have not been applied yet."""
    dataset = Dataset(spark, args.data)
    store = EstimateStore(spark, args.output)
    store.initialize(dataset.estimates())
    store.apply(dataset.deliveries())


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge delivered files, then refresh the movement counts and features."""
    _merge(spark, args)
    dataset = Dataset(spark, args.data)
    store = LandedStore(spark, args.output)
    movements = movement_store(spark, args.output)
    features = feature_store(spark, args.output)
    movements.write(0, count_movements(dataset.reports()))
    features.write(0, dataset.features())
    log.info("%d movement counts changed", refresh_movements(movements, store).count())
    counts = BucketCounts(spark, args.output)
    counts.initialize(dataset)
    changes = refresh_features(features, store, counts, dataset.requests())
    log.info("%d feature rows changed", changes.count())


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Update a model registry, retraining only the airports whose data or settings changed."""
    recipe = replace(Recipe.read(spark, args.features), folds=args.folds)
    training_set = materialize(
        assign_folds(TRAIN_FEATURES.read(spark, args.features), args.folds)
    )
    ModelRegistry(spark, args.output).update(
        training_set, args.version, _build_boosting_config(args), recipe
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a data folder's archives, delivered files or template as plain files."""
    dataset = Dataset(spark, args.data)
    if args.what == "template":
        write_template(dataset.requests(), args.output)
    elif args.what == "archives":
        export_archives(dataset, args.output)
    else:
        export_deliveries(dataset, args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named job or report on a data folder and write its result as Parquet."""
    discover_queries()[args.name](spark, args.data).write.parquet(args.output)


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    if args.job in SIMPLE_STREAM_JOBS:
        return SIMPLE_STREAM_JOBS[args.job](spark, args.output)
    if not (args.template and args.models):
        raise SystemExit(f"{args.job} needs --template and --models")
    return CycleForecastStream(
        spark, args.output, args.models, scan_template(spark, args.template)
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    job = _build_stream_job(spark, args)
    if args.backfill:
        backfill(job, args.backfill)
    inbox = Inbox(spark, args.inbox or inbox_folder(job), args.files_per_batch)
    job.start(inbox, args.every).awaitTermination()


def _add_feature_flags(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--point-in-time",
        action="store_true",
        help="count flights as estimated at each anchor",
    )
    add(
        "--within-cycle",
        action="store_true",
        help="take neighbours from the same cycle only",
    )
    add(
        "--fallback-on-blank",
        action="store_true",
        help="use tfm where tbfm's estimate is blank",
    )
    add(
        "--max-gap-days", type=int, help="fail rather than fill a longer gap with zeros"
    )


def _add_boosting_flags(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-trees", type=int, default=DEFAULT_BOOSTING_CONFIG.max_rounds
    )
    parser.add_argument(
        "--learning-rate", type=float, default=DEFAULT_BOOSTING_CONFIG.learning_rate
    )
    parser.add_argument("--depth", type=int, default=DEFAULT_BOOSTING_CONFIG.depth)
    parser.add_argument("--folds", type=int, default=DEFAULT_FOLDS)


def _add_airports_flag(parser: argparse.ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--airports", nargs="+", required=required, help="take only these airports"
    )


def _add_stream_flags(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=[*SIMPLE_STREAM_JOBS, "cycle-forecasts"])
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--inbox", help="data folder to watch; <output>/inbox by default"
    )
    source.add_argument(
        "--backfill", help="data folder whose history a new job reads first"
    )
    parser.add_argument(
        "--every", help="batch interval, like '1 minute'; else catch up and stop"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--template", help=PATH_HELP["template"])
    parser.add_argument("--models", help=PATH_HELP["models"])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = argparse.ArgumentParser(
        "slotcast", description="Forecast arrivals per 15 minutes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*inputs, "output"):
            subparser.add_argument(f"--{option}", required=True, help=PATH_HELP[option])
        return subparser

    run = add_command("run", _run, "archives", "template")
    run.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to do"
    )
    for subparser in (run, add_command("onboard", _onboard, "archives", "template")):
        _add_airports_flag(subparser, required=subparser is not run)
        _add_feature_flags(subparser)
        _add_boosting_flags(subparser)
    _add_airports_flag(ingest := add_command("ingest", _ingest, "archives"))
    for subparser in (ingest, add_command("ingest-folder", _ingest_folder, "files")):
        subparser.add_argument(
            "--where", default="true", help="SQL on feed, split, airport, file_date"
        )
    estimates = add_command("estimates", _estimates, "data")
    estimates.add_argument(
        "--max-malformed", type=int, help="fail on more malformed times"
    )
    features = add_command("features", _features, "data", "template")
    features.add_argument(
        "--csv", action="store_true", help="also write every table as CSV"
    )
    features.add_argument(
        "--stored-by",
        choices=FEED_READERS,
        default="ingest",
        help="the command that wrote --data",
    )
    _add_feature_flags(features)
    _add_boosting_flags(add_command("train", _train, "features"))
    add_command("forecast", _forecast, "models", "features", "template")
    add_command("explain", _explain, "models", "features")
    permute = add_command("permute", _permute, "models")
    permute.add_argument("--permutations", type=int, default=NUM_PERMUTATIONS)
    score = add_command("score", _score, "submission", "archives")
    score.add_argument(
        "--forecast", help="folder that the forecast command wrote, for the origins"
    )
    add_command("baseline", _baseline, "features", "template")
    add_command("monitor", _monitor, "models", "features")
    add_command("compact", _compact, "data")
    add_command("bucket", _bucket, "data").add_argument("--buckets", type=int)
    add_command("merge", _merge, "data")
    add_command("upsert", _upsert, "data")
    add_command("refresh", _refresh, "data")
    retrain = add_command("retrain", _retrain, "features")
    retrain.add_argument(
        "--version", type=int, required=True, help="given to the new models"
    )
    _add_boosting_flags(retrain)
    export = add_command("export", _export, "data")
    export.add_argument("what", choices=["archives", "files", "template"])
    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    _add_stream_flags(add_command("stream", _stream))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), args
    )
