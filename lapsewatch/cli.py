"""Run a churn job on a folder of tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.functions.dates import month_starts, in_utc_date_range
from lapsewatch.models.base import Learner, SingleClassError
from lapsewatch.models.bundle import Bundle, BundleError
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import released_bundle, released_bundles
from lapsewatch.operators.features import LABEL, build_customer_features
from lapsewatch.operators.signals import RetrainPolicy
from lapsewatch.operators.snapshot import HORIZON_DAYS, Snapshot
from lapsewatch.plans import (
    feature_store,
    ingest,
    lifecycle,
    maintenance,
    monitoring,
    scoring,
    training,
)
from lapsewatch.queries.catalog import discover_queries
from lapsewatch.session import build_session
from lapsewatch.sources import extracts
from lapsewatch.sources.sinks import read_prediction_log
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming import customers as live_customers
from lapsewatch.streaming import monitoring as live_monitoring
from lapsewatch.streaming import scoring as live_scoring
from lapsewatch.streaming import service as live_service
from lapsewatch.streaming.job import StreamJob

Command = Callable[[Tables, Namespace], DataFrame | None]


def _selected_learners(args: Namespace) -> list[Learner]:
    return [
        learner for learner in training.CANDIDATES if learner.name in args.candidates
    ]


def _retrain_policy(args: Namespace) -> RetrainPolicy:
    return RetrainPolicy(args.max_age_months, args.metric_floor)


def _load_released_bundle(tables: Tables, args: Namespace) -> Bundle:
    if args.registry:
        return ModelRegistry(tables.spark, args.registry).load(args.version)
    return released_bundle(tables.releases, args.version)


def _read_raw_lines(tables: Tables, csv_path: str | None, table_name: str) -> DataFrame:
    return (
        extracts.read_lines(tables.spark, csv_path)
        if csv_path
        else tables.read(table_name)
    )


def _ingest(tables: Tables, args: Namespace) -> DataFrame:
    """Ingest CSV extracts into a typed table and quarantine invalid rows."""
    csv_format = (
        extracts.USERS_FORMAT if args.kind == "user" else extracts.ORDERS_FORMAT
    )
    ingested = ingest.ingest(
        _read_raw_lines(tables, args.csv, f"{args.kind}_csv_lines"),
        csv_format,
        args.out,
    )
    return ingested.groupBy("reject_reason").count()


def _backfill(tables: Tables, args: Namespace) -> DataFrame:
    """Write features and labels for the first day of every month in a range."""
    snapshot_dates = month_starts(args.first, args.last)
    snapshots = feature_store.backfill_snapshots(
        tables.users,
        tables.orders,
        snapshot_dates,
        args.out,
        args.horizon_days,
        args.resume,
    )
    return snapshots.groupBy("snapshot_date").count().orderBy("snapshot_date")


def _refresh_snapshot(tables: Tables, args: Namespace) -> DataFrame:
    """Incrementally update a stored snapshot with the orders loaded since its last refresh."""
    snapshot = Snapshot(args.snapshot, args.horizon_days)
    table = feature_store.SnapshotTable(tables.spark, args.out, snapshot)
    table.refresh(tables.orders)
    return table.customers().groupBy(LABEL).count()


def _train(tables: Tables, args: Namespace) -> DataFrame:
    """Train the candidates, publish the best one and write its reports."""
    users, orders = (
        (
            extracts.read_extract(tables.spark, path, csv_format)
            if path
            else tables.read(table_name)
        )
        for path, csv_format, table_name in (
            (args.users_csv, extracts.USERS_FORMAT, "shop_users"),
            (args.orders_csv, extracts.ORDERS_FORMAT, "shop_orders"),
        )
    )
    snapshot = Snapshot(args.snapshot, args.horizon_days)
    result = training.run_training(
        users, orders, snapshot, args.out, learners=_selected_learners(args)
    )
    return result.leaderboard


def _retrain(tables: Tables, args: Namespace) -> DataFrame:
    """Merge the extracts, retrain and publish the next model version."""
    return training.run_retraining(
        tables.users,
        tables.orders,
        _read_raw_lines(tables, args.users_csv, "user_csv_lines"),
        _read_raw_lines(tables, args.orders_csv, "order_csv_lines"),
        released_bundles(tables.releases),
        Snapshot(args.snapshot, args.horizon_days),
        args.out,
        _selected_learners(args),
    ).leaderboard


def _roll_back(tables: Tables, args: Namespace) -> None:
    """Roll back a registry to the next lower model version."""
    registry = ModelRegistry(tables.spark, args.registry)
    original_version = registry.current_version()
    print(f"Version {registry.roll_back()} is current; it was {original_version}.")


def _health(tables: Tables, args: Namespace) -> DataFrame:
    """Load every model version in a registry and run its smoke tests."""
    return lifecycle.check_registry_health(ModelRegistry(tables.spark, args.registry))


def _score_customers(tables: Tables, args: Namespace) -> DataFrame:
    """Score every customer as of a snapshot date."""
    bundle = _load_released_bundle(tables, args)
    users, orders = tables.users, tables.orders
    scores = scoring.run_customer_scoring(
        users, orders, args.snapshot, bundle, args.out
    )
    return scores.groupBy("model_version", "riesgo").count()


def _score_requests(tables: Tables, args: Namespace) -> DataFrame:
    """Score sparse or typed requests."""
    job = (
        scoring.run_sparse_scoring
        if args.kind == "sparse"
        else scoring.run_typed_scoring
    )
    responses = job(
        tables.read(f"{args.kind}_requests"),
        _load_released_bundle(tables, args),
        args.out,
    )
    return responses.groupBy("reject_reason").count()


def _customer_risk(tables: Tables, args: Namespace) -> DataFrame:
    """Upsert the prediction log into the table of current risk per customer."""
    table = scoring.CustomerRiskTable(tables.spark, args.out)
    table.apply(tables.predictions.filter(in_utc_date_range("logged_at", args.since)))
    return table.read().groupBy("riesgo", "previous_riesgo").count()


def _label_outcomes(tables: Tables, args: Namespace) -> DataFrame:
    """Label each prediction with whether the customer purchased again."""
    log = tables.predictions.filter(in_utc_date_range("logged_at", args.since))
    outcomes = monitoring.run_outcome_labelling(
        log, tables.orders, args.as_of, args.out
    )
    return outcomes.groupBy("riesgo", "churned").count()


def _service_report(tables: Tables, args: Namespace) -> DataFrame:
    """Write availability, latency and error rate per day."""
    log = tables.read("service_log")
    probes = tables.read("health_probes")
    return monitoring.run_service_report(
        log, probes, args.out, args.first, args.last
    ).sort("day")


def _monitor(tables: Tables, args: Namespace) -> DataFrame:
    """Backtest the logged predictions, measure drift and decide on retraining."""
    settings = dict(
        as_of=args.as_of,
        folder=args.out,
        policy=_retrain_policy(args),
        since=args.since,
    )
    if args.registry:
        log = (
            read_prediction_log(tables.spark, args.log)
            if args.log
            else tables.predictions
        )
        registry = ModelRegistry(tables.spark, args.registry)
        return monitoring.run_registry_monitoring(tables, log, registry, **settings)
    if args.log or not args.snapshot:
        raise SystemExit(
            "Give a --registry, or the --snapshot that the releases were trained on."
        )
    return monitoring.run_model_monitoring(tables, Snapshot(args.snapshot), **settings)


def _maintain(tables: Tables, args: Namespace) -> DataFrame:
    """Run the monthly cycle of scoring, backtesting, retraining and rollback."""
    cycle = maintenance.MaintenanceCycle(
        tables, args.out, _retrain_policy(args), _selected_learners(args)
    )
    return cycle.run(args.as_of)


def _build_stream_job(tables: Tables, args: Namespace) -> StreamJob:
    read_stream, output_dir = tables.stream, args.out
    match args.kind:
        case "sparse":
            bundle = _load_released_bundle(tables, args)
            return live_scoring.sparse_scoring(
                read_stream("sparse_requests"), bundle, output_dir
            )
        case "typed":
            bundle = _load_released_bundle(tables, args)
            return live_scoring.build_typed_scoring_job(
                read_stream("typed_requests"), bundle, output_dir
            )
        case "aggregates":
            return live_customers.build_aggregates_job(
                read_stream("shop_orders"), output_dir
            )
        case "lapses":
            return live_customers.lapses(read_stream("shop_orders"), output_dir)
        case "availability":
            return live_service.availability(
                read_stream("health_probes"), output_dir, args.late_limit
            )
        case "latency":
            return live_service.latency(read_stream("service_log"), output_dir)
        case "errors":
            return live_service.error_rate(read_stream("service_log"), output_dir)
        case "outcomes":
            log = read_stream("prediction_log")
            orders = read_stream("shop_orders")
            return live_monitoring.build_flag_outcomes_job(log, orders, output_dir)
        case "drift" if args.snapshot:
            baseline = build_customer_features(
                tables.users, tables.orders, Snapshot(args.snapshot)
            )
            return live_monitoring.build_mean_drift_job(
                read_stream("prediction_log"), baseline, output_dir
            )
    raise SystemExit("The drift stream needs the training day as --snapshot.")


def _stream(tables: Tables, args: Namespace) -> DataFrame | None:
    """Run a streaming job until all available data is processed, or at a fixed trigger interval."""
    job = _build_stream_job(tables, args)
    return job.start(args.every).awaitTermination() if args.every else job.catch_up()


def _query(tables: Tables, args: Namespace) -> DataFrame | None:
    """Run a predefined query, or list the available queries."""
    if args.name:
        return discover_queries()[args.name](tables.spark, tables.folder)
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return None


def _option_parser(*flags: str, **kwargs) -> ArgumentParser:
    parent = ArgumentParser(add_help=False)
    parent.add_argument(*flags, **kwargs)
    return parent


def _date_option_parser(flag: str, required: bool = True) -> ArgumentParser:
    return _option_parser(
        flag, type=date.fromisoformat, required=required, metavar="YYYY-MM-DD"
    )


def _build_parser() -> ArgumentParser:
    learner_names = [learner.name for learner in training.CANDIDATES]
    data = _option_parser("--data", default=".", help="folder of the input tables")
    out = _option_parser("--out", required=True, help="folder that this job writes to")
    horizon = _option_parser("--horizon-days", type=int, default=HORIZON_DAYS)
    candidates = _option_parser(
        "--candidates", nargs="+", choices=learner_names, default=learner_names
    )
    training_options = [out, _date_option_parser("--snapshot"), horizon, candidates]
    csv_options = [
        _option_parser(f"--{table}-csv", help="CSV file or folder")
        for table in ("users", "orders")
    ]
    model_options = [
        _option_parser(
            "--registry", help="model registry to use instead of the table of releases"
        ),
        _option_parser(
            "--version", type=int, help="model version; by default the current one"
        ),
    ]
    policy_options = [
        _option_parser(
            "--max-age-months", type=int, default=RetrainPolicy.max_age_months
        ),
        _option_parser(
            "--metric-floor", type=float, default=RetrainPolicy.metric_floor
        ),
    ]
    stream_kinds = "sparse typed aggregates lapses availability latency errors outcomes drift".split()
    stream_options = [
        _option_parser(
            "--every", help='keep running at this interval, such as "1 minute"'
        ),
        _option_parser(
            "--late-limit", help='release availability state after, say, "7 days"'
        ),
    ]
    monitor_options = [
        _option_parser(
            "--registry",
            help="hold each version of this registry against its own profile",
        ),
        _option_parser(
            "--log", help="with --registry: a prediction log that a scoring job wrote"
        ),
    ]
    resume = _option_parser(
        "--resume", action="store_true", help="skip the finished months"
    )
    baseline = _date_option_parser("--snapshot", required=False)
    since = _date_option_parser("--since", required=False)
    commands: dict[Command, list[ArgumentParser]] = {
        _ingest: [
            _option_parser("kind", choices=["user", "order"]),
            out,
            _option_parser("--csv"),
        ],
        _backfill: [
            out,
            _date_option_parser("--first"),
            _date_option_parser("--last"),
            horizon,
            resume,
        ],
        _refresh_snapshot: [out, _date_option_parser("--snapshot"), horizon],
        _train: [*training_options, *csv_options],
        _retrain: [*training_options, *csv_options],
        _roll_back: [_option_parser("--registry", required=True)],
        _health: [_option_parser("--registry", required=True)],
        _score_customers: [out, _date_option_parser("--snapshot"), *model_options],
        _score_requests: [
            _option_parser("kind", choices=["sparse", "typed"]),
            out,
            *model_options,
        ],
        _customer_risk: [out, since],
        _label_outcomes: [out, _date_option_parser("--as-of"), since],
        _service_report: [
            out,
            _date_option_parser("--first", required=False),
            _date_option_parser("--last", required=False),
        ],
        _monitor: [
            out,
            baseline,
            _date_option_parser("--as-of"),
            since,
            *monitor_options,
            *policy_options,
        ],
        _maintain: [out, _date_option_parser("--as-of"), *policy_options, candidates],
        _stream: [
            _option_parser("kind", choices=stream_kinds),
            out,
            *stream_options,
            *model_options,
            baseline,
        ],
        _query: [
            _option_parser(
                "name", nargs="?", choices=discover_queries(), metavar="name"
            )
        ],
    }

    parser = ArgumentParser("lapsewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, options in commands.items():
        name = command.__name__.strip("_").replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[data, *options], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(Tables(build_session(), args.data), args)
    except (BundleError, SingleClassError) as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(100, truncate=False)
