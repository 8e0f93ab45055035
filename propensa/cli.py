"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from propensa.models.boosting import DEFAULT_BINS, Settings
from propensa.models.registry import ModelRegistry
from propensa.models.scoring import score_cleaned
from propensa.operators.drift import ALERT_PSI
from propensa.operators.replica import DEFAULT_CAMPAIGN
from propensa.plans import delivery, flow, monitoring, preparation, scoring
from propensa.plans.backfill import backfill
from propensa.plans.report import build_file_report, build_period_report
from propensa.plans.training import DEFAULT_TRIALS, train
from propensa.plans.workspace import DEFAULT_MODEL_NAME, DESTINATIONS, Workspace
from propensa.queries.inputs import load_baseline_scores
from propensa.runtime import collect_small
from propensa.session import build_session
from propensa.sources.batches import read_batches
from propensa.sources.csv_lines import read_lines
from propensa.sources.landing import PERIOD_FILE_GLOB
from propensa.sources.sinks import write_table
from propensa.sources.tables import read_table
from propensa.streaming.landing import watch_period_files

MAX_PRINTED_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("propensa").setLevel(logging.INFO)
    args.command(build_session(), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train if asked, score a period, monitor it, retrain at most once and deliver."""
    source = (
        flow.CsvFolders(*args.csv_folders)
        if args.csv_folders
        else flow.LoadedTables(args.tables)
    )
    settings = flow.RunSettings(
        mode=args.mode,
        period=args.period,
        n_trials=args.trials,
        psi_threshold=args.psi_threshold,
        auto_retrain=args.auto_retrain,
        prepare_training=args.prepare_training,
        campaign=args.campaign,
        run_date=args.run_date,
        base=Settings(max_bins=args.max_bins),
    )
    result = flow.run(
        source, _create_registry(spark, args), _create_workspace(args), settings
    )
    summary = {
        "model_folder": result.final.model.folder_name,
        "retrained": result.retrained,
    }
    _print_json(
        {
            **summary,
            **result.final.metrics.asDict(),
            "replicas": _create_workspace(args).destinations,
        }
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and split the CSV files of a training folder into train and test tables."""
    tables = preparation.prepare_training_folder(
        spark, args.training_dir, _create_workspace(args)
    )
    _print_json(
        {"rows": dict(sorted(collect_small(tables.post.groupBy("split").count())))}
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, fit and save a model on the prepared train and test tables."""
    workspace = _create_workspace(args)
    features = preparation.stored_training(spark, workspace)
    base_settings = Settings(max_bins=args.max_bins)
    model = train(
        features,
        _create_registry(spark, args),
        workspace,
        args.trials,
        base=base_settings,
    ).model
    _print_json({"model_folder": model.folder_name, **model.metadata["performance"]})


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score and deliver all periods; run it again with the same run date to continue after a stop."""
    df = read_table(spark, args.tables, "period_rows")
    stop_at = None if args.hold is None else (args.hold, "deliver")
    stages = backfill(
        df,
        _create_registry(spark, args),
        _create_workspace(args),
        args.run_date,
        args.campaign,
        stop_at,
    )
    _print_json({"finished_stages": stages})


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a cleaned feature file, or a preprocessed period, with the model modified last."""
    workspace = _create_workspace(args)
    batches = (
        read_batches(spark, args.input)
        if args.input
        else scoring.period_batch(spark, workspace, args.period)
    )
    output_dir = args.output or workspace.root
    predictions = scoring.predict(
        batches, _create_registry(spark, args).last_modified(), output_dir
    )
    summary = write_table(predictions.summary(), f"{output_dir}/prediction_summary")
    column_changes = {
        "added": predictions.added_columns,
        "dropped": predictions.dropped_columns,
    }
    _print_json(
        {
            **column_changes,
            "n_batches": summary.count(),
            "batches": _preview_rows(summary, "batch_name"),
        }
    )


def _postprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the pairs of post and score files that an outside scorer handed over to TLV, groups and replicas."""
    lines = read_lines(spark, args.folder, "*.csv")
    workspace = _create_workspace(args)
    if args.deliver:
        grouped = delivery.deliver_handover(
            lines, workspace, args.run_date, args.campaign
        )
    else:
        grouped = delivery.postprocess_handover(lines, workspace)
    _print_json({"records": grouped.count()})


def _monitor_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor keyless score files, with the labels at the same positions of the raw period files."""
    workspace = _create_workspace(args)
    if args.tables:
        baseline = load_baseline_scores(spark, args.tables)
    else:
        train_df = preparation.stored_training(spark, workspace).filter(
            "split = 'train'"
        )
        baseline = score_cleaned(train_df, _create_registry(spark, args).latest().trees)
    lines = read_lines(spark, args.folder, "inference_*.csv"), read_lines(
        spark, args.raw_dir, PERIOD_FILE_GLOB
    )
    metrics = monitoring.monitor_score_files(
        *lines, baseline, workspace, psi_threshold=args.psi_threshold
    )
    _print_json(
        {"n_files": metrics.count(), "files": _preview_rows(metrics, "file_name")}
    )


def _model_info(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the metadata of the model that answers prediction requests."""
    model = _create_registry(spark, args).last_modified()
    _print_json(
        {
            "model_folder": model.folder_name,
            "n_trees": len(model.trees),
            "metadata": model.metadata,
        }
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the dashboard tables of a delivered period, or of an exported TLV file."""
    workspace = _create_workspace(args)
    if args.exports or args.file:
        report = build_file_report(
            spark, workspace.tlv_folders[args.exports or "main"], args.file
        )
    else:
        report = build_period_report(spark, workspace, args.period)
    for table in report:
        table.show(truncate=False)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the period files of a folder as they land, each exactly once."""
    watch_period_files(
        spark, args.raw_dir, _create_workspace(args), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    module_name, _, query_name = args.name.partition(".")
    result = getattr(
        importlib.import_module(f"propensa.queries.{module_name}"), query_name
    )(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _create_workspace(args: argparse.Namespace) -> Workspace:
    overrides = {
        name: getattr(args, f"{name}_dir")
        for name in DESTINATIONS
        if getattr(args, f"{name}_dir", None)
    }
    return Workspace(args.workspace, args.model_name, overrides)


def _create_registry(spark: SparkSession, args: argparse.Namespace) -> ModelRegistry:
    return ModelRegistry(
        spark, args.models or _create_workspace(args).models, args.model_tables
    )


def _preview_rows(df: DataFrame, sort_col: str) -> list[dict]:
    """Return the first ``MAX_PRINTED_ROWS`` rows by ``sort_col``, to preview a table that is stored in full."""
    return [row.asDict() for row in df.orderBy(sort_col).take(MAX_PRINTED_ROWS)]


def _print_json(result: dict) -> None:
    print(json.dumps(result, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    workspace_opts = argparse.ArgumentParser(add_help=False)
    workspace_opts.add_argument(
        "--workspace", required=True, help="the folder that all output is written into"
    )
    workspace_opts.add_argument(
        "--model-name",
        default=DEFAULT_MODEL_NAME,
        help="the name that tables are stored under",
    )

    model_opts = argparse.ArgumentParser(add_help=False)
    model_opts.add_argument(
        "--models", help="the folder of saved models (default: in the workspace)"
    )
    model_opts.add_argument(
        "--model-tables",
        help="a folder with further models as model_folders and model_trees",
    )

    delivery_opts = argparse.ArgumentParser(add_help=False)
    delivery_opts.add_argument("--campaign", default=DEFAULT_CAMPAIGN)
    delivery_opts.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    for name in DESTINATIONS:
        delivery_opts.add_argument(
            f"--{name}-dir",
            help=f"the {name} replica folder (default: in the workspace)",
        )

    tuning_opts = argparse.ArgumentParser(add_help=False)
    tuning_opts.add_argument(
        "--trials",
        type=int,
        default=DEFAULT_TRIALS,
        help="settings to try; 0 fits the base settings",
    )
    tuning_opts.add_argument(
        "--max-bins",
        type=int,
        default=DEFAULT_BINS,
        help="split points to try per input",
    )

    drift_opts = argparse.ArgumentParser(add_help=False)
    drift_opts.add_argument(
        "--psi-threshold",
        type=float,
        default=ALERT_PSI,
        help="the PSI that calls for retraining",
    )

    parser = argparse.ArgumentParser(
        prog="propensa", description="Campaign propensity on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run", _run, workspace_opts, model_opts, delivery_opts, tuning_opts, drift_opts
    )
    run_source = run_parser.add_mutually_exclusive_group(required=True)
    run_source.add_argument(
        "--csv-folders",
        nargs=2,
        metavar=("TRAINING", "RAW"),
        help="folders of CSV extracts",
    )
    run_source.add_argument(
        "--tables", help="a folder with the tables train_rows and period_rows"
    )
    run_parser.add_argument("--mode", choices=flow.MODES, required=True)
    run_parser.add_argument("--period", type=int, required=True)
    run_parser.add_argument(
        "--auto-retrain", action=argparse.BooleanOptionalAction, default=True
    )
    run_parser.add_argument(
        "--prepare-training", action=argparse.BooleanOptionalAction, default=True
    )

    add_command("prepare", _prepare, workspace_opts).add_argument(
        "--training-dir", required=True, help="a folder of CSV extracts"
    )
    add_command("train", _train, workspace_opts, model_opts, tuning_opts)

    backfill_parser = add_command(
        "backfill", _backfill, workspace_opts, model_opts, delivery_opts
    )
    backfill_parser.add_argument(
        "--tables", required=True, help="a folder with the table period_rows"
    )
    backfill_parser.add_argument(
        "--hold", type=int, metavar="PERIOD", help="stop before delivering this period"
    )

    predict_parser = add_command("predict", _predict, workspace_opts, model_opts)
    predict_source = predict_parser.add_mutually_exclusive_group(required=True)
    predict_source.add_argument("--input", help="a CSV file or a Parquet table")
    predict_source.add_argument(
        "--period", type=int, help="a period that a run has preprocessed"
    )
    predict_parser.add_argument(
        "--output", help="the folder to export into (default: the workspace)"
    )

    postprocess_parser = add_command(
        "postprocess", _postprocess, workspace_opts, delivery_opts
    )
    postprocess_parser.add_argument(
        "--folder",
        required=True,
        help="holds post_<period>_<model>.csv and their score files",
    )
    postprocess_parser.add_argument(
        "--deliver", action=argparse.BooleanOptionalAction, default=True
    )

    monitor_parser = add_command(
        "monitor-files", _monitor_files, workspace_opts, model_opts, drift_opts
    )
    monitor_parser.add_argument(
        "--folder", required=True, help="holds inference_<model>_<period>.csv"
    )
    monitor_parser.add_argument(
        "--raw-dir", required=True, help="holds p<period>_*.csv"
    )
    monitor_parser.add_argument(
        "--tables",
        help="a folder with train_scores as the baseline (default: the latest model's)",
    )

    add_command("model-info", _model_info, workspace_opts, model_opts)

    report_parser = add_command("report", _report, workspace_opts)
    report_source = report_parser.add_mutually_exclusive_group()
    report_source.add_argument(
        "--period",
        type=int,
        help="a period of the TLV table (default: the last one by name)",
    )
    report_source.add_argument(
        "--exports",
        choices=("main", "handover"),
        help="open one of this flow's CSV exports instead",
    )
    report_parser.add_argument(
        "--file", help="the name of that export (default: the last one by name)"
    )

    watch_parser = add_command("watch", _watch, workspace_opts)
    watch_parser.add_argument("--raw-dir", required=True)
    watch_parser.add_argument(
        "--every",
        help='keep running, such as "5 minutes" (default: stop when caught up)',
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        help="module and function in propensa.queries, such as monitoring.psi_bins",
    )
    query_parser.add_argument("--tables", required=True)
    query_parser.add_argument(
        "--output",
        help="a new Parquet table for the result (default: show its first rows)",
    )
    return parser
