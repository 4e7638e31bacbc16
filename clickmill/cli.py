"""Command-line interface. Each job is a subcommand taking inputs, an output folder and settings."""

import logging
import pkgutil
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.models import saved
from clickmill.models import settings as defaults
from clickmill.models.settings import BoostingSettings, FoldSettings
from clickmill.operators.prepare import prepare, union_logs
from clickmill.plans import export_job, serving_job
from clickmill.plans.dense_jobs import run_baseline, run_ensemble
from clickmill.plans.final_job import TOP_FEATURES, FinalSettings, run_final
from clickmill.plans.raw_log_job import run_from_lines
from clickmill.plans.selection_job import (
    SelectionSettings,
    obtain_features,
    run_selection,
)
from clickmill.session import build_session
from clickmill.sources.feature_store import StoredFeatures
from clickmill.sources.loaded_log import (
    INPUT_FORMATS,
    LoadedLog,
    read_impressions,
    read_lines,
)
from clickmill.sources.log_files import stream_log_folder
from clickmill.sources.tables import read_table, stream_table
from clickmill.streaming import ingest, predictions, refresh, serving, totals
from clickmill.streaming.jobs import StreamJob

Command = Callable[[SparkSession, Namespace], None]

BOOSTING_OPTIONS = {
    "max_rounds": int,
    "learning_rate": float,
    "max_depth": int,
    "max_leaves": int,
    "row_sample": float,
    "patience": int,
    "max_bins": int,
    "min_leaf_rows": int,
    "max_fit_rows": int,
    "seed": int,
}

# Streaming jobs that read from a data folder: name -> (builder, streaming tables, static tables).
STREAMS = {
    "prepare": (ingest.prepare_once, ["train_impressions"], []),
    "hourly-rates": (totals.hourly_click_rates, ["train_impressions"], []),
    "rate-history": (totals.rate_history, ["train_impressions"], []),
    "frequencies": (totals.frequency_buckets, ["train_impressions"], []),
    "vocabulary": (totals.growing_vocabulary, ["train_impressions"], []),
    "rate-lookup": (
        serving.look_up_rates,
        ["score_impressions"],
        ["train_impressions"],
    ),
    "scores": (serving.score_arrivals, ["score_impressions"], ["tree_nodes"]),
    "blends": (predictions.blend_when_complete, ["fold_probs"], ["model_runs"]),
    "daily-loss": (
        predictions.daily_log_loss,
        ["validation_probs", "train_impressions"],
        [],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    args.run(
        build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        ),
        args,
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each handler's docstring is used as its subcommand's help text."""
    parser = ArgumentParser(
        prog="clickmill", description="Click prediction jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in (*option_groups, _add_common_options):
            add_options(subparser)
        return subparser

    add_command("baseline", _run_baseline, _add_log_options, _add_training_options)
    add_command("ensemble", _run_ensemble, _add_log_options, _add_training_options)
    add_command(
        "select",
        _run_feature_selection,
        _add_log_options,
        _add_training_options,
        _add_selection_options,
    )
    final_parser = add_command(
        "final", _run_final, _add_log_options, _add_training_options, _add_final_options
    )
    final_parser.add_argument(
        "--ranking", help="a ranking file to use instead of the saved one"
    )
    add_command(
        "from-lines",
        _run_from_raw_logs,
        _add_raw_log_options,
        _add_training_options,
        _add_final_options,
    )
    add_command(
        "fit-serving",
        _fit_serving,
        _add_train_option,
        _add_training_options,
        _add_final_options,
    )
    score_raw_parser = add_command(
        "score-deliveries", _score_raw_logs, _add_raw_log_options
    )
    score_raw_parser.add_argument(
        "--fitted", required=True, help="the output folder of fit-serving"
    )
    add_command(
        "export", _export, _add_log_options, _add_boosting_options, _add_fold_options
    )
    score_exported_parser = add_command(
        "score-exported", _score_exported, _add_format_option
    )
    score_exported_parser.add_argument(
        "--score", required=True, help="the log to predict"
    )
    score_exported_parser.add_argument(
        "--models", required=True, help="the folder that export reported"
    )
    score_exported_parser.add_argument(
        "--all-trees", action="store_true", help="go beyond the best round"
    )
    add_command("load-lines", _load_raw_logs, _add_raw_log_options)
    ingest_parser = add_command("ingest", _run_ingest, _add_interval_option)
    ingest_parser.add_argument(
        "--landing", required=True, help="folder into which whole files are moved"
    )
    add_command(
        "stream", _run_named_stream, _add_data_option, _add_interval_option
    ).add_argument("job", choices=STREAMS)
    add_command(
        "retrain",
        _run_retrain,
        _add_data_option,
        _add_interval_option,
        _add_boosting_options,
    )
    score_latest_parser = add_command(
        "score-newest", _score_with_latest_model, _add_data_option, _add_interval_option
    )
    score_latest_parser.add_argument(
        "--models", required=True, help="the output folder of retrain"
    )
    query_parser = add_command("query", _run_query, _add_data_option)
    query_parser.add_argument(
        "name", help="module and function, such as click_rates.ctr_rate_table"
    )
    return parser


def _run_baseline(spark: SparkSession, args: Namespace) -> None:
    """Train five fold models on dense features and write their mean prediction as a submission."""
    settings = _build_boosting_settings(args, defaults.BASELINE)
    folds = _build_fold_settings(args, defaults.BASELINE_FOLDS)
    run_baseline(_read_logs(spark, args), args.output, settings, folds, args.zone)


def _run_ensemble(spark: SparkSession, args: Namespace) -> None:
    """Train ten fold models on dense features; write a file per model and their log-odds blend."""
    settings = _build_boosting_settings(args, defaults.ENSEMBLE)
    folds = _build_fold_settings(args, defaults.ENSEMBLE_FOLDS)
    run_ensemble(_read_logs(spark, args), args.output, settings, folds, args.zone)


def _run_feature_selection(spark: SparkSession, args: Namespace) -> None:
    """Save the sparse feature matrices, rank the features, and choose how many to keep."""
    settings = _build_selection_settings(args)
    run_selection(_load_or_build_features(spark, args, settings), args.output, settings)


def _run_final(spark: SparkSession, args: Namespace) -> None:
    """Train five fold models on the top features selected in the same output folder."""
    settings = _build_final_settings(args)
    run_final(
        _load_or_build_features(spark, args, settings.selection),
        args.output,
        settings,
        args.ranking,
    )


def _run_from_raw_logs(spark: SparkSession, args: Namespace) -> None:
    """Run feature selection and the final job on raw log files. Rerun to resume."""
    load_lines = partial(read_lines, spark, args.lines, args.format)
    settings = _build_final_settings(args)
    run_from_lines(
        spark, load_lines, args.output, settings, args.refresh, location=args.lines
    )


def _fit_serving(spark: SparkSession, args: Namespace) -> None:
    """Fit the final job's features and models on a labelled log, and save them for serving."""
    serving_job.fit_for_serving(
        _read_training(spark, args), args.output, _build_final_settings(args)
    )


def _score_raw_logs(spark: SparkSession, args: Namespace) -> None:
    """Score raw log files with the artifacts saved by fit-serving and write a submission."""
    lines_df = read_lines(spark, args.lines, args.format)
    serving_job.score_deliveries(lines_df, args.fitted, args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Train five fold models on named features and export them as a table of tree nodes."""
    settings = _build_boosting_settings(args, defaults.FINAL)
    folds = _build_fold_settings(args, defaults.SELECTION_FOLDS)
    export_job.run_export(_read_logs(spark, args), args.output, settings, folds)


def _score_exported(spark: SparkSession, args: Namespace) -> None:
    """Score every impression with each exported model and write the probabilities as Parquet."""
    impressions_df = read_impressions(
        spark, args.score, f"{args.output}/loaded-score", args.format
    )
    nodes_df = export_job.read_nodes(spark, args.models, args.all_trees)
    saved.score(prepare(impressions_df), nodes_df).write.parquet(f"{args.output}/probs")


def _load_raw_logs(spark: SparkSession, args: Namespace) -> None:
    """Load raw log files into an impressions table, quarantining invalid records."""
    LoadedLog(spark, args.output).load(read_lines(spark, args.lines, args.format))


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest and validate raw log files as they arrive in a landing folder."""
    _run_stream(
        ingest.ingest_log_files(stream_log_folder(spark, args.landing), args.output),
        args,
    )


def _run_named_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as files are added to a data folder's tables."""
    build_job, streaming_tables, static_tables = STREAMS[args.job]
    input_dfs = [stream_table(spark, args.data, name) for name in streaming_tables]
    input_dfs += [read_table(spark, args.data, name) for name in static_tables]
    _run_stream(build_job(*input_dfs, args.output), args)


def _run_retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain and publish a model whenever new labelled impressions arrive."""
    impressions_df = stream_table(spark, args.data, "train_impressions")
    _run_stream(
        refresh.retrain(
            impressions_df, args.output, _build_boosting_settings(args, defaults.FINAL)
        ),
        args,
    )


def _score_with_latest_model(spark: SparkSession, args: Namespace) -> None:
    """Score incoming impressions with the latest model published by retrain."""
    impressions_df = stream_table(spark, args.data, "score_impressions")
    _run_stream(
        refresh.score_with_newest(impressions_df, args.models, args.output), args
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write the result as Parquet."""
    query = pkgutil.resolve_name(f"clickmill.queries.{args.name}")
    query(spark, args.data).write.parquet(args.output)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def _load_or_build_features(
    spark: SparkSession, args: Namespace, settings: SelectionSettings
) -> StoredFeatures:
    read_log = partial(_read_logs, spark, args)
    log_paths = [args.train, args.score]
    return obtain_features(
        spark, read_log, args.output, settings, args.refresh, locations=log_paths
    )


def _read_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    score_df = read_impressions(
        spark, args.score, f"{args.output}/loaded-score", args.format
    )
    return union_logs(_read_training(spark, args), score_df)


def _read_training(spark: SparkSession, args: Namespace) -> DataFrame:
    train_df = read_impressions(
        spark, args.train, f"{args.output}/loaded-train", args.format
    )
    if not train_df.filter("click IS NULL OR click NOT IN (0, 1)").isEmpty():
        raise ValueError(f"{args.train} has impressions without a click of 0 or 1")
    return train_df


def _build_boosting_settings(
    args: Namespace, preset: BoostingSettings
) -> BoostingSettings:
    options = {name: getattr(args, name) for name in (*BOOSTING_OPTIONS, "all_trees")}
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(defaults.quick(preset) if args.quick else preset, **overrides)


def _build_fold_settings(args: Namespace, preset: FoldSettings) -> FoldSettings:
    n_folds = preset.count if args.folds is None else args.folds
    return FoldSettings(
        n_folds, preset.seed if args.fold_seed is None else args.fold_seed
    )


def _build_selection_settings(args: Namespace) -> SelectionSettings:
    return SelectionSettings(
        boosting=_build_boosting_settings(args, defaults.RANKING),
        folds=_build_fold_settings(args, defaults.SELECTION_FOLDS),
        zone=args.zone,
        min_tag_rows=args.min_tag_rows,
        kept_percent=args.kept_percent,
        sweep_step=args.sweep_step,
    )


def _build_final_settings(args: Namespace) -> FinalSettings:
    selection = _build_selection_settings(args)
    boosting = _build_boosting_settings(args, defaults.FINAL)
    return FinalSettings(boosting, selection.folds, args.top_features, selection)


def _add_common_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )


def _add_log_options(parser: ArgumentParser) -> None:
    _add_train_option(parser)
    parser.add_argument("--score", required=True, help="the log to predict")


def _add_train_option(parser: ArgumentParser) -> None:
    parser.add_argument("--train", required=True, help="the log with clicks")
    _add_format_option(parser)


def _add_raw_log_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lines", required=True, help="raw files, or a table of numbered lines"
    )
    _add_format_option(parser)


def _add_format_option(parser: ArgumentParser) -> None:
    help_text = "by default parquet for names that end so, else tsv"
    parser.add_argument("--format", choices=INPUT_FORMATS, help=help_text)


def _add_boosting_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "boosting", "These replace the job's own settings."
    )
    group.add_argument(
        "--quick", action="store_true", help="a few small trees, for a first look"
    )
    for name, option_type in BOOSTING_OPTIONS.items():
        group.add_argument(f"--{name.replace('_', '-')}", type=option_type)
    group.add_argument(
        "--all-trees", action=BooleanOptionalAction, help="go beyond the best round"
    )


def _add_training_options(parser: ArgumentParser) -> None:
    _add_boosting_options(parser)
    _add_fold_options(parser)
    parser.add_argument("--zone", default="UTC", help="time zone of days and hours")


def _add_fold_options(parser: ArgumentParser) -> None:
    parser.add_argument("--folds", type=int)
    parser.add_argument("--fold-seed", type=int)


def _add_selection_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--refresh", action="store_true", help="redo stages that are saved"
    )
    parser.add_argument(
        "--min-tag-rows", type=int, default=SelectionSettings.min_tag_rows
    )
    parser.add_argument(
        "--kept-percent", type=int, default=SelectionSettings.kept_percent
    )
    parser.add_argument("--sweep-step", type=int, default=SelectionSettings.sweep_step)


def _add_final_options(parser: ArgumentParser) -> None:
    _add_selection_options(parser)
    parser.add_argument(
        "--top-features",
        type=lambda value: None if value == "best" else int(value),
        default=TOP_FEATURES,
        help='a number, or "best" for the count that wins the sweep',
    )


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of <table>.parquet")


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
