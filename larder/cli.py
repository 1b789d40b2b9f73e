"""Command-line interface for the jobs. Spark settings come from the usual Spark configuration."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.cluster import cluster_table
from larder.jobs.load import load_files
from larder.jobs.merge import merge_edits
from larder.jobs.models import choose_k, export_models, store_assignments
from larder.jobs.refresh import refresh_mart
from larder.jobs.run import Run, require_distinct_tables
from larder.jobs.sequence import Warehouse, run_sequence
from larder.jobs.usage import report_collected_usage, report_usage
from larder.operators import history
from larder.operators.edits import build_version_history
from larder.operators.kmeans import KMeansSettings
from larder.operators.usage import READING_SCHEMA
from larder.sources import names
from larder.sources.delimited import TAB
from larder.sources.jdbc import Database, JdbcTable
from larder.sources.tables import ParquetTable, Table, stream_parquet
from larder.spec import NUTRITION, DatasetSpec
from larder.streaming.usage import monitor_and_report

# Read from the environment because CLI arguments are visible in process lists and job logs.
PASSWORD_VARIABLE = "LARDER_JDBC_PASSWORD"

TableFactory = Callable[[str], Table]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with the error message if the job raises ``ValueError``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"larder {args.command}").getOrCreate()
    if args.jdbc_url:
        password = os.environ.get(PASSWORD_VARIABLE)
        options = dict(args.jdbc_option)
        database = Database(
            args.jdbc_url, args.jdbc_user, password, args.connections, options
        )
        open_table = partial(_open_jdbc_table, spark, database, args)
    else:
        open_table = partial(ParquetTable, spark, args.folder)
    try:
        args.action(args, open_table)
    except ValueError as exc:
        raise SystemExit(f"larder {args.command}: {exc}") from exc


def _open_jdbc_table(
    spark: SparkSession, database: Database, args: Namespace, name: str
) -> Table:
    partition_column = dict(args.split_column).get(name)
    return JdbcTable(spark, database, name, partition_column, dict(args.stored_name))


def _load(args: Namespace, open_table: TableFactory) -> None:
    """Load delimited files into the source table."""
    target = open_table(args.target_table)
    print(load_files(args.input, target, separator=args.separator, spec=args.spec))


def _refresh(args: Namespace, open_table: TableFactory) -> None:
    """Rebuild the mart from the source table and log the run."""
    tables = map(open_table, (args.source_table, args.mart_table, args.log_table))
    quarantine = open_table(args.quarantine_table) if args.quarantine_table else None
    run = Run.start(args.run_id)
    print(
        refresh_mart(
            *tables, args.output_dir, run=run, spec=args.spec, quarantine=quarantine
        )
    )


def _merge(args: Namespace, open_table: TableFactory) -> None:
    """Apply a table of edits to the mart."""
    merge_edits(
        open_table(args.edits_table), open_table(args.mart_table), spec=args.spec
    )


def _history(args: Namespace, open_table: TableFactory) -> None:
    """Build and store the mart's version history from its edits, with validity intervals."""
    mart, edits, target = map(
        open_table, (args.mart_table, args.edits_table, args.target_table)
    )
    require_distinct_tables(mart, edits, target)
    target.replace(build_version_history(mart.read(), edits.read(), args.spec))


def _cluster(args: Namespace, open_table: TableFactory) -> None:
    """Segment the mart and add the run to the cluster history."""
    clusters_df = cluster_table(
        open_table(args.source_table),
        open_table(args.results_table),
        args.output_dir,
        settings=KMeansSettings(args.k, args.random_state),
        sample_fraction=args.sample_fraction,
        run=Run.start(args.run_id),
        spec=args.spec,
        skip_invalid=args.skip_invalid,
    )
    _show(clusters_df)


def _choose(args: Namespace, open_table: TableFactory) -> None:
    """Evaluate several values of k and save the best model."""
    results_df = choose_k(
        open_table(args.mart_table), args.model, args.k, spec=args.spec
    )
    _show(results_df.drop("centres"))


def _assign(args: Namespace, open_table: TableFactory) -> None:
    """Store each mart row's cluster assignment using a saved model."""
    mart = open_table(args.mart_table)
    assignments = open_table(args.target_table)
    store_assignments(mart, args.model, assignments, args.spec.text_columns)


def _export(args: Namespace, open_table: TableFactory) -> None:
    """Export every saved model in MLlib format and test it on the mart."""
    registry = open_table(args.models_table)
    mart = open_table(args.mart_table)
    _show(export_models(registry, mart, args.target, spec=args.spec))


def _run(args: Namespace, open_table: TableFactory) -> None:
    """Load, refresh and cluster. Pass the same run id to resume an interrupted run."""
    run = Run.start(args.run_id)
    print(f"Run {run.run_id}")
    steps = run_sequence(
        args.input,
        Warehouse.with_usual_names(open_table),
        args.output_dir,
        run=run,
        spec=args.spec,
        separator=args.separator,
        settings=KMeansSettings(args.k, args.random_state),
        sample_fraction=args.sample_fraction,
    )
    print(
        f"Steps done: {', '.join(step.name.lower() for step in steps) or 'none were left'}"
    )


def _status(args: Namespace, open_table: TableFactory) -> None:
    """Show table sizes, the latest refreshes and the latest clusters."""
    warehouse = Warehouse.with_usual_names(open_table)
    clusters_df = warehouse.history.read()
    _show(
        history.table_sizes(warehouse.source.read(), warehouse.mart.read(), clusters_df)
    )
    _show(history.get_latest_refreshes(warehouse.log.read()))
    _show(history.get_latest_clusters(clusters_df))


def _usage(args: Namespace, open_table: TableFactory) -> None:
    """Store each app's utilisation, from sample files or from a table of readings."""
    report = open_table(args.report_table)
    if args.readings_table:
        report.replace(
            report_usage(open_table(args.readings_table).read(), args.samples)
        )
    else:
        report.replace(report_collected_usage(report.spark, args.samples))
    _show(report.read().orderBy("app"))


def _monitor(args: Namespace, open_table: TableFactory) -> None:
    """Stream new readings into sample files and store each app's utilisation."""
    report = open_table(args.report_table)
    readings_df = stream_parquet(report.spark, args.inbox, READING_SCHEMA)
    report.replace(monitor_and_report(readings_df, args.samples, args.state_dir))
    _show(report.read().orderBy("app"))


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _read_spec(path: str) -> DatasetSpec:
    return DatasetSpec.from_toml(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    storage_parser = ArgumentParser(add_help=False)
    backend_group = storage_parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--folder", help="keep the tables as Parquet in this folder"
    )
    backend_group.add_argument(
        "--jdbc-url", help=f"keep them in a database; see ${PASSWORD_VARIABLE}"
    )
    storage_parser.add_argument("--jdbc-user", help="the database account")
    storage_parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most opened at once",
    )
    for flag, help_text in (
        ("--jdbc-option", "KEY=VALUE for Spark's JDBC source"),
        (
            "--split-column",
            "TABLE=COLUMN by which its reads are split; default: first numeric one",
        ),
        ("--stored-name", "COLUMN=NAME in the database, such as random_state=seed"),
    ):
        storage_parser.add_argument(
            flag, type=_parse_key_value, action="append", default=[], help=help_text
        )
    storage_parser.add_argument(
        "--spec", type=_read_spec, default=NUTRITION, help="TOML dataset spec"
    )

    input_parser = ArgumentParser(add_help=False)
    input_parser.add_argument("input", help="a delimited file, or a folder of them")
    input_parser.add_argument(
        "--separator", default=TAB, help="between fields; a tab by default"
    )

    tracking_parser = ArgumentParser(add_help=False)
    tracking_parser.add_argument(
        "--output-dir", required=True, help="folder for models and metrics"
    )
    tracking_parser.add_argument(
        "--run-id", help="made from the time if it is left out"
    )

    training_parser = ArgumentParser(add_help=False)
    training_parser.add_argument(
        "--k", type=int, default=KMeansSettings.k, help="number of clusters"
    )
    training_parser.add_argument(
        "--sample-fraction",
        type=float,
        default=1.0,
        help="share of the rows to train on",
    )
    training_parser.add_argument(
        "--random-state", type=int, default=KMeansSettings.random_state, help="the seed"
    )

    parser = ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        action: Callable,
        *parents: ArgumentParser,
        **table_defaults: str | None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[storage_parser, *parents], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for role, default in table_defaults.items():
            subparser.add_argument(
                f"--{role}-table", default=default, help=f"default: {default}"
            )
        return subparser

    add_command("load", _load, input_parser, target=names.SOURCE)
    add_command(
        "refresh",
        _refresh,
        tracking_parser,
        source=names.SOURCE,
        mart=names.MART,
        log=names.REFRESH_LOG,
        quarantine=None,
    )
    add_command("merge", _merge, edits=names.EDITS, mart=names.MART)
    add_command(
        "history",
        _history,
        edits=names.EDITS,
        mart=names.MART,
        target=names.PRODUCT_HISTORY,
    )
    cluster_parser = add_command(
        "cluster",
        _cluster,
        tracking_parser,
        training_parser,
        source=names.MART,
        results=names.CLUSTER_HISTORY,
    )
    cluster_parser.add_argument(
        "--skip-invalid", action="store_true", help="for a source that is no mart"
    )
    choose_parser = add_command("choose", _choose, mart=names.MART)
    choose_parser.add_argument("model", help="where to save the chosen model")
    choose_parser.add_argument(
        "--k", type=int, nargs="+", default=range(2, 11), help="default: 2 to 10"
    )
    assign_parser = add_command(
        "assign", _assign, mart=names.MART, target=names.ASSIGNMENTS
    )
    assign_parser.add_argument("model", help="path of a saved model")
    export_parser = add_command("export", _export, models=names.MODELS, mart=names.MART)
    export_parser.add_argument("target", help="folder for the exported models")
    add_command("run", _run, input_parser, tracking_parser, training_parser)
    add_command("status", _status)
    usage_parser = add_command("usage", _usage, readings=None, report=names.APP_USAGE)
    usage_parser.add_argument(
        "samples", help="folder of sample files; new samples are added to it"
    )
    monitor_parser = add_command("monitor", _monitor, report=names.APP_USAGE)
    monitor_parser.add_argument(
        "inbox", help="folder in which Parquet files of readings arrive"
    )
    monitor_parser.add_argument(
        "samples", help="folder of sample files; new samples are added to it"
    )
    monitor_parser.add_argument(
        "--state-dir", required=True, help="folder from which the monitor resumes"
    )
    return parser
