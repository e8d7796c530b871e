"""The command line. It exits with status 1 if a check of severity ``error`` finds something."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from unspent import queries
from unspent.models.graph import Models
from unspent.plans import (
    build,
    journal,
    load,
    maintenance,
    publish,
    repairs,
    summary,
    tables,
)
from unspent.plans.checks import CheckReport
from unspent.session import start_session
from unspent.settings import DEFAULTS, Settings
from unspent.sources import csv
from unspent.sources.warehouse import Warehouse
from unspent.streaming import ingest
from unspent.streaming.batches import StreamingJob
from unspent.streaming.jobs import Streams

JOBS: dict[str, Callable[[Models, Warehouse], object]] = {
    "publish-dashboard": publish.publish_dashboard,
    "expire-snapshots": maintenance.expire_snapshots,
    "restate-snapshots": repairs.restate_snapshots,
    "restate-payments": repairs.restate_payments,
    "rebuild-clustered": maintenance.rebuild_clustered,
    "rebuild-as-reported": repairs.rebuild_as_reported,
    "quarantine-rejects": load.quarantine_rejects,
    "write-student-history": tables.write_student_history,
    "write-lesson-fact": tables.write_lesson_fact,
    "refresh-summary": summary.refresh_summary,
    "post-revenue": journal.post_revenue,
    "list-failures": build.list_failures,
    "merge-payment-cycles": tables.merge_payment_cycles,
    "merge-payment-attributes": tables.merge_payment_attributes,
    "merge-changed-students": tables.merge_changed_students,
}
STREAMS: dict[str, Callable[[Streams], StreamingJob]] = {
    "lessons": Streams.lessons,
    "students": Streams.students,
    "bookings": Streams.bookings,
    "cycle-usage": Streams.cycle_usage,
    "overbooking": Streams.overbooking,
    "realised-breakage": Streams.realised_breakage,
}

_RAW_HELP = "a folder of raw Parquet tables"
_OPTIONAL_RAW_HELP = f"{_RAW_HELP}; by default those in the warehouse are read"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("unspent").setLevel(logging.INFO)
    outcome = args.command(SparkSession.getActiveSession() or start_session(), args)
    if isinstance(outcome, CheckReport):
        print(outcome)
        return 1 if outcome.failures else 0
    return 0


def _build(spark: SparkSession, args: Namespace) -> CheckReport:
    """Build the models from scratch and check them."""
    if args.csv:
        return build.build_from_csv(
            spark, args.csv, args.warehouse, _settings_from_args(args), args.layers
        )
    return build.build(*_open(spark, args), args.layers)


def _check(spark: SparkSession, args: Namespace) -> CheckReport:
    """Check the models without building them."""
    return build.check(*_open(spark, args), args.layers)


def _refresh(spark: SparkSession, args: Namespace) -> CheckReport:
    """Do the daily run for the as-of date."""
    return build.refresh(*_open(spark, args), stored_cycles=args.stored_cycles)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a single job on the warehouse."""
    JOBS[args.job](*_open(spark, args))


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to the warehouse's raw tables as they arrive, each once."""
    lines = csv.stream_lines(spark, args.csv, args.batch_bytes)
    ingest.land_csv(lines, Warehouse(spark, args.warehouse)).start(
        args.every
    ).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in the raw folders."""
    streams = Streams(
        args.raw,
        Warehouse(spark, args.warehouse),
        _settings_from_args(args),
        args.batch_bytes,
    )
    STREAMS[args.stream](streams).start(args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on raw tables."""
    _write_or_show(
        queries.discover_queries()[args.query](
            spark, args.raw, _settings_from_args(args)
        ),
        args,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the views and the stored tables, which go by their names."""
    models, warehouse = _open(spark, args)
    if args.raw or warehouse.table("raw_payments").exists:
        for name in tables.VIEWS:
            tables.create_view(models, name)
    warehouse.create_views()
    _write_or_show(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the partitions that many appends have left in small files."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.table_names():
        warehouse.table(name).compact()


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).obsolete_folders():
            print(folder)


def _settings_from_args(args: Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _open(spark: SparkSession, args: Namespace) -> tuple[Models, Warehouse]:
    warehouse = Warehouse(spark, args.warehouse)
    if args.raw:
        return Models.read(spark, args.raw, _settings_from_args(args)), warehouse
    return Models(warehouse.read, _settings_from_args(args)), warehouse


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _build_parser() -> ArgumentParser:
    settings = _build_settings_parser()
    stored = _build_shared_option(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    raw = _build_shared_option("--raw", required=True, help=_RAW_HELP)
    any_raw = _build_shared_option("--raw", help=_OPTIONAL_RAW_HELP)
    layered = _build_shared_option(
        "--layers", nargs="+", choices=build.LAYERS, default=build.ALL_LAYERS
    )
    live = _build_shared_option(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    live.add_argument(
        "--batch-bytes", type=int, help="about how much input one batch may take"
    )
    output = _build_shared_option(
        "--output", help="write all rows to this new folder instead of showing some"
    )

    parser = ArgumentParser(prog="unspent", description="Breakage analytics on Spark.")
    commands = parser.add_subparsers(required=True)

    def command(function: Callable, *parents: ArgumentParser) -> ArgumentParser:
        subparser = commands.add_parser(
            function.__name__.lstrip("_"),
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
            parents=parents,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=function)
        return subparser

    source = command(_build, stored, layered, settings).add_mutually_exclusive_group()
    source.add_argument("--csv", help="a folder of CSV exports to load first")
    source.add_argument("--raw", help=_OPTIONAL_RAW_HELP)
    command(_check, stored, any_raw, layered, settings)
    command(_refresh, stored, any_raw, settings).add_argument(
        "--stored-cycles",
        action="store_true",
        help="feed the facts from a table of cycles",
    )
    _add_choice_argument(command(_run, stored, any_raw, settings), "job", JOBS)
    command(_land, stored, live).add_argument(
        "--csv", required=True, help="the landing folder"
    )
    _add_choice_argument(
        command(_stream, stored, raw, live, settings), "stream", STREAMS
    )
    _add_choice_argument(
        command(_query, raw, output, settings), "query", queries.discover_queries()
    )
    command(_sql, stored, any_raw, output, settings).add_argument("statement")
    command(_compact, stored)
    command(_obsolete, stored)
    return parser


def _build_settings_parser() -> ArgumentParser:
    def day(text: str) -> date:
        return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)

    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("settings")
    types = {"as_of": day, "commission_rate": Decimal}
    for name, default in vars(DEFAULTS).items():
        flag = f"--{name.replace('_', '-')}"
        kind = types.get(name, int)
        group.add_argument(
            flag, type=kind, default=default, help="default: %(default)s"
        )
    return parser


def _build_shared_option(flag: str, **definition) -> ArgumentParser:
    """An option that several commands share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, **definition)
    return parser


def _add_choice_argument(
    parser: ArgumentParser, argument: str, choices: Mapping[str, Callable]
) -> None:
    """Add an argument that names a function, and list what each does in the help."""
    parser.add_argument(
        argument, choices=choices, metavar=argument.upper(), help="see below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(job)}" for name, job in choices.items()
    )


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
