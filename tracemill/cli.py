"""Load packet traces into a warehouse, profile them and report on their traffic."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnull

from tracemill.catalog import LIVE_TABLES, REPORTS
from tracemill.operators.batches import BATCH_SIZE
from tracemill.plans.features.extraction import extract_features
from tracemill.plans.features.from_files import get_file_outcomes, update_warehouse
from tracemill.plans.features.history import OldWarehouse, import_history
from tracemill.plans.features.setup import prepare_capture_days
from tracemill.plans.features.upkeep import EXTRA_FEATURES, backfill_features
from tracemill.plans.ingest import loading, table_per_trace
from tracemill.plans.ingest.deliveries import reconcile_delivery
from tracemill.session import build_session
from tracemill.sources.scratch import clear_scratch
from tracemill.sources.stores import Warehouse
from tracemill.sources.trace_files import list_files
from tracemill.streaming.feeds import stream_packets
from tracemill.streaming.trace_files import watch_and_extract

LOAD_POLICIES = {
    "whole": loading.load_whole_traces,
    "good-lines": loading.load_good_lines,
    "replace": loading.replace_traces,
}

_IN_MEMORY_CATALOG = {
    "spark.sql.catalogImplementation": "in-memory",
    "spark.sql.catalog.spark_catalog": "builtin",
    "spark.sql.defaultCatalog": "spark_catalog",
}

_ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "folder": {
        "help": "folder of tab-separated trace files, each named by its trace id"
    },
    "captures": {
        "help": "the archive's folder 'unzipped', whose raw captures name the days to prepare"
    },
    "database": {"help": "name of a database in the session's catalog"},
    "listing": {
        "help": "Parquet table with the file_path of each file that the archive should deliver"
    },
    "tables": {
        "help": "folder of an old warehouse's Parquet tables: a<day>a for each day, and two ledgers"
    },
    "report": {
        "choices": REPORTS,
        "metavar": "report",
        "help": "see the command 'list'",
    },
    "data_dir": {"help": "a warehouse, or a folder of tables such as packets.parquet"},
    "live_table": {
        "choices": LIVE_TABLES,
        "metavar": "live_table",
        "help": "see the command 'list'",
    },
    "feed": {"help": "folder in which Parquet files of packets keep arriving"},
    "state": {"help": "folder for the job's checkpoint, state and result"},
    "--policy": {
        "choices": LOAD_POLICIES,
        "default": "whole",
        "help": "how to treat ragged lines and known files",
    },
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "traces per Spark job and ledger write",
    },
    "--prepared-days-only": {
        "action": "store_true",
        "help": "fail the traces of days that were not prepared",
    },
    "--interval": {
        "help": "keep running, looking for files this often ('1 minute'); by default catch up and stop"
    },
    "--views": {
        "action": "store_true",
        "help": "also add a view a<id>a for each trace and each day",
    },
    "--successes": {
        "default": OldWarehouse.successes,
        "help": "name of the old ledger of successes",
    },
    "--failures": {
        "default": OldWarehouse.failures,
        "help": "name of the old ledger of failures",
    },
    "--output": {
        "help": "new folder for the Parquet 'result' and for what the report keeps; by default show rows"
    },
    "--keep": {
        "help": "folder for what the report keeps; an index or a summary in it is brought up to date"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the feature schema and a partition for each day with a raw capture."""
    prepare_capture_days(
        list_files(spark, args.captures), Warehouse.at(spark, args.warehouse).features
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine malformed lines in trace files without loading the files."""
    loading.validate_files(
        args.folder, Warehouse.at(spark, args.warehouse).quarantine, args.batch_size
    )


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load trace files into the packet store."""
    warehouse = Warehouse.at(spark, args.warehouse)
    LOAD_POLICIES[args.policy](args.folder, warehouse, args.batch_size)
    return warehouse.failures


def receive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a delivery and show the outcome of every delivered or expected file."""
    manifest_df = spark.read.parquet(args.listing)
    warehouse = Warehouse.at(spark, args.warehouse)
    outcomes_df, failure_count = reconcile_delivery(
        manifest_df, args.folder, warehouse, args.batch_size
    )
    outcomes_df.orderBy(isnull("reason"), "file_name").show(args.rows, truncate=False)
    return failure_count


def extract(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute and store features for traces whose features are missing or stale."""
    warehouse = Warehouse.open(spark, args.warehouse)
    extract_features(warehouse, args.prepared_days_only, args.batch_size)
    return warehouse.failures


def extend(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill the reset ratio and host pair count in the stored features."""
    warehouse = Warehouse.open(spark, args.warehouse)
    return _log_failures(
        backfill_features(
            warehouse.packets, warehouse.features, EXTRA_FEATURES, args.batch_size
        )
    )


def update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the prepare, load and extract steps in one command."""
    warehouse = Warehouse.at(spark, args.warehouse)
    update_warehouse(args.folder, list_files(spark, args.captures), warehouse)
    return warehouse.failures


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and profile each trace file as it arrives."""
    warehouse = Warehouse.at(spark, args.warehouse)
    watch_and_extract(
        args.folder, warehouse, f"{args.warehouse}/checkpoint", args.interval
    ).awaitTermination()


def status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the files by outcome and show those without current features; exit with 1 if there are any."""
    outcomes_df = get_file_outcomes(Warehouse.open(spark, args.warehouse))
    outcomes_df.groupBy("status").count().orderBy("status").show()
    incomplete_df = outcomes_df.filter(col("status") != "ok")
    if incomplete_df.isEmpty():
        return 0
    incomplete_df.orderBy("trace_id").show(args.rows, truncate=False)
    return 1


def migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy a database with one table per trace into the packet store."""
    _require_lasting_catalog(spark)
    warehouse = Warehouse.at(spark, args.warehouse)
    table_per_trace.import_tables(args.database, warehouse)
    return warehouse.failures


def inherit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the per-day feature tables and ledgers of a legacy warehouse."""
    import_history(
        OldWarehouse(args.tables, args.successes, args.failures),
        Warehouse.open(spark, args.warehouse),
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Register the warehouse's stores as tables in a catalog database."""
    _require_lasting_catalog(spark)
    register = table_per_trace.publish_views if args.views else Warehouse.register
    return _log_failures(
        register(Warehouse.open(spark, args.warehouse), args.database) or {}
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, and show or write its result."""
    query = REPORTS[args.report]
    output_dir = args.keep or args.output and f"{args.output}/kept"
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data_dir, output_dir)
        if accepts_output_dir
        else query(spark, args.data_dir)
    )
    if args.output:
        result_df.write.parquet(f"{args.output}/result")
    else:
        result_df.show(args.rows, truncate=False)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a live table from a packet feed."""
    LIVE_TABLES[args.live_table](
        stream_packets(spark, args.feed), args.state, args.interval
    ).query.awaitTermination()


_COMMANDS = {
    prepare: "warehouse captures",
    validate: "warehouse folder --batch-size",
    load: "warehouse folder --policy --batch-size",
    receive: "warehouse folder listing --batch-size --rows",
    extract: "warehouse --prepared-days-only --batch-size",
    extend: "warehouse --batch-size",
    update: "warehouse folder captures",
    watch: "warehouse folder --interval",
    status: "warehouse --rows",
    migrate: "warehouse database",
    inherit: "warehouse tables --successes --failures",
    publish: "warehouse database --views",
    report: "report data_dir --output --keep --rows",
    follow: "live_table feed state --interval",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracemill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the reports and live tables.").set_defaults(
        run=None
    )
    for run, arguments in _COMMANDS.items():
        command = commands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        command.set_defaults(run=run)
        for name in arguments.split():
            command.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if any file or trace failed."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for title, jobs in (("Reports", REPORTS), ("Live tables", LIVE_TABLES)):
            print(
                title,
                *(
                    f"  {name:37} {_get_docstring_summary(job)}"
                    for name, job in jobs.items()
                ),
                sep="\n",
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracemill").setLevel(logging.INFO)
    catalog_conf = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    spark = build_session(
        args.master,
        catalog_conf | dict(setting.partition("=")[::2] for setting in args.conf),
    )
    try:
        return 1 if args.run(spark, args) else 0
    finally:
        clear_scratch(spark)


def _require_lasting_catalog(spark: SparkSession) -> None:
    if all(
        spark.conf.get(key, value) == value for key, value in _IN_MEMORY_CATALOG.items()
    ):
        raise SystemExit(
            "This session's catalog ends with the process. Pass --hive, or name a catalog with --conf."
        )


def _log_failures(failures: Mapping[str, str]) -> int:
    for name, reason in failures.items():
        logging.getLogger(__name__).warning("%s failed: %s", name, reason)
    return len(failures)


def _get_docstring_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]
