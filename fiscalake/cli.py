"""Load, audit and report on public-budget records. A failed job exits with an error and can be run again."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from fiscalake.catalog import QUERIES, STREAMS, get_description, takes_years
from fiscalake.folder import QUALIFIED_NAMES, DataFolder
from fiscalake.jobs.database import publish, read_masters
from fiscalake.jobs.ingest import ingest_all
from fiscalake.jobs.maintenance import refresh_marts_of_year
from fiscalake.jobs.marts import build_marts, materialize_queries
from fiscalake.jobs.masters import ingest_masters
from fiscalake.jobs.nightly import store_masters
from fiscalake.jobs.summary import control_totals
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.dimensions import INSTITUTION
from fiscalake.plans.star import MARTS, star_schema
from fiscalake.session import build_session
from fiscalake.sinks.csv import write_csv
from fiscalake.sinks.table import Table, Warehouse
from fiscalake.sources.dbf import DbfArchive, DbfFolder, Deliveries
from fiscalake.sources.dbf.completeness import IfIncomplete
from fiscalake.sources.jdbc import Database
from fiscalake.sources.masters import MASTERS
from fiscalake.sources.queries import sql_source
from fiscalake.staging.config import LoadConfig, load_config
from fiscalake.streaming.running import read_live_table

log = logging.getLogger(__name__)

# The environment variables that hold the database's credentials, which keeps them off the command line.
CREDENTIAL_ENV_VARS = {"user": "FISCALAKE_DB_USER", "password": "FISCALAKE_DB_PASSWORD"}


def _years(args: argparse.Namespace) -> YearWindow:
    if args.years:
        return YearWindow(*args.years)
    years = YearWindow.ending(date.today().year)
    log.info("no --years given; taking %d to %d", years.first, years.last)
    return years


def _resolve_config(args: argparse.Namespace) -> LoadConfig:
    return load_config(args.config) if args.config else LoadConfig()


def _build_database(url: str, **statements: Sequence[str]) -> Database:
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(url, credentials, **statements)


def _parse_name_mapping(pairs: Sequence[str]) -> dict[str, str]:
    return {
        name: there or name
        for name, _, there in (pair.partition("=") for pair in pairs)
    }


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> Deliveries:
    return (
        DbfFolder(spark, args.files)
        if args.files
        else DbfArchive.of(spark.read.parquet(args.archive))
    )


def _load_master_relations(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, args.warehouse)
    if not args.masters:
        return warehouse.read_all(MASTERS)
    if args.masters.startswith("jdbc:"):
        masters = read_masters(
            spark,
            _build_database(args.masters),
            _parse_name_mapping(args.master_tables),
        )
    else:
        masters = DataFolder(spark, args.masters).pick(MASTERS)
    return store_masters(masters, warehouse)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.table:
        Table(result.sparkSession, args.table).replace(result)
    elif args.csv:
        write_csv(result, args.csv)
    else:
        result.show(truncate=False)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staging tables from dBase files, then rebuild the marts."""
    _ingest(spark, args)
    _marts(spark, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staging tables from dBase files."""
    config = _resolve_config(args)
    years = _years(args)
    warehouse = Warehouse(spark, args.warehouse)
    deliveries = _deliveries(spark, args)
    ingest_all(
        deliveries,
        warehouse,
        years,
        config.specs,
        config.mode,
        args.run_number,
        args.if_incomplete,
    )


def _masters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the master relations from CSV dumps."""
    ingest_masters(args.dumps, Warehouse(spark, args.warehouse), args.tables)


def _marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the marts from the stored staging tables."""
    config = _resolve_config(args)
    warehouse = Warehouse(spark, args.warehouse)
    staged = {spec.name: warehouse.read(spec.name) for spec in config.specs}
    build_marts(
        staged | _load_master_relations(spark, args),
        warehouse,
        star_schema(args.institution),
    )
    # The caller's queries may name a table as its spec does, and a master relation as its database does.
    given = {spec.name: spec.target for spec in config.specs} | _parse_name_mapping(
        args.master_tables
    )
    other_names = QUALIFIED_NAMES | {
        other.lower(): name for name, other in given.items()
    }
    materialize_queries(
        config.queries,
        warehouse,
        other_names=other_names,
        search_path=config.search_path,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one fiscal year of the marts, leaving the other years as they are."""
    refresh_marts_of_year(Warehouse(spark, args.warehouse), args.year)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print each stored table's control totals, and the folders that no table reads any more."""
    warehouse = Warehouse(spark, args.warehouse)
    if not (names := warehouse.names()):
        raise FileNotFoundError(f"no table has been loaded in {warehouse.path}")
    control_totals(warehouse, names).drop("null_cells").show(len(names), truncate=False)
    for name in names:
        for folder in warehouse.table(name).unused_folders():
            print(f"unused: {folder}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the rows of existing database tables by those of stored tables."""
    database = _build_database(
        args.url, before_replace=args.before, after_replace=args.after
    )
    publish(
        Warehouse(spark, args.warehouse), _parse_name_mapping(args.tables), database
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query; `list` names them."""
    query = QUERIES[args.name]
    _output_result(
        query(
            spark, args.data, **({"years": _years(args)} if takes_years(query) else {})
        ),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    shards = {"shards": args.shards} if args.shards else {}
    if shards and "shards" not in inspect.signature(STREAMS[args.name]).parameters:
        raise ValueError(f"{args.name} takes no --shards")
    _output_result(
        STREAMS[args.name](
            spark, args.data, _years(args), args.location, args.every, **shards
        ),
        args,
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the table of a streaming job, which may be running."""
    _output_result(read_live_table(spark, args.location), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the staging tables, master relations and marts."""
    _output_result(sql_source(spark, args.data, args.text, _years(args)), args)


def _build_parser() -> argparse.ArgumentParser:
    # Groups of options that several commands share.
    years, warehouse, files, config, masters, data, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    years.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="default: this year and the two before",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    source = files.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files",
        help="a folder of dBase files, with a subfolder per delivery if there are several",
    )
    source.add_argument("--archive", help="a Parquet table with a dBase file per row")
    files.add_argument(
        "--run-number",
        type=int,
        help="a rising number that makes an appending run safe to repeat",
    )
    files.add_argument(
        "--if-incomplete",
        choices=get_args(IfIncomplete),
        default="stop",
        help="when a delivery lacks a sound file: stop the run (default), skip that delivery, or load what it has",
    )
    config.add_argument(
        "--config",
        help="table specs and queries as YAML or JSON; default: the eight record tables",
    )
    masters.add_argument(
        "--masters",
        help="a folder of extracts, or a JDBC URL; default: the stored masters",
    )
    masters.add_argument(
        "--master-tables",
        nargs="*",
        default=[],
        metavar="NAME=TABLE",
        help="names in the database",
    )
    masters.add_argument(
        "--institution", default=INSTITUTION, help="the label of the root area"
    )
    data.add_argument(
        "--data", required=True, help="a warehouse, or a folder of extracts"
    )
    target = result.add_mutually_exclusive_group()
    target.add_argument(
        "--table",
        help="replace the table in this folder; default: print the first rows",
    )
    target.add_argument("--csv", help="write bulk-load CSV into this new folder")

    parser = argparse.ArgumentParser(prog="fiscalake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_nightly, files, config, masters, warehouse, years)
    command(_ingest, files, config, warehouse, years)
    dumps = command(_masters, warehouse)
    dumps.add_argument(
        "--dumps",
        required=True,
        help="a folder with NAME.csv, or a subfolder NAME, per relation",
    )
    dumps.add_argument(
        "--tables",
        nargs="+",
        choices=MASTERS,
        default=MASTERS,
        metavar="NAME",
        help="default: all",
    )
    command(_marts, config, masters, warehouse)
    command(_refresh, warehouse).add_argument("year", type=int)
    command(_status, warehouse)
    publishing = command(_publish, warehouse)
    publishing.add_argument("--url", required=True, help="the database's JDBC URL")
    publishing.add_argument(
        "--tables",
        nargs="+",
        default=list(MARTS),
        metavar="NAME[=TABLE]",
        help="default: marts",
    )
    publishing.add_argument(
        "--before",
        nargs="+",
        default=Database.before_replace,
        metavar="SQL",
        help="statements that empty {table}",
    )
    publishing.add_argument(
        "--after",
        nargs="+",
        default=[],
        metavar="SQL",
        help="statements once {table} is filled",
    )
    command(_query, data, result, years).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    streaming = command(_stream, data, result, years)
    streaming.add_argument("name", choices=STREAMS, metavar="NAME")
    streaming.add_argument(
        "--location",
        required=True,
        help="the folder of the stream's table and checkpoint",
    )
    streaming.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: catch up",
    )
    streaming.add_argument(
        "--shards", type=int, help="stream_movement_line_match only: tasks per movement"
    )
    command(_snapshot, result).add_argument("location")
    command(_sql, data, result, years).add_argument("text")
    commands.add_parser("list", help="Name the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:35}{get_description(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fiscalake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
