"""Command-line interface for maintaining a lake or running a job on exported tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import FEEDS
from ourives.ingest import layer
from ourives.ingest.bronze_table import BronzeTable, LoadOptions, read_bronze
from ourives.maintenance.compaction import compact_bronze
from ourives.maintenance.erasure import erase_inactive_customers
from ourives.maintenance.inspection import inspect_lake
from ourives.maintenance.retention import list_obsolete_folders
from ourives.operators.audit import row_counts
from ourives.plans import gold, medallion, silver
from ourives.plans.clean import StoredCleanData
from ourives.registry import JOBS, LAKE_JOBS, STORING_JOBS
from ourives.session import build_session
from ourives.sources.landing import Routing
from ourives.storage.lake import DEFAULT_PREFIX, Lake
from ourives.streaming import warehouse
from ourives.streaming.tables import STREAMING_TABLES, follow

Command = Callable[[argparse.Namespace], None]
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ourives").setLevel(logging.INFO)
    arguments.command(arguments)


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Load new landing files into bronze, then rebuild silver and gold."""
    report = medallion.run_in_lake(_lake(arguments), _build_load_options(arguments))
    report.row_counts.show(truncate=False)
    report.orphan_counts.show(truncate=False)


def _cmd_setup(arguments: argparse.Namespace) -> None:
    """Create a lake's folders and namespaces, optionally importing existing bronze tables."""
    lake = _lake(arguments)
    lake.set_up()
    if arguments.history:
        medallion.bootstrap_bronze(lake, arguments.history)
    print(f"Deliver CSV files to {lake.landing_folder}")


def _cmd_ingest(arguments: argparse.Namespace) -> None:
    """Load new landing files into bronze."""
    load = layer.load_once if arguments.once else layer.refresh
    load(_lake(arguments), _build_load_options(arguments)).show(truncate=False)


def _cmd_list_rejected(arguments: argparse.Namespace) -> None:
    """List the files rejected during ingestion, with their rejection reasons."""
    _write_or_show(layer.list_rejected_files(_lake(arguments)), arguments.output)


def _cmd_reload(arguments: argparse.Namespace) -> None:
    """Drop a bronze table and its checkpoint, then reload the feed's landing files."""
    table = BronzeTable(
        _lake(arguments), _FEEDS_BY_NAME[arguments.feed], _build_load_options(arguments)
    )
    table.reload()
    row_counts({table.feed.table: table.read()}).show(truncate=False)


def _cmd_build_silver(arguments: argparse.Namespace) -> None:
    """Rebuild the silver layer from bronze."""
    lake = _lake(arguments)
    tables = silver.build(lake, read_bronze(lake))
    row_counts(tables).show(truncate=False)
    silver.count_orphans(tables).show(truncate=False)


def _cmd_build_gold(arguments: argparse.Namespace) -> None:
    """Rebuild the gold layer from silver."""
    lake = _lake(arguments)
    tables = gold.build(lake, StoredCleanData(lake, read_bronze(lake)))
    row_counts({name: tables[name] for name in gold.TABLES}).show(truncate=False)


def _update(arguments: argparse.Namespace) -> None:
    """Load new landing files and merge them incrementally into the clean and gold tables."""
    lake = _lake(arguments)
    layer.refresh(lake, _build_load_options(arguments))
    warehouse.update(lake.spark, lake.root, lake.prefix).show(truncate=False)


def _cmd_inspect(arguments: argparse.Namespace) -> None:
    """Report the row count and a preview of every table, without modifying the lake."""
    _write_or_show(
        inspect_lake(_create_session(arguments), arguments.root, arguments.prefix),
        arguments.output,
    )


def _cmd_compact(arguments: argparse.Namespace) -> None:
    """Compact small files in the bronze tables."""
    compact_bronze(_lake(arguments)).show(truncate=False)


def _cmd_erase(arguments: argparse.Namespace) -> None:
    """Erase inactive customers' personal data and list the folders that must then be deleted."""
    for folder in erase_inactive_customers(
        _lake(arguments), arguments.cutoff
    ).to_remove:
        print(folder)


def _cmd_follow(arguments: argparse.Namespace) -> None:
    """Update a streaming table from the bronze loads it has not yet processed."""
    _write_or_show(follow(_lake(arguments), arguments.table), arguments.output)


def _cmd_list_obsolete(arguments: argparse.Namespace) -> None:
    """List obsolete lake folders that can be deleted between runs."""
    for folder in list_obsolete_folders(_lake(arguments)):
        print(folder)


def _cmd_report(arguments: argparse.Namespace) -> None:
    """Run an audit, a report or a model on a lake."""
    lake = _lake(arguments)
    _write_or_show(LAKE_JOBS[arguments.name](lake.spark, lake), arguments.output)


def _cmd_run_job(arguments: argparse.Namespace) -> None:
    """Run any job on a folder of exported tables."""
    job = JOBS[arguments.name]
    if arguments.root:
        if arguments.name not in STORING_JOBS:
            raise SystemExit(
                f"{arguments.name} stores nothing in a lake, so it takes no --root"
            )
        job = partial(job, lake=_lake(arguments))
    _write_or_show(job(_create_session(arguments), arguments.data), arguments.output)


def _cmd_list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root", required=True, help="the lake's folder, on any Hadoop file system"
    )
    lake_parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="start of the namespaces' names"
    )

    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--routing",
        choices=[routing.value for routing in Routing],
        default=Routing.GLOB.value,
        help="glob loads <feed>*.csv, and prefix loads <feed>* with any ending",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse malformed files whole"
    )
    load_parser.add_argument(
        "--keep-undeclared",
        action="store_true",
        help="keep the values of undeclared columns",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the result, instead of a preview"
    )

    parser = argparse.ArgumentParser(prog="ourives", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if the configuration does not name it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_argument = add_command("set-up", _cmd_setup, lake_parser)
    add_argument(
        "--history", help="a folder of bronze_<feed>.parquet tables to start from"
    )
    add_command("run", _cmd_run, lake_parser, load_parser)
    add_command("update", _update, lake_parser, load_parser)
    add_argument = add_command("ingest", _cmd_ingest, lake_parser, load_parser)
    add_argument(
        "--once", action="store_true", help="load only the feeds that have no table yet"
    )
    add_command("refused", _cmd_list_rejected, lake_parser, output_parser)
    add_argument = add_command("reload", _cmd_reload, lake_parser, load_parser)
    add_argument("feed", choices=_FEEDS_BY_NAME)
    add_command("silver", _cmd_build_silver, lake_parser)
    add_command("gold", _cmd_build_gold, lake_parser)
    add_argument = add_command("follow", _cmd_follow, lake_parser, output_parser)
    add_argument("table", choices=STREAMING_TABLES)
    add_command("inspect", _cmd_inspect, lake_parser, output_parser)
    add_command("compact", _cmd_compact, lake_parser)
    add_argument = add_command("erase", _cmd_erase, lake_parser)
    add_argument(
        "cutoff",
        type=datetime.fromisoformat,
        help="who has no load from this UTC time on",
    )
    add_command("retired", _cmd_list_obsolete, lake_parser)
    add_argument = add_command("report", _cmd_report, lake_parser, output_parser)
    add_argument("name", choices=LAKE_JOBS, metavar="name", help="one of: %(choices)s")
    add_argument = add_command("job", _cmd_run_job, output_parser)
    add_argument("name", choices=JOBS, metavar="name", help="see the command `jobs`")
    add_argument("--data", required=True, help="the folder of input tables")
    add_argument("--root", help="a lake in which to keep the job's tables")
    add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="start of that lake's namespaces"
    )
    add_command("jobs", _cmd_list_jobs)
    return parser


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master)


def _lake(arguments: argparse.Namespace) -> Lake:
    return Lake(_create_session(arguments), arguments.root, arguments.prefix)


def _build_load_options(arguments: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        Routing(arguments.routing),
        arguments.strict,
        keep_undeclared=arguments.keep_undeclared,
    )
