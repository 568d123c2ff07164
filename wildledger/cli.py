"""Command-line interface: ``python -m wildledger COMMAND``. Command results, if any, are printed as JSON."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from wildledger.config import ImportConfig, Publication, SensitiveList
from wildledger.plans import maintenance
from wildledger.plans.importing import import_dataset, resume_import
from wildledger.plans.loading import load_observations
from wildledger.plans.staging import stage_sources
from wildledger.queries import get_query_catalogue
from wildledger.session import build_session
from wildledger.sources.database import Database
from wildledger.sources.delimited import CsvSource
from wildledger.sources.tables import ParquetSource, Source
from wildledger.sources.warehouse import ConcurrentRunError, Warehouse
from wildledger.streaming import ingest, monitors
from wildledger.streaming.feed import Feed

# User-correctable errors, reported without a traceback.
USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    ConcurrentRunError,
    AnalysisException,
    SparkRuntimeException,
)

ARGUMENTS = {
    "--target": {"required": True, "help": "folder of the warehouse"},
    "--source": {
        "required": True,
        "help": "folder of the source tables, or a JDBC URL",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "format of a source folder",
    },
    "--source-options": {
        "type": Path,
        "help": "JSON file with further arguments of the CSV or JDBC source",
    },
    "--lookups": {
        "required": True,
        "help": "Parquet folder with taxa, zones and taxon_status",
    },
    "--dataset": {"required": True, "help": "id of the dataset"},
    "--settings": {"type": Path, "help": "JSON file with further import settings"},
    "--tables": {"required": True, "help": "folder with one NAME.parquet per table"},
    "--output": {"required": True, "help": "new folder to write Parquet files into"},
    "--database": {"required": True, "help": "database in Spark's catalog"},
    "--list-version": {"required": True, "help": "version of the taxon list"},
    "--where": {
        "default": Publication.condition,
        "help": "SQL condition that public observations meet",
    },
    "--columns": {
        "nargs": "+",
        "default": Publication.columns,
        "help": "columns or SQL expressions to publish",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files of sightings arrive",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--keep-versions": {
        "type": int,
        "default": 1,
        "help": "how many versions must stay readable",
    },
    "table": {"help": "name of a warehouse table"},
    "query": {
        "choices": get_query_catalogue(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


class JobContext:
    """The Spark session and parsed arguments of a CLI invocation, with helpers to build its inputs and target."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def target(self) -> Warehouse:
        """Return the target warehouse. Only ingestion commands may create one, so others fail on a mistyped path."""
        target = Warehouse(self.spark, self.args.target)
        if not target.versions.last() and not vars(self.args).keys() & {
            "source",
            "inbox",
            "tables",
        }:
            raise FileNotFoundError(f"There is no warehouse in {target.folder.path}")
        return target

    def lookups(self) -> ParquetSource:
        return ParquetSource(self.spark, self.args.lookups)

    def config(self) -> ImportConfig:
        return ImportConfig.from_dict(
            _read_json_file(self.args.settings) | {"dataset_id": self.args.dataset}
        )

    def feed(self) -> Feed:
        return Feed(self.args.inbox, self.args.interval)

    def source(self) -> Source:
        source_cls = CsvSource if self.args.format == "csv" else ParquetSource
        source_cls = Database if self.args.source.startswith("jdbc:") else source_cls
        return source_cls(
            self.spark, self.args.source, **_read_json_file(self.args.source_options)
        )


def _read_json_file(path: Path | None) -> dict:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}


COMMANDS: dict[str, tuple[Callable[[JobContext], object], Sequence[str]]] = {}
_SOURCE_ARGS = ("--source", "--format", "--source-options")
_STREAM_ARGS = ("--inbox", "--interval", "--target")
_DATASET_ARGS = ("--target", "--dataset", "--settings")


def command(name: str, *arg_names: str):
    """Register a function as a command that takes the named ``ARGUMENTS``; its docstring is the help text."""

    def register(handler: Callable[[JobContext], object]):
        COMMANDS[name] = handler, arg_names
        return handler

    return register


@command("adopt", "--target", "--tables")
def _adopt(job: JobContext):
    """Initialise a warehouse from existing target tables, without copying them."""
    return sorted(job.target().adopt(job.args.tables).version().tables)


@command("import", *_SOURCE_ARGS, *_DATASET_ARGS, "--lookups")
def _import(job: JobContext):
    """Stage and load a dataset atomically."""
    return asdict(
        import_dataset(
            job.spark, job.source(), job.target(), job.config(), job.args.lookups
        )
    )


@command("resume", "--target")
def _resume(job: JobContext):
    """Resume an interrupted import."""
    report = resume_import(job.spark, job.target())
    return asdict(report) if report else "No import is unfinished"


@command("stage", *_SOURCE_ARGS, *_DATASET_ARGS)
def _stage(job: JobContext):
    """Snapshot a source and merge its people, without loading."""
    stage_sources(job.spark, job.source(), job.target(), job.config())


@command("load", *_DATASET_ARGS, "--lookups")
def _load(job: JobContext):
    """Load the staged sightings."""
    return asdict(
        load_observations(job.spark, job.target(), job.lookups(), job.config())
    )


@command("withdraw", "--target", "--dataset")
def _withdraw(job: JobContext):
    """Remove a dataset from the shared tables."""
    return {"n_withdrawn": maintenance.withdraw_dataset(job.target(), job.args.dataset)}


@command("reclassify", *_DATASET_ARGS, "--lookups")
def _reclassify(job: JobContext):
    """Withhold a dataset's observations of threatened or protected taxa."""
    config = job.config()
    taxon_status_df = job.lookups().read("taxon_status")
    sensitive_list = config.sensitive_list or SensitiveList()
    maintenance.reclassify_sensitivity(
        job.target(),
        config.dataset_id,
        taxon_status_df,
        sensitive_list,
        config.run_time,
    )


@command("upgrade-taxa", "--target", "--lookups", "--list-version")
def _upgrade_taxa(job: JobContext):
    """Migrate all observations to a new taxon list."""
    outcomes_df = maintenance.upgrade_taxon_list(
        job.target(), job.lookups().read("taxa"), job.args.list_version
    )
    return dict(outcomes_df.groupBy("outcome").count().collect())


@command("relate-zones", *_DATASET_ARGS, "--lookups")
def _relate_zones(job: JobContext):
    """Spatially join a dataset's observations to the current zones."""
    config = job.config()
    zones_df = job.lookups().read("zones")
    n_skipped = maintenance.refresh_zones(
        job.target(), zones_df, [config.dataset_id], config.relate_shapes
    )
    return {"n_unsupported_geometry": n_skipped}


@command("repair-links", "--target")
def _repair_links(job: JobContext):
    """Remove orphaned and duplicate links between observations and people."""
    maintenance.repair_links(job.target())


@command("consolidate-people", "--target")
def _deduplicate_people(job: JobContext):
    """Deduplicate stored person records."""
    maintenance.deduplicate_stored_people(job.target())


@command("publish", "--target", "--where", "--columns")
def _publish(job: JobContext):
    """Set the publication rule and recompute the published table."""
    maintenance.refresh_published(
        job.target(), Publication(job.args.where, job.args.columns)
    )


@command("open-data", "--target")
def _open_data(job: JobContext):
    """Export yearly files with sensitive locations generalised."""
    return maintenance.export_open_data(job.target())


@command("occurrences", "--target", "--lookups")
def _occurrences(job: JobContext):
    """Export public observations as denormalised records for external portals."""
    folder = maintenance.export_occurrences(
        job.target(), *map(job.lookups().read, ["taxa", "zones"])
    )
    excluded_counts_df = (
        job.target().read("occurrences_left_out").groupBy("id_problem").count()
    )
    return {"folder": folder, "left_out": dict(excluded_counts_df.collect())}


@command("name-tables", "--target", "--database")
def _register_views(job: JobContext):
    """Register and maintain views of the target tables in a Spark catalog database."""
    job.target().name_tables(job.args.database)


@command("stream-observations", *_STREAM_ARGS, "--dataset", "--settings", "--lookups")
def _stream_observations(job: JobContext):
    """Append incoming sightings to a dataset. The lookups must include src_places."""
    ingest.stream_observations(
        job.feed(), job.target(), job.lookups(), job.config()
    ).awaitTermination()


@command("stream-ledger", *_STREAM_ARGS, "--dataset")
def _stream_ledger(job: JobContext):
    """Generate public IDs for incoming sightings."""
    ingest.stream_ledger(job.feed(), job.target(), job.args.dataset).awaitTermination()


@command("stream-counts", *_STREAM_ARGS, "--lookups")
def _stream_counts(job: JobContext):
    """Maintain monthly totals per taxon."""
    monitors.stream_monthly_counts(
        job.feed(), job.target(), job.lookups().read("taxa")
    ).awaitTermination()


@command("stream-alerts", *_STREAM_ARGS, "--lookups")
def _stream_alerts(job: JobContext):
    """Raise alerts about threatened or protected taxa."""
    taxa_df, taxon_status_df = map(job.lookups().read, ["taxa", "taxon_status"])
    monitors.stream_alerts(
        job.feed(), job.target(), taxa_df, taxon_status_df, SensitiveList()
    ).awaitTermination()


@command("stream-first-records", *_STREAM_ARGS, "--lookups")
def _stream_first_records(job: JobContext):
    """Track the earliest record of each taxon in each commune."""
    monitors.stream_first_records(
        job.feed(), job.target(), job.lookups().read("taxa")
    ).awaitTermination()


@command("stream-campaigns", *_STREAM_ARGS)
def _stream_campaigns(job: JobContext):
    """Track each observer's field campaigns."""
    monitors.stream_campaigns(job.feed(), job.target()).awaitTermination()


@command("query", "query", "--tables", "--output")
def _query(job: JobContext):
    """Run a predefined query on a folder of tables."""
    get_query_catalogue()[job.args.query](job.spark, job.args.tables).write.parquet(
        job.args.output
    )


@command("export", "table", "--target", "--output")
def _export(job: JobContext):
    """Write a table's current rows as plain Parquet, for other tools."""
    job.target().read(job.args.table).write.parquet(job.args.output)


@command("compact", "table", "--target")
def _compact(job: JobContext):
    """Compact a table into appropriately sized files."""
    maintenance.compact(job.target(), job.args.table)


@command("unused", "--target", "--keep-versions")
def _list_unused_folders(job: JobContext):
    """List the folders that the latest versions no longer reference."""
    return job.target().unused_folders(job.args.keep_versions)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="wildledger", description="Import wildlife sightings into shared tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    try:
        result = args.run(JobContext(build_session(), args))
    except USER_ERRORS as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, indent=2))
    return 0
