"""The shared target warehouse: Parquet tables with atomic multi-table commits.

Jobs write data first, then commit. Spark writes every result to a new folder, ``<root>/<table>/<random name>``,
and a numbered manifest in ``<root>/_versions`` lists the folders that make up each table. Writes become visible
only when the next manifest is created, so a failed job changes nothing, a table can be rebuilt from itself,
and replacing one dataset never rewrites another. Concurrency control is optimistic: a commit fails if another
job has committed since the transaction began.

Data files are never moved or overwritten. Only superseded folders of public tables are deleted, and only by
the application that wrote them. ``Warehouse.unused_folders`` lists the rest for a retention job.
"""

from __future__ import annotations

import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wildledger import schemas
from wildledger.session import run_concurrently, get_parquet_codec
from wildledger.sources.files import Folder, NumberedJsonFiles, OwnedFolders
from wildledger.sources.tables import (
    validate_and_conform,
    validate_schema,
    conform_schema,
)
from wildledger.sources.versions import (
    DatasetIds,
    TablePart,
    Table,
    Version,
    in_datasets,
    exclude_datasets,
)

log = logging.getLogger(__name__)

SQL_DATABASE = "sql_database"

_VERSIONED_FOLDER_PATTERN = re.compile(
    r"\w+/(?P<version>[0-9]+)-[0-9a-f]{32}(/part=\w+)?"
)
_MAX_FOLDER_ID_LENGTH = 100

_public_folders = OwnedFolders()

# Aggregates observed during a write, keyed by the name of the note that stores each result.
Metrics = Mapping[str, Column]


class ConcurrentRunError(RuntimeError):
    """Another job committed while this one was running."""


class Warehouse:
    """Versioned tables under a root folder. A folder that does not exist yet is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.versions = NumberedJsonFiles(self.folder, "_versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given committed version, or the latest by default. Version 0 is empty."""
        number = self.versions.last() if number is None else number
        return Version(
            self.spark,
            self.folder.path,
            number,
            self.versions.read(number) if number else {},
        )

    def read(self, table: str, datasets: DatasetIds | None = None) -> DataFrame:
        """Read the table's committed rows, optionally filtered to ``datasets``."""
        return self.version().read(table, datasets)

    def begin(self, job: str) -> Transaction:
        """Begin a transaction. The ``job`` name is recorded in the committed version."""
        return Transaction(self, self.version(), job)

    def progress(self, number: int) -> NumberedJsonFiles:
        """Return the checkpoints saved by the runs that targeted version ``number``."""
        return NumberedJsonFiles(self.folder, f"_progress/{number}")

    def unfinished(self) -> Transaction | None:
        """Return the latest uncommitted resumable transaction, if nothing has been committed since it began."""
        latest = self.version()
        progress = self.progress(latest.number + 1)
        if not (last_step := progress.last()):
            return None
        checkpoint = progress.read(last_step)
        return (
            Transaction(self, latest, checkpoint["job"], checkpoint)
            if checkpoint
            else None
        )

    def adopt(self, folder: str, tables: Collection[str] | None = None) -> Warehouse:
        """Register the existing ``NAME.parquet`` target tables in ``folder``: those listed, or all by default."""
        source = Folder(self.spark, folder)
        if tables is None:
            tables = [
                table
                for table in schemas.TARGET_TABLES
                if source.exists(f"{table}.parquet")
            ]
        if not tables:
            raise FileNotFoundError(f"{folder} holds no target table")
        with self.begin("adopt") as txn:
            run_concurrently(
                self.spark,
                *[
                    partial(txn.adopt, name, f"{source.path}/{name}.parquet")
                    for name in tables
                ],
            )
        return self

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders that no retained version or pending transaction needs, for a retention job to delete."""
        if keep_versions < 1:
            raise ValueError("The latest version must be kept")
        root = self.folder.path
        latest = self.versions.last()
        retained = [
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        used = {
            path
            for version in retained
            for table in version.tables
            for path in version.folders(table)
        }
        parents = {path.rpartition("/part=")[0] for path in used}
        names = self.folder.matching("[^_]*/*")
        names += [
            n
            for n in self.folder.matching("[^_]*/*/part=*")
            if f"{root}/{n.rpartition('/')[0]}" in parents
        ]
        matches = filter(None, map(_VERSIONED_FOLDER_PATTERN.fullmatch, names))
        return sorted(
            {
                f"{root}/{match[0]}"
                for match in matches
                if int(match["version"]) <= latest
            }
            - used
            - parents
        )

    def name_tables(self, database: str) -> None:
        """Register the target tables and the published table as SQL views in ``database``.

        Every later commit refreshes the views in the catalog of the committing session.
        """
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and underscores: {database!r}"
            )
        with self.begin("name tables") as txn:
            txn.note(SQL_DATABASE, database)

    def table_written(self, table: str) -> None:
        """Hook called after each write, before the commit. Override it to monitor or abort a run."""
        log.info("Wrote %s in %s", table, self.folder.path)


def open_warehouse(spark: SparkSession, target: Warehouse | str) -> Warehouse:
    """Open the warehouse at the path ``target``, or return ``target`` if it is already a ``Warehouse``."""
    return target if isinstance(target, Warehouse) else Warehouse(spark, target)


class Transaction(Version):
    """The next, uncommitted version. It reads its own writes; ``before`` is the snapshot it started from.

    As a context manager it commits if the block ends without an error. Writes are thread-safe.
    Given the ``checkpoint`` of an interrupted run, it skips the writes that run completed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        before: Version,
        job: str,
        checkpoint: dict | None = None,
    ):
        super().__init__(
            before.spark, before.root, before.number + 1, checkpoint or before.state()
        )
        self.warehouse = warehouse
        self.before = before
        self.job = job
        self.settings: dict | None = checkpoint["settings"] if checkpoint else None
        self._steps: list[str] = list(checkpoint["steps"]) if checkpoint else []
        self._done_before_stop = list(self._steps)
        self._lock = threading.Lock()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.commit()

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        measures: Metrics | None = None,
    ) -> None:
        """Overwrite the table with ``df``, conformed to the table's declared schema if it has one."""
        df = validate_and_conform(df, table) if table in schemas.TABLE_SCHEMAS else df
        write = partial(self._write_whole, table, None, partition_by)
        self._add_parts(
            f"replace {table}", table, df, write, lambda existing: [], measures
        )

    def replace_by_dataset(self, table: str, df: DataFrame) -> None:
        """Like ``replace``, but partitioned by dataset so that each can be read and replaced independently."""

        def write(df: DataFrame) -> list[TablePart]:
            partition_value = F.expr(f"""CASE WHEN jdd_id IS NULL THEN 'none'
                WHEN octet_length(jdd_id) > {_MAX_FOLDER_ID_LENGTH} THEN 'any'
                ELSE concat('x', hex(jdd_id)) END""")
            sentinels = {"none": [None], "any": None}
            return [
                TablePart(
                    path,
                    (
                        sentinels[name]
                        if name in sentinels
                        else [bytes.fromhex(name[1:]).decode()]
                    ),
                )
                for name, path in self._write_split(table, df, partition_value).items()
            ]

        self._add_parts(
            f"replace {table}",
            table,
            validate_and_conform(df, table),
            write,
            lambda existing: [],
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        datasets: DatasetIds | None = None,
        bucket: Column | None = None,
        measures: Metrics | None = None,
    ) -> None:
        """Append ``df``. Passing its ``datasets`` or a ``bucket`` expression enables partition pruning on reads."""
        write = partial(self._write_buckets, table, datasets, bucket)
        self._add_parts(
            f"append to {table}",
            table,
            self._fitted(table, df, datasets),
            write,
            list,
            measures,
        )

    def replace_datasets(
        self,
        table: str,
        datasets: DatasetIds,
        df: DataFrame,
        measures: Metrics | None = None,
    ) -> None:
        """Overwrite ``datasets`` with ``df``, whose rows must belong to them. An empty ``df`` clears them."""
        df = self._fitted(table, df, datasets)
        step = f"replace {list(datasets)} in {table}"
        write = partial(self._write_whole, table, datasets, ())
        self._add_parts(
            step,
            table,
            df,
            write,
            lambda existing: exclude_datasets(existing, datasets),
            measures,
        )

    def replace_buckets(
        self,
        table: str,
        buckets: Collection[int],
        df: DataFrame,
        bucket: Column,
        datasets: DatasetIds | None = None,
    ) -> None:
        """Overwrite the rows selected by ``read(table, datasets, buckets)`` with ``df``, partitioned by ``bucket``."""

        def get_retained_parts(existing: Sequence[TablePart]) -> list[TablePart]:
            affected = [part for part in existing if part.in_buckets(buckets)]
            unaffected = [part for part in existing if not part.in_buckets(buckets)]
            return (
                unaffected
                if datasets is None
                else [*exclude_datasets(affected, datasets), *unaffected]
            )

        write = partial(self._write_buckets, table, datasets, bucket)
        self._add_parts(
            f"revise {table}",
            table,
            self._fitted(table, df, datasets),
            write,
            get_retained_parts,
        )

    def delete_datasets(self, table: str, datasets: DatasetIds) -> None:
        """Delete the rows of ``datasets`` from the table."""
        with self._lock:
            self.tables[table] = Table(
                self.schema(table), exclude_datasets(self.parts(table), datasets)
            )

    def add_column_if_absent(self, table: str, column: StructField) -> None:
        """Add a missing column to the schema without rewriting data. Existing rows read it as null."""
        with self._lock:
            if column.name not in self.schema(table).names:
                parts = [
                    replace(part, lacks=[*part.lacks, column.name])
                    for part in self.parts(table)
                ]
                self.tables[table] = Table(
                    StructType([*self.schema(table), column]), parts
                )

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet files as the table. They are never modified, and copied only to widen a type."""
        if self.parts(table):
            raise FileExistsError(f"{self.root} already has a table {table}")
        df = self.spark.read.parquet(path)
        declared = schemas.TABLE_SCHEMAS[table]
        validate_schema(
            table, df.schema, declared, schemas.ADDED_COLUMNS.get(table, ())
        )
        if undeclared := set(df.columns) - set(declared.names):
            log.warning(
                "%s has columns that the warehouse will not show or carry over: %s",
                path,
                sorted(undeclared),
            )
        schema = StructType(
            [column for column in declared if column.name in df.columns]
        )
        types_match = all(
            df.schema[column.name].dataType == column.dataType for column in schema
        )
        part = (
            TablePart(path, adopted=True)
            if types_match
            else TablePart(self._write_files(table, conform_schema(df, schema)))
        )
        with self._lock:
            self.tables[table] = Table(schema, [part])

    def note(self, name: str, value: object) -> None:
        """Set a small JSON metadata value to be committed with the tables."""
        with self._lock:
            self.notes[name] = value

    def make_resumable(self, settings: dict) -> None:
        """Checkpoint progress now and after each write, including the ``settings`` needed to resume."""
        self.settings = settings
        self._save_progress()

    def abandon(self) -> None:
        """Mark this run as not resumable by writing an empty checkpoint."""
        progress = self.warehouse.progress(self.number)
        progress.create(progress.last() + 1, {})

    def commit(self) -> None:
        """Atomically make all writes visible to readers."""
        try:
            self.warehouse.versions.create(
                self.number, self.state() | {"job": self.job}
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"Another job wrote version {self.number}; run {self.job} again"
            ) from error
        if SQL_DATABASE in self.notes:
            self._point_views(self.notes[SQL_DATABASE])
        for table in schemas.PUBLIC_TABLES:
            for folder in set(self.before.folders(table)) - set(self.folders(table)):
                if not _public_folders.retract(folder):
                    log.warning(
                        "%s is superseded and may hold records that are now withheld; remove it",
                        folder,
                    )

    def _point_views(self, database: str) -> None:
        sql_args = {"folder": f"{self.root}/_catalog"}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :folder", sql_args
        )
        for table in [*schemas.TARGET_TABLES, *({"published"} & set(self.tables))]:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.{table} AS {self.statement(table)}"
            )

    def _fitted(
        self, table: str, df: DataFrame, datasets: DatasetIds | None
    ) -> DataFrame:
        """Conform ``df`` to the table's current schema. A row outside ``datasets`` raises an error at write time."""
        df = validate_and_conform(df, table, self.schema(table))
        if datasets is None:
            return df
        dataset_error = F.raise_error(
            f"Rows of other datasets than {list(datasets)} were offered to {table}"
        )
        return df.withColumn(
            "jdd_id",
            F.when(in_datasets(datasets), F.col("jdd_id")).otherwise(dataset_error),
        )

    def _add_parts(
        self,
        step: str,
        table: str,
        df: DataFrame,
        write: Callable[[DataFrame], list[TablePart]],
        get_retained_parts: Callable[[Sequence[TablePart]], Sequence[TablePart]],
        measures: Metrics | None = None,
    ) -> None:
        if step in self._done_before_stop:
            self._done_before_stop.remove(step)
            return
        observation = Observation()
        aggregates = [value.alias(name) for name, value in (measures or {}).items()]
        new_parts = write(df.observe(observation, *aggregates) if aggregates else df)
        metrics = observation.get if aggregates else {}
        with self._lock:
            self.tables[table] = Table(
                df.schema.toNullable(),
                [*get_retained_parts(self.parts(table)), *new_parts],
            )
            self.notes |= metrics
            self._steps.append(step)
            self._save_progress()
        self.warehouse.table_written(table)

    def _write_whole(
        self,
        table: str,
        datasets: DatasetIds | None,
        partition_by: Sequence[str],
        df: DataFrame,
    ) -> list[TablePart]:
        return [
            TablePart(
                self._write_files(table, df, partition_by),
                None if datasets is None else list(datasets),
            )
        ]

    def _write_buckets(
        self,
        table: str,
        datasets: DatasetIds | None,
        bucket: Column | None,
        df: DataFrame,
    ) -> list[TablePart]:
        if bucket is None:
            return self._write_whole(table, datasets, (), df)
        dataset_ids = None if datasets is None else list(datasets)
        return [
            TablePart(path, dataset_ids, bucket=int(name))
            for name, path in self._write_split(table, df, bucket).items()
        ]

    def _write_split(self, table: str, df: DataFrame, label: Column) -> dict[str, str]:
        """Write ``df`` partitioned by ``label``. Rebalancing avoids small files and splits skewed partitions."""
        path = self._write_files(
            table, df.withColumn("part", label).hint("rebalance", "part"), ["part"]
        )
        return {
            name.rpartition("=")[2]: name
            for name in self.warehouse.folder.matching(f"{path}/part=*")
        }

    def _write_files(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        prefix = f"{table}/{self.number}-"
        is_public = table in schemas.PUBLIC_TABLES
        path = (
            _public_folders.make(self.warehouse.folder, prefix)
            if is_public
            else prefix + uuid.uuid4().hex
        )
        codec = get_parquet_codec(self.spark)
        df.write.parquet(
            f"{self.root}/{path}",
            partitionBy=list(partition_by) or None,
            compression=codec,
        )
        return path

    def _save_progress(self) -> None:
        if self.settings is not None:
            progress = self.warehouse.progress(self.number)
            checkpoint = self.state() | {
                "job": self.job,
                "settings": self.settings,
                "steps": self._steps,
            }
            progress.create(progress.last() + 1, checkpoint)
