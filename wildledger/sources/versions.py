"""Read warehouse snapshots, which record the Parquet folders that make up each table at a given version."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wildledger import schemas
from wildledger.sources.tables import conform_schema, create_empty_df

DatasetIds = Collection[str | None]


def in_datasets(datasets: DatasetIds) -> Column:
    """Build a null-safe predicate matching rows in ``datasets``. A ``None`` entry matches rows with no dataset."""
    return reduce(
        Column.__or__,
        [F.col("jdd_id").eqNullSafe(dataset) for dataset in datasets],
        F.lit(False),
    )


@dataclass(frozen=True)
class TablePart:
    """Metadata for one of a table's data folders.

    Attributes:
        path: The folder's path, relative to the warehouse root unless it is external (``adopted``).
        only: The datasets the folder was written for, or None if it may contain any dataset.
        without: The datasets replaced or deleted since the folder was written.
        bucket: The bucket its rows belong to in a streaming table, or None if it may contain any bucket.
        lacks: The columns added to the table after the folder was written.
    """

    path: str
    only: DatasetIds | None = None
    without: DatasetIds = ()
    adopted: bool = False
    bucket: int | None = None
    lacks: Sequence[str] = ()

    def location(self, root: str) -> str:
        return self.path if self.adopted else f"{root}/{self.path}"

    def may_hold(self, dataset: str | None) -> bool:
        return dataset not in self.without and (
            self.only is None or dataset in self.only
        )

    def in_buckets(self, buckets: Collection[int] | None) -> bool:
        return buckets is None or self.bucket is None or self.bucket in buckets


def exclude_datasets(
    parts: Sequence[TablePart], datasets: DatasetIds
) -> list[TablePart]:
    """Return the parts with ``datasets`` logically deleted, dropping any part that has no datasets left."""
    updated_parts = [
        replace(part, without=[*part.without, *filter(part.may_hold, datasets)])
        for part in parts
    ]
    return [
        part
        for part in updated_parts
        if part.only is None or any(map(part.may_hold, part.only))
    ]


class Table(NamedTuple):
    """A table's schema and data folders."""

    schema: StructType
    parts: Sequence[TablePart]


class Version:
    """A snapshot of the tables, plus the small metadata entries (``notes``) that jobs committed with them."""

    def __init__(self, spark: SparkSession, root: str, number: int, state: dict):
        self.spark = spark
        self.root = root
        self.number = number
        self.notes = dict(state.get("notes", {}))
        self.tables = {
            name: Table(
                StructType.fromJson(table["schema"]),
                [TablePart(**part) for part in table["parts"]],
            )
            for name, table in state.get("tables", {}).items()
        }

    def state(self) -> dict:
        """Return the JSON-serializable state in the format the constructor accepts."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "parts": [asdict(part) for part in table.parts],
            }
            for name, table in self.tables.items()
        }
        return {"tables": tables, "notes": self.notes}

    def schema(self, table: str) -> StructType:
        if table in self.tables:
            return self.tables[table].schema
        if table not in schemas.TABLE_SCHEMAS:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        return schemas.TABLE_SCHEMAS[table]

    def parts(self, table: str) -> Sequence[TablePart]:
        return self.tables[table].parts if table in self.tables else []

    def folders(self, table: str) -> list[str]:
        """Return the paths of the table's data folders."""
        return [part.location(self.root) for part in self.parts(table)]

    def read(
        self,
        table: str,
        datasets: DatasetIds | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to ``datasets``. A declared table that was never written is empty.

        Passing ``buckets`` prunes the folders of other buckets, but does not filter rows in mixed-bucket folders.
        """
        schema = self.schema(table)
        # Scan external (adopted) folders separately, since they may have their own partition layout.
        scans = defaultdict(list)
        for part in self.parts(table):
            if part.in_buckets(buckets) and (
                datasets is None or any(map(part.may_hold, datasets))
            ):
                scans[part.adopted, tuple(part.without)].append(
                    part.location(self.root)
                )
        scan_dfs = []
        for (_, excluded), folders in scans.items():
            scan_df = conform_schema(
                self.spark.read.schema(schema).parquet(*folders), schema
            )
            scan_dfs.append(
                scan_df.filter(~in_datasets(excluded)) if excluded else scan_df
            )
        df = (
            reduce(DataFrame.union, scan_dfs)
            if scan_dfs
            else create_empty_df(self.spark, schema)
        )
        return df if datasets is None else df.filter(in_datasets(datasets))

    def statement(self, table: str) -> str:
        """Build a standalone Spark SQL query that reads the table directly from its files."""

        def build_select_list(missing: Collection[str]) -> str:
            return ", ".join(
                f"CAST({'NULL' if column.name in missing else _quote_identifier(column.name)} AS {column.dataType.simpleString()})"
                f" AS {_quote_identifier(column.name)}"
                for column in self.schema(table)
            )

        scans = defaultdict(list)
        for part in self.parts(table):
            scans[part.adopted, tuple(part.without), tuple(part.lacks)].append(part)
        queries = []
        for (_, excluded, missing), parts in scans.items():
            pattern = f"{self.root}/{{{','.join(part.path for part in parts)}}}"
            folders = _quote_identifier(
                pattern if len(parts) > 1 else parts[0].location(self.root)
            )
            id_literals = [
                "NULL" if dataset is None else f"string(X'{dataset.encode().hex()}')"
                for dataset in excluded
            ]
            predicate = " AND ".join(
                [
                    "true",
                    *[f"jdd_id IS DISTINCT FROM {dataset}" for dataset in id_literals],
                ]
            )
            queries.append(
                f"SELECT {build_select_list(missing)} FROM parquet.{folders} WHERE {predicate}"
            )
        return (
            " UNION ALL ".join(queries)
            or f"SELECT {build_select_list(self.schema(table).names)} WHERE false"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
