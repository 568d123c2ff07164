"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildledger import Warehouse, build_session, schemas

UUID_V4 = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

# Schemas of the tables in a data folder, as produced by upstream tools.
FOLDER_SCHEMAS = {
    **schemas.SOURCE_TABLES,
    **schemas.LOOKUP_TABLES,
    **{
        name: schemas.TABLE_SCHEMAS[name]
        for name in ("datasets", "people", "observations", "id_ledger")
    },
    "src_people": StructType([*schemas.ACCOUNTS, schemas.ACCOUNT_ROLES["role"]]),
    "observation_people": schemas.OBSERVATION_PEOPLE[:3],
}


def local_session(checkpoint_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class CrashAfterWrite(Warehouse):
    """A warehouse at the same location as ``target`` that simulates a crash right after ``table`` is written."""

    def __init__(self, table: str, target: Warehouse):
        super().__init__(target.spark, target.folder.path)
        self.last_table = table

    def table_written(self, table: str) -> None:
        if table == self.last_table:
            raise InterruptedError(table)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples in schema order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_data_folder(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(FOLDER_SCHEMAS)
    for name, schema in FOLDER_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in FOLDER_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return _comparable(list(value.values()))
    return tuple(map(_comparable, value)) if isinstance(value, list) else value


def row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, preserving duplicates and ignoring order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [
        map(_comparable, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return Counter(zip(*values))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], *columns: str
) -> None:
    actual_rows = row_multiset(actual, *columns)
    expected_rows = Counter(_comparable(list(row)) for row in expected)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""

    def normalize_schema(table: pa.Table) -> list[tuple]:
        return [
            (
                field.name,
                "timestamp" if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    assert_rows(actual, row_multiset(expected).elements())
