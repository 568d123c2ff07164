"""Read tables and enforce their declared schemas."""

import os
from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wildledger import schemas

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has a type that cannot be cast losslessly."""


class Source(Protocol):
    """Interface for reading tables by name with their declared schemas."""

    def read(self, table: str) -> DataFrame: ...


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if actual.simpleString() == declared.simpleString() or isinstance(actual, NullType):
        return True
    if actual in _INTEGERS_BY_WIDTH and declared in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(declared)
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        scale_increase = declared.scale - actual.scale
        return 0 <= scale_increase <= declared.precision - actual.precision
    return isinstance(actual, TimestampNTZType) and isinstance(declared, TimestampType)


def validate_schema(
    table: str, actual: StructType, declared: StructType, optional: Collection[str] = ()
) -> None:
    """Raise ``SchemaMismatchError`` listing every offending column if ``actual`` is incompatible with ``declared``."""
    errors = []
    for column in declared:
        if column.name not in actual.names:
            if column.name not in optional:
                errors.append(f"{column.name} is missing")
        elif not _is_compatible_type(
            actual_type := actual[column.name].dataType, column.dataType
        ):
            errors.append(
                f"{column.name} is {actual_type.simpleString()}, not {column.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema`` exactly, filling missing columns with typed nulls."""
    if df.schema.simpleString() == schema.simpleString() and not any(
        column.metadata for column in df.schema
    ):
        return df
    exprs = dict.fromkeys(schema.names, "NULL") | {
        name: f"`{name}`" for name in df.columns
    }
    return df.selectExpr(
        *[
            f"CAST({exprs[column.name]} AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        ]
    )


def validate_and_conform(
    df: DataFrame, table: str, schema: StructType | None = None
) -> DataFrame:
    """Validate ``df`` and conform it to ``schema``, which defaults to the table's declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS[table]
    validate_schema(table, df.schema, schema, schemas.ADDED_COLUMNS.get(table, ()))
    return conform_schema(df, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_schema(spark.sql("SELECT 1 AS nothing WHERE false"), schema)


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a folder with one ``NAME.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return validate_and_conform(
            self.spark.read.parquet(self.path(table)), table, schema
        )


class DataFrameSource:
    """A source backed by existing DataFrames. Other tables are read from ``fallback``."""

    def __init__(self, fallback: Source | None = None, **tables: DataFrame):
        self.fallback = fallback
        self.tables = tables

    def read(self, table: str) -> DataFrame:
        if table in self.tables or self.fallback is None:
            return validate_and_conform(self.tables[table], table)
        return self.fallback.read(table)


def open_source(spark: SparkSession, source: Source | str) -> Source:
    """Wrap a path in a ``ParquetSource``; return any other source unchanged."""
    return (
        ParquetSource(spark, os.fspath(source))
        if isinstance(source, str | os.PathLike)
        else source
    )
