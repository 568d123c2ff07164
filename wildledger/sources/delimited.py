"""Lossless reading and writing of CSV exports.

Files are UTF-8 with a header, comma delimiters, doubled quotes and LF line endings. An unquoted empty field is null
and ``""`` is the empty string, so no string is reserved as a null marker. Line breaks are encoded in one of two ways:

* escaped, as ``\\n`` or ``\\r``, with NUL as ``\\0`` and backslashes doubled. Every record is then one line,
  so files are splittable across tasks. This is the default.
* raw, inside quotes, as most databases export them. Each file is then read by one task, and no string may contain NUL.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, StructField, StructType

from wildledger import schemas
from wildledger.session import materialise

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ESCAPES = {ord("\0"): "0", ord("\n"): "n", ord("\r"): "r"}


def _escape_sql(value: str) -> str:
    value = rf"replace({value}, r'\', r'\\')"
    for code, letter in _ESCAPES.items():
        value = rf"replace({value}, chr({code}), r'\{letter}')"
    return value


def _unescape_sql(value: str) -> str:
    segment_expr = "piece"
    for code, letter in _ESCAPES.items():
        segment_expr = rf"replace({segment_expr}, r'\{letter}', chr({code}))"
    # Split on doubled backslashes first so the second one is not read as the start of an escape sequence.
    unescaped_segments = rf"transform(split({value}, r'\\\\'), piece -> {segment_expr})"
    return (
        rf"if(contains({value}, r'\'), array_join({unescaped_segments}, r'\'), {value})"
    )


def _reject_nul_sql(value: str) -> str:
    return f"if(contains({value}, chr(0)), raise_error('{value} holds NUL, which must be escaped'), {value})"


def write_csv_export(df: DataFrame, path: str, escape_line_breaks: bool = True) -> None:
    """Write ``df`` as CSV files to the folder ``path``, which must not already exist."""
    encode = _escape_sql if escape_line_breaks else _reject_nul_sql
    exprs = [
        f"{encode(f'`{name}`')} AS `{name}`" if dtype == "string" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    df.selectExpr(*exprs).write.options(
        **_CSV_OPTIONS, nullValue="", emptyValue='""'
    ).csv(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType, escape_line_breaks: bool = True
) -> DataFrame:
    """Read CSV files with ``schema``. A bad header or malformed record fails the job with an error identifying it."""
    error_message = (
        "concat(_misfit.problem, ' in ', _misfit.file, ': ', _misfit.record)"
    )
    parsed = _parse_csv(spark, path, schema, escape_line_breaks)
    return parsed.filter(f"assert_true(_misfit IS NULL, {error_message}) IS NULL").drop(
        "_misfit"
    )


def read_csv_export_with_rejects(
    spark: SparkSession, path: str, schema: StructType, escape_line_breaks: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the records matching ``schema`` and the rejects, which have ``problem``, ``file`` and ``record`` columns."""
    parsed = materialise(_parse_csv(spark, path, schema, escape_line_breaks))
    return parsed.filter("_misfit IS NULL").drop("_misfit"), parsed.filter(
        "_misfit IS NOT NULL"
    ).select("_misfit.*")


def _parse_csv(
    spark: SparkSession, path: str, schema: StructType, escape_line_breaks: bool
) -> DataFrame:
    """Return typed columns plus a ``_misfit`` error struct, which uses every field so column pruning skips no check."""
    string_schema = StructType(
        [StructField(name, schemas.STRING) for name in (*schema.names, "_unsplit")]
    )
    raw = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=not escape_line_breaks,
        enforceSchema=False,
        columnNameOfCorruptRecord="_unsplit",
        # Spark also reads quoted fields equal to nullValue as null, so use a sentinel that cannot occur in the data.
        nullValue=uuid.uuid4().hex,
    ).csv(path, string_schema)
    exprs = []
    error_cases = ["WHEN _unsplit IS NOT NULL THEN 'wrong number of fields'"]
    for column in schema:
        name, dtype = f"`{column.name}`", column.dataType.simpleString()
        if column.dataType == schemas.STRING:
            exprs.append(
                f"{_unescape_sql(name) if escape_line_breaks else name} AS {name}"
            )
            continue
        exprs.append(f"try_cast({name} AS {dtype}) AS {name}")
        error_cases.append(
            f"WHEN {_is_lossy_cast_sql(name, column.dataType)} THEN '{column.name} is not {dtype}'"
        )
    record = f"coalesce(_unsplit, to_csv(struct({', '.join(f'`{name}`' for name in schema.names)})))"
    error_expr = f"if(_problem IS NULL, NULL, struct(_problem AS problem, _file AS file, {record} AS record)) AS _misfit"
    checked = raw.selectExpr(
        "*",
        f"CASE {' '.join(error_cases)} END AS _problem",
        "_metadata.file_path AS _file",
    )
    return checked.selectExpr(*exprs, error_expr)


def _is_lossy_cast_sql(name: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true if casting the string fails, drops digits or completes a partial date."""
    cast_fails = (
        f"{name} IS NOT NULL AND try_cast({name} AS {data_type.simpleString()}) IS NULL"
    )
    if isinstance(data_type, DecimalType):
        return (
            rf"{cast_fails} OR {name} RLIKE r'\.[0-9]{{{data_type.scale},}}[1-9]0* *\z'"
        )
    if isinstance(data_type, DateType):
        return f"{cast_fails} OR string(try_cast({name} AS DATE)) <> {name}"
    return cast_fails


@dataclass(frozen=True)
class CsvSource:
    """A source backed by a folder with one ``NAME.csv`` file or directory per table, holding the declared columns."""

    spark: SparkSession
    folder: str
    escape_line_breaks: bool = True

    def read(self, table: str) -> DataFrame:
        return read_csv_export(
            self.spark,
            f"{self.folder}/{table}.csv",
            schemas.TABLE_SCHEMAS[table],
            self.escape_line_breaks,
        )
