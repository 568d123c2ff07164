"""Tests for declared schemas, CSV exports and JDBC sources. The malformed records are synthetic."""

import re
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tests.support import assert_rows, row_multiset, make_df, settings
from wildledger import schemas
from wildledger.sources.delimited import (
    read_csv_export,
    read_csv_export_with_rejects,
    write_csv_export,
)
from wildledger.sources.tables import SchemaMismatchError, validate_and_conform

both_dialects = pytest.mark.parametrize(
    "escaped", [True, False], ids=["escaped breaks", "raw breaks"]
)


def test_narrower_types_are_widened_and_extra_columns_dropped(spark):
    df = make_df(
        spark,
        "protection string, extra int, cd_ref int, threat string",
        [("EPN", 1, 2, "CR")],
    )
    assert validate_and_conform(df, "taxon_status").schema == schemas.TAXON_STATUS
    assert_rows(validate_and_conform(df, "taxon_status"), [(2, "CR", "EPN")])


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        SchemaMismatchError, match="cd_ref is string, not bigint; protection is missing"
    ):
        validate_and_conform(
            make_df(spark, "cd_ref string, threat string", []), "taxon_status"
        )


def test_unescaped_export_rejects_nul_characters(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="holds NUL"):
        write_csv_export(
            make_df(spark, "note string", [("a\0b",)]),
            f"{tmp_path}/out",
            escape_line_breaks=False,
        )


def test_escaped_csv_file_is_splittable(spark, tmp_path):
    source_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id", r"concat('line\n', id) AS note"
    )
    write_csv_export(source_df, f"{tmp_path}/out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        result_df = read_csv_export(spark, f"{tmp_path}/out", source_df.schema)
        assert len(partition_sizes(result_df)) > 4
        assert row_multiset(result_df) == row_multiset(source_df)


@both_dialects
def test_malformed_records_are_reported(spark, tmp_path, escaped):
    schema = StructType.fromDDL("id int, day date, size decimal(4,2), note string")
    errors_by_record = {
        "2,2020-01-01,1.5": "wrong number of fields",
        "3,2020-01-01,1.5,a,b": "wrong number of fields",
        "x,2020-01-01,1.5,a": "id is not int",
        "3000000000,2020-01-01,1.5,a": "id is not int",
        "5,2020-02-30,1.5,a": "day is not date",
        "6,2020,1.5,a": "day is not date",
        "7,2020-01-01,1.505,a": "size is not decimal(4,2)",
    }
    (tmp_path / "part.csv").write_text(
        "\n".join(["id,day,size,note", "1,,1.500,", *errors_by_record]) + "\n"
    )
    valid_df, rejected_df = read_csv_export_with_rejects(
        spark, str(tmp_path), schema, escaped
    )
    assert_rows(valid_df, [(1, None, 1.5, None)])
    assert_rows(
        rejected_df, [(error,) for error in errors_by_record.values()], "problem"
    )
    for record, error in errors_by_record.items():
        (tmp_path / "part.csv").write_text(f"id,day,size,note\n{record}\n")
        with pytest.raises(
            SparkRuntimeException, match=rf"{re.escape(error)} in \S+part.csv: {record}"
        ):
            read_csv_export(spark, str(tmp_path), schema, escaped).select(
                "note"
            ).count()


@both_dialects
@pytest.mark.parametrize("header", ["b,a", "a", "a,b,c"])
def test_header_mismatch_in_any_file_raises(spark, tmp_path, escaped, header):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(Py4JJavaError, match="CSV header"):
        read_csv_export(
            spark, str(tmp_path), StructType.fromDDL("a int, b int"), escaped
        ).count()


@pytest.fixture
def database_url(spark):
    """Create an embedded in-memory Derby database and return its JDBC URL. No port is opened."""
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
