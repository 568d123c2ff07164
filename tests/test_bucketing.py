"""Tests for large imports, which join sightings to the ID ledger in compressed buckets. All rows are synthetic."""

import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    row_multiset,
    local_path,
    settings,
    write_data_folder,
)
from wildledger import Warehouse, schemas
from wildledger.operators import bucketing
from wildledger.operators.sightings import verified_sightings
from wildledger.queries.imports import conform_observations
from wildledger.session import materialise

EARLIER_RUN_TIME = datetime(2020, 1, 1, tzinfo=UTC)


def row_counts_per_file(df) -> list[int]:
    return [pq.read_metadata(local_path(file)).num_rows for file in df.inputFiles()]


def test_large_import_does_not_shuffle_wide_rows_or_ledger_entries(
    spark, tmp_path, capsys
):
    sightings = [(source_id,) for source_id in range(250_000)]
    folder = write_data_folder(
        tmp_path, src_sightings=sightings, id_ledger=[("main", "7", "kept")]
    )
    observations_df = conform_observations(spark, folder)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2000",
        },
    ):
        observations_df.select("*").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not re.search(
        "remarque_obs#|commentaire#|sighting#|first#|entry#|max#",
        "".join(exchange_inputs),
    )
    assert observations_df.filter("cle_obs = identifiant_origine + 1").count() == len(
        sightings
    )
    assert_rows(
        observations_df.filter("identifiant_permanent = 'kept'"),
        [("7",)],
        "identifiant_origine",
    )
    assert not spark.catalog.listTables("default", "wildledger_*")


@pytest.mark.parametrize("has_ledger", [True, False])
def test_bucketed_import_matches_shuffle_import(
    spark, tmp_path, monkeypatch, has_ledger
):
    sightings = [
        {"id_obs": source_id, "remarque_obs": f"note {source_id}"}
        for source_id in [*range(-5, 40), 3, *[7] * 50]
    ]
    sightings += [
        {"id_obs": 2**62},
        {"id_obs": 99, "cd_nom": "x"},
        *({"nom_vern": str(n)} for n in range(20)),
    ]
    ledger_entries = [
        ("main", "3", None, EARLIER_RUN_TIME),
        ("main", "3", "id-3"),
        *[("main", "7", "id-7", EARLIER_RUN_TIME, EARLIER_RUN_TIME)] * 50,
    ]
    ledger_entries += [("main", "08", "id-08"), ("other", "9", "id-9"), ("main", "10")]
    datasets = [("main", "Main", None, "metadata-1")]
    folder = write_data_folder(
        tmp_path,
        src_sightings=sightings,
        datasets=datasets,
        id_ledger=ledger_entries if has_ledger else [],
    )

    def collect_observations():
        ledger_id = F.regexp_extract("identifiant_permanent", "^id-.*", 0)
        return row_multiset(
            conform_observations(spark, folder).withColumn(
                "identifiant_permanent", ledger_id
            )
        )

    shuffle_result = collect_observations()
    monkeypatch.setattr(bucketing, "MIN_ROWS", 1)
    monkeypatch.setattr(bucketing, "ROWS_PER_TASK", 40)
    assert collect_observations() == shuffle_result and shuffle_result.total() == 46


def test_hot_key_is_deduplicated_before_bucket_write(spark):
    df = spark.range(40_000).selectExpr(
        "if(id < 30000, 0, id) AS id_obs", "'same' AS note"
    )
    merged_df = bucketing.merge_by_key(df, "id_obs", verified_sightings, 4)
    assert merged_df.count() == sum(row_counts_per_file(merged_df)) == 10_001


def test_large_file_is_split_across_tasks_without_extra_output_files(
    spark, monkeypatch
):
    monkeypatch.setattr(bucketing, "ROWS_PER_TASK", 1000)
    df = materialise(
        spark.range(0, 3000, 1, 1).selectExpr("id AS id_obs", "'same' AS note")
    )
    merged_df = bucketing.merge_by_key(df, "id_obs", verified_sightings, 6)
    assert (
        len({re.search(r"part-[0-9]+", file)[0] for file in merged_df.inputFiles()})
        == 3
    )
    assert (
        len(row_counts_per_file(merged_df)) == 6
        and sum(row_counts_per_file(merged_df)) == 3000
    )


def test_bucketed_merge_rejects_conflicting_rows_with_same_id(spark):
    df = spark.range(2).selectExpr("1L AS id_obs", "string(id) AS note")
    with pytest.raises(Exception, match="Source id 1 does not identify one sighting"):
        bucketing.merge_by_key(df, "id_obs", verified_sightings, 2).collect()


@pytest.mark.parametrize("named, used", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, named, used
):
    session = spark.newSession()
    if named:
        session.conf.set("spark.sql.parquet.compression.codec", named)
    with Warehouse(session, str(tmp_path)).begin("write") as run:
        run.replace("numbers", session.range(0, 10, 1, 1))
    (file,) = run.read("numbers").inputFiles()
    assert pq.read_metadata(local_path(file)).row_group(0).column(0).compression == used
