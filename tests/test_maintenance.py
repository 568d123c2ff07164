"""Tests for maintenance jobs, which operate only on stored tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    CrashAfterWrite,
    assert_rows,
    row_multiset,
    make_df,
    local_path,
    settings,
    write_data_folder,
)
from wildledger import ImportConfig, Publication, SensitiveList, Warehouse, schemas
from wildledger.plans import loading, maintenance
from wildledger.sources import warehouse
from wildledger.sources.files import OwnedFolders

CONFIG = ImportConfig("main")


@pytest.fixture
def warehouse_of(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path / "target"))
    return lambda **tables: target.adopt(
        write_data_folder(tmp_path / "given", **tables)
    )


def test_register_datasets_is_idempotent(warehouse_of):
    target = warehouse_of(
        observations=[
            {"cle_obs": key, "jdd_id": "x", "jdd_code": code}
            for key, code in enumerate("bZ")
        ]
    )
    for _ in range(2):
        maintenance.register_datasets(target, CONFIG)
    assert row_multiset(target.read("datasets")) == row_multiset(
        target.version(2).read("datasets")
    )
    assert_rows(
        target.read("datasets"), [("x", "Z"), ("main", None)], "jdd_id", "jdd_code"
    )
    assert len(row_multiset(target.read("datasets"), "jdd_metadonnee_dee_id")) == 2


def test_ledger_is_sorted_by_key_across_files(spark, warehouse_of):
    rows = [
        {"cle_obs": -i, "jdd_id": "main", "identifiant_origine": str(i)}
        for i in range(500)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with warehouse_of(observations=rows).begin("test") as run:
            loading.refresh_ledger(run, "main")
    files = sorted(local_path(run.folders("id_ledger")[-1]).glob("part-*"))
    origins = [
        origin
        for file in files
        for origin in pq.read_table(file)["identifiant_origine"].to_pylist()
    ]
    assert len(files) > 1 and origins == [str(i) for i in reversed(range(500))]


def test_upsert_ledger_is_idempotent(warehouse_of):
    observation = {
        "cle_obs": 1,
        "jdd_id": "main",
        "identifiant_origine": "1",
        "identifiant_permanent": "new",
    }
    target = warehouse_of(
        observations=[observation],
        id_ledger=[("main", "1", "old"), ("main", "2", "absent")],
    )
    for action in ("updated", "unchanged"):
        assert_rows(
            maintenance.upsert_ledger(target), [(action,), ("retained",)], "action"
        )
        assert_rows(
            target.read("id_ledger"), [("new",), ("absent",)], "identifiant_permanent"
        )


def test_failed_refresh_preserves_previous_publication(warehouse_of):
    target = warehouse_of(observations=[{"cle_obs": 1, "sensi_niveau": "0"}])
    maintenance.refresh_published(target, Publication(columns=["cle_obs"]))
    with pytest.raises(SparkRuntimeException):
        maintenance.refresh_published(
            target, Publication("assert_true(cle_obs < 0) IS NULL")
        )
    assert_rows(target.read("published"), [(1,)])


def test_reclassification_removes_sensitive_records_from_all_public_outputs(
    spark, warehouse_of
):
    defaults = {"jdd_id": "main", "geom": "POINT(12345 -1)", "sensi_niveau": "0"}
    observations = [
        defaults | {"cle_obs": 1, "cd_ref": 12, "date_debut": date(2020, 1, 1)},
        defaults
        | {
            "cle_obs": 2,
            "cd_ref": 12,
            "date_debut": date(2021, 1, 1),
            "jdd_id": "other",
        },
        defaults | {"cle_obs": 3, "cd_ref": 10, "sensi_niveau": "2"},
    ]
    target = warehouse_of(observations=observations)
    maintenance.refresh_published(target, Publication(columns=["cle_obs"]))
    maintenance.export_open_data(target)
    taxon_status_df = make_df(spark, schemas.TAXON_STATUS, [(12, "CR")])
    maintenance.reclassify_sensitivity(
        target, "main", taxon_status_df, SensitiveList(), CONFIG.run_time
    )
    assert_rows(target.read("published"), [(2,)])
    assert_rows(
        target.read("open_data"),
        [(2, 12, 2021, 12345, -1, "NON"), (3, 10, None, 15000, -5000, "OUI")],
    )
    partitions = {
        folder.name
        for folder in local_path(*target.version().folders("open_data")).glob(
            "obs_year=*"
        )
    }
    assert partitions == {"obs_year=2021", "obs_year=__HIVE_DEFAULT_PARTITION__"}
    for table, keys in {"published": [2], "open_data": [2, 3]}.items():
        all_files = (local_path(target.folder.path) / table).rglob("*.parquet")
        assert (
            sorted(
                key
                for file in all_files
                for key in pq.ParquetFile(file).read()["cle_obs"].to_pylist()
            )
            == keys
        )


def test_publication_from_another_application_is_logged_but_not_deleted(
    warehouse_of, monkeypatch, caplog
):
    target = warehouse_of(observations=[{"cle_obs": 1, "sensi_niveau": "0"}])
    maintenance.refresh_published(target, Publication())
    (old_folder,) = target.version().folders("published")
    monkeypatch.setattr(warehouse, "_public_folders", OwnedFolders())
    maintenance.refresh_published(target, Publication("false"))
    assert (
        local_path(old_folder).exists()
        and old_folder in caplog.text
        and target.unused_folders() == [old_folder]
    )


def test_occurrence_export_reports_invalid_ids_and_drops_withdrawn_datasets(
    spark, warehouse_of
):
    rows = [
        ("a", "x", "0"),
        ("b", "y", "0"),
        ("b", None, "0"),
        ("b", "z", "0"),
        ("b", "z", "4"),
    ]
    columns = ["cle_obs", "jdd_id", "identifiant_permanent", "sensi_niveau"]
    target = warehouse_of(
        observations=[dict(zip(columns, (key, *row))) for key, row in enumerate(rows)]
    )
    maintenance.export_occurrences(
        target, make_df(spark, schemas.TAXA, []), make_df(spark, schemas.ZONES, [])
    )
    assert_rows(target.read("occurrences"), [("x",), ("y",)], "identifiant_permanent")
    assert_rows(
        target.read("occurrences_left_out"), [(2, "b", "missing"), (3, "b", "shared")]
    )
    maintenance.withdraw_dataset(target, "a")
    assert_rows(target.read("occurrences"), [("y",)], "identifiant_permanent")


def test_compaction_enables_file_pruning_by_dataset(warehouse_of):
    ids = ["main", "Main", "a/b é=%", "", None, "long" * 100]
    target = warehouse_of(
        observations=[
            {"cle_obs": key, "jdd_id": dataset} for key, dataset in enumerate(ids)
        ]
    )
    maintenance.compact(target, "observations")
    for key, dataset in enumerate(ids):
        df = target.read("observations", [dataset])
        assert_rows(df, [(key, dataset)], "cle_obs", "jdd_id")
        assert set(
            row_multiset(target.spark.read.parquet(*df.inputFiles()), "jdd_id")
        ) == {(dataset,), (ids[-1],)}
    maintenance.withdraw_dataset(target, "main")
    assert_rows(
        target.spark.read.parquet(*target.unused_folders()), [("main",)], "jdd_id"
    )


def test_sql_reads_committed_rows_by_table_name(spark, warehouse_of):
    rows = [
        {"cle_obs": key, "jdd_id": dataset, "sensi_niveau": "0"}
        for key, dataset in enumerate(["it's", "b", None])
    ]
    target = warehouse_of(observations=rows)
    target.name_tables("park")
    maintenance.refresh_published(target, Publication(columns=["cle_obs"]))
    with pytest.raises(InterruptedError):
        maintenance.withdraw_dataset(CrashAfterWrite("published", target), "it's")
    assert_rows(spark.sql("SELECT * FROM park.published"), [(0,), (1,), (2,)])
    for job, argument in [
        (maintenance.withdraw_dataset, "it's"),
        (maintenance.compact, "observations"),
    ]:
        job(target, argument)
        for table in ("published", "observations"):
            assert_rows(spark.sql(f"SELECT cle_obs FROM park.{table}"), [(1,), (2,)])
    assert (
        spark.sql("SELECT * FROM park.observation_zones").dtypes
        == target.read("observation_zones").dtypes
    )


def test_refresh_zones_replaces_only_listed_datasets(spark, warehouse_of):
    observations = [
        {"cle_obs": key, "jdd_id": dataset, "geom": "POINT(5 5)"}
        for key, dataset in enumerate("abc")
    ]
    observations.append({"cle_obs": 9, "jdd_id": "a", "geom": "LINESTRING(1 1,2 2)"})
    target = warehouse_of(observations=observations)
    zones_df = make_df(
        spark,
        schemas.ZONES,
        [(7, "commune", "001", None, "POLYGON((0 0,10 0,10 10,0 10,0 0))")],
    )
    assert maintenance.refresh_zones(target, zones_df, ["a", "b"]) == 1
    assert (
        maintenance.refresh_zones(
            target, zones_df.withColumn("zone_id", F.lit(8)), ["b"]
        )
        == 0
    )
    assert_rows(
        target.read("observation_zones"), [("a", 7), ("b", 8)], "jdd_id", "zone_id"
    )
    assert maintenance.refresh_zones(target, zones_df, ["a"], relate_shapes=True) == 0
    assert_rows(
        target.read("observation_zones", ["a"]),
        [(0, 7, "commune", "a"), (9, 7, "commune", "a")],
    )
