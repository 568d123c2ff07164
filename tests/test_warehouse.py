"""Tests for warehouse writes, commit visibility and versioning."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows, make_df, local_path, write_data_folder
from wildledger import Warehouse, schemas
from wildledger.plans import maintenance
from wildledger.session import run_concurrently, materialise, scratch_scope
from wildledger.sources.tables import SchemaMismatchError
from wildledger.sources.warehouse import ConcurrentRunError

ENTRIES = [("main", "1"), ("Main", "2"), ("a/b é", "3"), ("", "4"), (None, "5")]


@pytest.fixture
def target(spark, tmp_path):
    source_folder = write_data_folder(tmp_path / "given", id_ledger=ENTRIES)
    return Warehouse(spark, str(tmp_path / "ware house")).adopt(
        source_folder, ["id_ledger"]
    )


def make_ledger_df(spark, *entries):
    return make_df(spark, schemas.ID_LEDGER, entries)


def assert_entries(df, expected):
    assert_rows(df, expected, "jdd_id", "identifiant_origine")


def test_replace_dataset_preserves_other_datasets_and_files(spark, target, tmp_path):
    original_bytes = (tmp_path / "given" / "id_ledger.parquet").read_bytes()
    for source_id in ("8", "9"):
        with target.begin("test") as run:
            run.replace_datasets(
                "id_ledger", ["main"], make_ledger_df(spark, ("main", source_id))
            )
    assert_entries(target.read("id_ledger"), [("main", "9"), *ENTRIES[1:]])
    assert_entries(target.read("id_ledger", [None, ""]), ENTRIES[3:])
    assert not any(
        "given" in file for file in target.read("id_ledger", ["main"]).inputFiles()
    )
    assert (tmp_path / "given" / "id_ledger.parquet").read_bytes() == original_bytes


def test_replace_with_empty_dataframe_clears_dataset(spark, target):
    with target.begin("test") as run:
        run.replace_datasets("id_ledger", ["main"], make_ledger_df(spark))
    assert_entries(target.read("id_ledger"), ENTRIES[1:])


def test_deletes_one_dataset_from_multi_dataset_part(spark, target):
    with target.begin("test") as run:
        run.replace_datasets(
            "id_ledger",
            ["main", "Main"],
            make_ledger_df(spark, ("main", "8"), ("Main", "9")),
        )
        run.delete_datasets("id_ledger", ["main"])
        run.append("id_ledger", make_ledger_df(spark, ("main", "7"), ("main", "7")))
    assert_entries(
        target.read("id_ledger", ["main", "Main"]),
        [("Main", "9"), ("main", "7"), ("main", "7")],
    )


def test_replace_rejects_rows_from_other_datasets(spark, target):
    with pytest.raises(SparkRuntimeException, match="other datasets"):
        target.begin("test").replace_datasets(
            "id_ledger", ["main"], make_ledger_df(spark, ("Main", "9"))
        )


def test_writes_become_visible_atomically_on_commit(spark, target):
    with target.begin("test") as run:
        run.replace("id_ledger", run.read("id_ledger").filter("jdd_id = 'main'"))
        run.append("datasets", make_df(spark, schemas.DATASETS, [("main",)]))
        assert (run.read("id_ledger").count(), run.read("datasets").count()) == (1, 1)
        assert (target.read("id_ledger").count(), target.read("datasets").count()) == (
            5,
            0,
        )
    assert (target.read("id_ledger").count(), target.read("datasets").count()) == (1, 1)
    assert_entries(target.version(1).read("id_ledger"), ENTRIES)


def test_failed_run_leaves_tables_unchanged(spark, target):
    with pytest.raises(SchemaMismatchError), target.begin("test") as run:
        run.replace("id_ledger", make_ledger_df(spark))
        run.replace("datasets", spark.range(1))
    assert_entries(target.read("id_ledger"), ENTRIES)


def test_commit_fails_after_concurrent_commit(target):
    slow_run = target.begin("slow")
    fast_run = target.begin("fast")
    slow_run.delete_datasets("id_ledger", ["Main"])
    fast_run.delete_datasets("id_ledger", ["main"])
    fast_run.commit()
    with pytest.raises(ConcurrentRunError):
        slow_run.commit()
    assert_entries(target.read("id_ledger"), ENTRIES[1:])


def test_finds_latest_version_after_each_commit(target):
    for expected in range(2, 20):
        target.begin("test").commit()
        assert target.version().number == expected


def test_adopt_supports_partitioned_tables_and_narrower_schemas(spark, tmp_path):
    ledger_df = make_ledger_df(spark, ("007", "1"), ("a/b é", "2"), (None, "3"))
    ledger_df.write.partitionBy("jdd_id").parquet(f"{tmp_path}/id_ledger.parquet")
    links_df = make_df(
        spark, "cle_obs int, id_personne short, role_personne string", [(1, 2, "Obs")]
    )
    links_df.write.parquet(f"{tmp_path}/observation_people.parquet")
    with Warehouse(spark, f"{tmp_path}/target").adopt(str(tmp_path)).begin(
        "test"
    ) as run:
        run.replace_datasets(
            "id_ledger", ["a/b é"], make_ledger_df(spark, ("a/b é", "9"))
        )
        for _ in range(2):
            run.add_column_if_absent(
                "observation_people", schemas.OBSERVATION_PEOPLE["jdd_id"]
            )
    assert_entries(run.read("id_ledger"), [("007", "1"), ("a/b é", "9"), (None, "3")])
    assert run.read("observation_people").schema == schemas.OBSERVATION_PEOPLE
    assert_rows(run.read("observation_people"), [(1, 2, "Obs", None)])


def test_adopt_does_not_overwrite_existing_table(target, tmp_path):
    with pytest.raises(FileExistsError, match="id_ledger"):
        target.adopt(str(tmp_path / "given"))


def test_unused_folders_are_listed_but_not_deleted(spark, target):
    with target.begin("test") as run:
        run.append("id_ledger", make_ledger_df(spark, ("main", "9")))
    maintenance.compact(target, "id_ledger")
    target.begin("pending").append("id_ledger", make_ledger_df(spark, ("main", "10")))
    assert target.unused_folders(keep_versions=2) == []
    assert target.unused_folders() == run.folders("id_ledger")[1:]
    assert local_path(*target.unused_folders()).exists()
    assert_entries(target.read("id_ledger"), [*ENTRIES, ("main", "9")])


def test_warehouse_is_readable_after_move(spark, target, tmp_path):
    maintenance.compact(target, "id_ledger")
    new_path = local_path(target.folder.path).rename(tmp_path / "elsewhere")
    assert_entries(Warehouse(spark, str(new_path)).read("id_ledger"), ENTRIES)


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialise(spark.range(3)))
        file = local_path(scoped_df.inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            Path(spark.conf.get("spark.checkpoint.dir"))
        )
    assert not file.exists()
    assert unscoped_df.count() == 3
