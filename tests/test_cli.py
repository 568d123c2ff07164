"""End-to-end tests for the command-line interface."""

import json

import pytest

from tests.support import data_folder, local_path
from wildledger import Warehouse, schemas
from wildledger.cli import main
from wildledger.sources.delimited import write_csv_export
from wildledger.sources.tables import ParquetSource


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_dataset_lifecycle(spark, run, tmp_path):
    folder = data_folder("sf0.001")
    target_args = ["--target", tmp_path / "target"]
    dataset_args = ["--dataset", "main"]
    lookup_args = ["--lookups", folder]
    for table in schemas.SOURCE_TABLES:
        write_csv_export(
            ParquetSource(spark, folder).read(table), f"{tmp_path}/export/{table}.csv"
        )

    run("query", "load_counts", "--tables", folder, "--output", tmp_path / "counts")
    expected_counts = spark.read.parquet(f"{tmp_path}/counts").first()
    assert "observations" in run("adopt", *target_args, "--tables", folder)
    import_report = run(
        "import",
        "--source",
        tmp_path / "export",
        "--format",
        "csv",
        *target_args,
        *dataset_args,
        *lookup_args,
    )
    assert (import_report["n_after_load"], import_report["n_quarantined"]) == (
        expected_counts.n_total_after,
        expected_counts.n_faulty,
    )
    assert run("resume", *target_args) == "No import is unfinished"

    zone_report = run("relate-zones", *target_args, *dataset_args, *lookup_args)
    assert (
        zone_report["n_unsupported_geometry"] == import_report["n_unsupported_geometry"]
    )
    assert (
        sum(
            run(
                "upgrade-taxa", *target_args, *lookup_args, "--list-version", "12.0"
            ).values()
        )
        == import_report["n_after_load"]
    )
    run("reclassify", *target_args, *dataset_args, *lookup_args)
    assert local_path(run("open-data", *target_args)).is_dir()

    run("publish", *target_args, "--where", "true", "--columns", "cle_obs")
    assert run("withdraw", *target_args, *dataset_args) == {
        "n_withdrawn": import_report["n_loaded"]
    }
    run("compact", "observations", *target_args)
    run("export", "published", *target_args, "--output", tmp_path / "published")
    assert spark.read.parquet(f"{tmp_path}/published").count() == expected_counts.n_kept
    assert run("unused", *target_args)


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    folder = data_folder("sf0.001")
    run(
        "stream-alerts",
        "--inbox",
        f"{folder}/src_sightings*",
        "--target",
        tmp_path,
        "--lookups",
        folder,
    )
    assert Warehouse(spark, str(tmp_path)).read("threatened_alerts").count() > 0


def test_validation_error_is_reported_without_traceback(spark, capsys, tmp_path):
    (tmp_path / "settings.json").write_text('{"strict": true}')
    source_args = [
        "--source",
        data_folder("sf0.001"),
        "--settings",
        f"{tmp_path}/settings.json",
    ]
    assert (
        main(
            [
                "stage",
                *source_args,
                "--target",
                f"{tmp_path}/target",
                "--dataset",
                "main",
            ]
        )
        == 1
    )
    assert "faulty sightings" in capsys.readouterr().err


def test_nonexistent_target_is_not_treated_as_empty_warehouse(spark, capsys, tmp_path):
    assert main(["withdraw", "--target", f"{tmp_path}/typo", "--dataset", "main"]) == 1
    assert (
        "no warehouse" in capsys.readouterr().err and not (tmp_path / "typo").exists()
    )
