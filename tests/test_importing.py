"""End-to-end import job tests on small inputs. All people, addresses and passwords are synthetic."""

import json
import re
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    UUID_V4,
    CrashAfterWrite,
    assert_rows,
    row_multiset,
    make_df,
    local_path,
    write_data_folder,
)
from wildledger import (
    Corrections,
    FaultySightings,
    ImportConfig,
    LoadReport,
    Publication,
    SensitiveList,
    Warehouse,
    import_dataset,
    load_observations,
    resume_import,
    schemas,
    stage_sources,
    withdraw_dataset,
)
from wildledger.plans import maintenance
from wildledger.sources.tables import DataFrameSource, ParquetSource

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1, tzinfo=UTC) for month in (1, 2, 3))
CONFIG = ImportConfig("main", JANUARY, title="Casual records")

LOOKUPS = {
    "src_people": [
        (1, "Martin", "Éloi", None, 1),
        (2, " lopez", "Ana", "ana@x.example", 1),
        (3, None, "Solo", None, 1),
    ],
    "src_organisations": [(1, "PERSO")],
    "src_places": [("L1", "Grand Étang")],
    "taxa": [(10, 10), (11, 10), (12, 12)],
    "taxon_status": [(12, "CR")],
    "zones": [(7, "commune", "001", None, "POLYGON((0 0,10 0,10 10,0 10,0 0))")],
}
EXISTING_TABLES = {
    "datasets": [("other", "Other")],
    "people": [{"id_personne": 50, "nom": "MARTIN", "prenom": "Éloi"}],
    "observations": [
        {"cle_obs": 59, "identifiant_origine": "1", "sensi_niveau": "4"},
        {
            "cle_obs": 60,
            "jdd_id": "other",
            "identifiant_origine": "1",
            "identifiant_permanent": "theirs",
            "sensi_niveau": "0",
        },
        {
            "cle_obs": 90,
            "jdd_id": "main",
            "identifiant_origine": "8",
            "identifiant_permanent": "gone",
            "sensi_niveau": "0",
        },
    ],
    "id_ledger": [
        ("other", "1", "theirs"),
        ("main", "2", "remembered"),
        ("main", "8", "gone"),
    ],
    "observation_people": [
        (59, 50, "Obs"),
        (60, 50, "Det"),
        (90, 50, "Val"),
        (61, 50, "Val"),
        (999, 51, "Obs"),
    ],
}
EXPECTED_LINKS = [(59, 50), (60, 50), (999, 51), (61, 50), (61, 52), (62, 50), (62, 52)]


def sighting(id_obs, **values):
    defaults = {
        "cd_nom": "11",
        "observateur": "1&2",
        "diffusable": True,
        "effectif": 1,
        "geometrie": "POINT(5 5)",
    }
    return {"id_obs": id_obs} | defaults | values


@pytest.fixture
def source(tmp_path_factory):
    return lambda *rows: write_data_folder(
        tmp_path_factory.mktemp("source"), src_sightings=rows, **LOOKUPS
    )


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "target")).adopt(
        write_data_folder(tmp_path / "earlier", **EXISTING_TABLES)
    )


def read_observations_by_origin(target):
    return {
        row["identifiant_origine"]: row
        for row in target.read("observations", ["main"]).toArrow().to_pylist()
    }


def test_import_updates_all_tables_and_preserves_other_datasets(spark, source, target):
    raw_sightings = [
        sighting(1),
        sighting(1),
        sighting(2, diffusable=None, geometrie="LINESTRING(1 1,2 2)"),
        sighting(3, cd_nom=""),
    ]
    report = import_dataset(spark, source(*raw_sightings), target, CONFIG)
    assert report == LoadReport(
        3, 2, 4, n_loaded=2, n_quarantined=1, n_unsupported_geometry=1
    )
    observation = read_observations_by_origin(target)["1"]
    new_id = observation["identifiant_permanent"]
    expected_ledger = [
        ("other", "1", "theirs"),
        ("main", "1", new_id),
        ("main", "2", "remembered"),
    ]
    assert_rows(
        target.read("id_ledger"),
        expected_ledger,
        "jdd_id",
        "identifiant_origine",
        "identifiant_permanent",
    )
    assert_rows(
        target.read("observations"),
        [(59, None), (60, "other"), (61, "main"), (62, "main")],
        "cle_obs",
        "jdd_id",
    )
    assert_rows(
        target.read("people"),
        [(50, None), (52, "LOPEZ Ana"), (53, "Solo")],
        "id_personne",
        "identite",
    )
    assert_rows(
        target.read("observation_people"), EXPECTED_LINKS, "cle_obs", "id_personne"
    )
    assert_rows(target.read("observation_zones"), [(61, 7, "commune", "main")])
    assert_rows(
        target.read("published"), [("theirs",), (new_id,)], "identifiant_permanent"
    )
    assert_rows(
        target.read("quarantine"),
        [(3, [["cd_nom", "", "not an integer"]])],
        "id_obs",
        "faults",
    )
    assert_rows(
        target.read("datasets", ["main"]),
        [
            (
                "main",
                "Casual records",
                None,
                observation["jdd_metadonnee_dee_id"],
                "occasional",
            )
        ],
    )
    assert re.fullmatch(UUID_V4, observation["jdd_metadonnee_dee_id"])


@pytest.mark.parametrize("retain", [False, True])
def test_reinserted_record_reuses_id_only_if_retained(spark, source, tmp_path, retain):
    target, ids = Warehouse(spark, str(tmp_path)), []
    for source_ids in ([1, 2], [2], [1, 2]):
        import_dataset(
            spark,
            source(*map(sighting, source_ids)),
            target,
            replace(CONFIG, retain_absent_ids=retain),
        )
        ids.append(
            {
                origin: row["identifiant_permanent"]
                for origin, row in read_observations_by_origin(target).items()
            }
        )
    assert ids[1] == {"2": ids[0]["2"]} and ids[2]["2"] == ids[0]["2"]
    assert (ids[2]["1"] == ids[0]["1"]) == retain


def test_strict_import_reports_validation_errors_without_committing(
    spark, source, target
):
    with pytest.raises(
        FaultySightings, match="id_obs 2: elevation out of range"
    ) as exc_info:
        import_dataset(
            spark,
            source(sighting(1), sighting(2, elevation=10_000)),
            target,
            replace(CONFIG, strict=True),
        )
    assert target.version().number == 1 and target.unfinished() is None
    assert_rows(spark.read.parquet(exc_info.value.folder), [(2,)], "id_obs")


@pytest.mark.parametrize(
    "last_written", ["people", "observations", "observation_people", "published"]
)
def test_interrupted_import_resumes_from_stored_state(
    spark, source, target, last_written
):
    folder = source(sighting(1), sighting(2))
    with pytest.raises(InterruptedError):
        import_dataset(spark, folder, CrashAfterWrite(last_written, target), CONFIG)
    assert list(read_observations_by_origin(target)) == ["8"]
    run = target.unfinished()
    # Adopted links are written in several steps; every other table is final once it is written.
    written_tables = {
        table for table in run.tables if run.folders(table) != run.before.folders(table)
    }
    written_folders = {
        table: run.folders(table) for table in written_tables - {"observation_people"}
    }
    assert last_written in written_tables
    write_data_folder(local_path(folder), **LOOKUPS)

    assert resume_import(spark, target.folder.path) == LoadReport(3, 2, 4, 2, 0, 0)
    assert {
        table: target.version().folders(table) for table in written_folders
    } == written_folders
    assert_rows(
        target.read("observation_people"), EXPECTED_LINKS, "cle_obs", "id_personne"
    )
    assert (
        read_observations_by_origin(target)["1"]["dee_date_transformation"] == JANUARY
    )
    expected_counts = {
        "people": 3,
        "datasets": 2,
        "id_ledger": 3,
        "observation_zones": 2,
        "published": 3,
    }
    assert {
        table: target.read(table).count() for table in expected_counts
    } == expected_counts
    assert resume_import(spark, target.folder.path) is None
    assert target.version().number == 2


def test_staging_drops_private_columns_and_evolves_people_schema(
    spark, source, tmp_path
):
    make_df(spark, schemas.PEOPLE[:-1], EXISTING_TABLES["people"]).write.parquet(
        f"{tmp_path}/people.parquet"
    )
    target = Warehouse(spark, f"{tmp_path}/target").adopt(str(tmp_path))
    tables = ParquetSource(spark, source(sighting(1)))
    stage_sources(
        spark,
        DataFrameSource(
            tables,
            src_people=tables.read("src_people").withColumn("mot_de_passe", F.lit("x")),
        ),
        target,
        CONFIG,
    )
    assert (
        spark.read.parquet(*target.version().folders("src_people")).columns
        == schemas.ACCOUNTS.names
    )
    assert_rows(
        target.read("people"),
        [(50, None), (51, 2), (52, 3)],
        "id_personne",
        "identifiant_origine",
    )
    assert_rows(target.read("person_crosswalk"), [(1, 50), (2, 51)])


def test_load_requires_staged_dataset_and_fails_atomically(spark, source, target):
    folder = source(sighting(1))
    stage_sources(spark, folder, target, CONFIG)
    staged_state = target.version().state()
    with pytest.raises(ValueError, match="stage them first"):
        load_observations(spark, target, folder, replace(CONFIG, dataset_id="other"))
    with pytest.raises(AnalysisException):
        load_observations(
            spark,
            target,
            folder,
            replace(CONFIG, publication=Publication("no_such_column")),
        )
    assert target.version().state() == staged_state


def test_withdraw_dataset_matches_empty_import(spark, source, target, tmp_path):
    other_target = Warehouse(spark, str(tmp_path / "twin")).adopt(
        str(tmp_path / "earlier")
    )
    maintenance.refresh_published(other_target, Publication())
    import_dataset(spark, source(), target, CONFIG)
    for _ in range(2):
        withdraw_dataset(other_target, "main")
        for table in (*maintenance.TABLES_BY_DATASET, "published"):
            assert row_multiset(other_target.read(table)) == row_multiset(
                target.read(table)
            )
    assert_rows(other_target.read("published"), [("theirs",)], "identifiant_permanent")


def test_incremental_import_updates_only_changed_rows(spark, source, target):
    def run_incremental_import(run_time, *rows):
        import_dataset(
            spark,
            source(*rows),
            target,
            replace(CONFIG, run_time=run_time, incremental=True),
        )
        return read_observations_by_origin(target)

    before = run_incremental_import(
        JANUARY, sighting(2), sighting(3, diffusable=False), sighting(4)
    )
    updated_rows = [
        sighting(1),
        sighting(2, diffusable=False),
        sighting(3, diffusable=False),
    ]
    after = run_incremental_import(FEBRUARY, *updated_rows)
    assert {origin: row["cle_obs"] for origin, row in after.items()} == {
        "2": 91,
        "3": 92,
        "1": 94,
    }
    assert after["3"] == before["3"]
    audit_cols = [
        "identifiant_permanent",
        "dee_date_transformation",
        "dee_date_derniere_modification",
        "sensi_niveau",
    ]
    assert [after["2"][column] for column in audit_cols] == [
        "remembered",
        JANUARY,
        FEBRUARY,
        "4",
    ]
    assert run_incremental_import(MARCH, *updated_rows) == after


def test_merge_backfills_missing_permanent_id_from_ledger(spark, source, tmp_path):
    rows = [
        {
            "cle_obs": key,
            "jdd_id": "main",
            "identifiant_origine": str(key),
            "geom": "POINT(5 5)",
        }
        for key in (1, 2)
    ]
    existing_folder = write_data_folder(
        tmp_path / "earlier", observations=rows, id_ledger=[("main", "1", "KEPT-ID")]
    )
    target = Warehouse(spark, str(tmp_path / "target")).adopt(existing_folder)
    config = replace(CONFIG, incremental=True, compared=["geom"])
    import_dataset(spark, source(sighting(1), sighting(2)), target, config)
    ids = {
        origin: row["identifiant_permanent"]
        for origin, row in read_observations_by_origin(target).items()
    }
    assert ids["1"] == "KEPT-ID" and re.fullmatch(UUID_V4, ids["2"])
    assert_rows(
        target.read("id_ledger"),
        ids.items(),
        "identifiant_origine",
        "identifiant_permanent",
    )
    assert_rows(
        target.read("observations"),
        [(None, None)] * 2,
        "cd_ref",
        "dee_date_derniere_modification",
    )


@pytest.mark.parametrize("incremental", [False, True])
def test_sensitive_taxa_stay_unpublished_until_list_is_cleared(
    spark, source, target, incremental
):
    config = replace(CONFIG, incremental=incremental)
    folder = source(sighting(1), sighting(2, cd_nom="12"))
    maintenance.reclassify_sensitivity(
        target,
        "main",
        make_df(spark, schemas.TAXON_STATUS, [(10, "EN")]),
        SensitiveList(),
        JANUARY,
    )
    import_dataset(spark, folder, target, config)
    assert_rows(target.read("published"), [(None,), (12,)], "cd_ref")
    import_dataset(
        spark,
        folder,
        target,
        replace(config, sensitive_list=SensitiveList(threats=(), protections=())),
    )
    assert_rows(target.read("published"), [(None,), (10,), (12,)], "cd_ref")


def test_strict_import_of_valid_source_commits_and_persists_zone_grid(
    spark, source, target
):
    report = import_dataset(
        spark, source(sighting(1), sighting(2)), target, replace(CONFIG, strict=True)
    )
    assert (
        report.n_loaded,
        report.n_quarantined,
        set(read_observations_by_origin(target)),
    ) == (2, 0, {"1", "2"})
    grid_folders = target.version().folders("zone_cells")
    maintenance.refresh_zones(
        target, make_df(spark, schemas.ZONES, LOOKUPS["zones"]), ["main"]
    )
    assert (
        target.version().folders("zone_cells") == grid_folders
        and target.read("observation_zones").count() == 2
    )


def test_import_applies_optional_rules(spark, source, target):
    config = replace(
        CONFIG,
        corrections=Corrections.all(),
        sensitive_list=SensitiveList(),
        attributes={"phenologie": "état obs.", "effectif_min": "au moins"},
        publication=Publication(
            "sensi_niveau = '0' AND jdd_id = 'main'", ["cle_obs", "statut_observation"]
        ),
    )
    rows = [
        sighting(
            1, effectif=None, effectif_min=2, phenologie="MÂLE", localisation="ravine"
        ),
        sighting(2, cd_nom="12"),
    ]
    import_dataset(spark, source(*rows), target, config)
    subject = json.loads(read_observations_by_origin(target)["1"]["descriptif_sujet"])
    assert (subject["occ_sexe"], subject["obs_contexte"]) == (3, "ravine")
    assert_rows(target.read("published"), [(61, "Pr")])
    assert_rows(
        target.read("observation_attributes"),
        [(61, "état obs.", "MÂLE", "main"), (61, "au moins", "2", "main")],
    )


def test_import_preserves_current_publication_rule(spark, source, target):
    maintenance.refresh_published(target, Publication("jdd_id = 'main'", ["cle_obs"]))
    import_dataset(spark, source(sighting(1)), target, CONFIG)
    assert_rows(target.read("published"), [(61,)])


def test_deduplication_removes_people_duplicated_by_repeated_staging(
    spark, source, target
):
    for _ in range(2):
        stage_sources(spark, source(), target, CONFIG)
    assert target.read("people").filter("identite = 'Solo'").count() == 2
    maintenance.deduplicate_stored_people(target)
    assert row_multiset(target.read("people")) == row_multiset(
        target.version(2).read("people")
    )


def test_config_round_trips_through_json():
    config = replace(
        CONFIG,
        sensitive_list=SensitiveList(),
        corrections=Corrections.all(),
        publication=Publication(),
    )
    serialized = json.dumps(config.to_dict())
    assert (
        json.dumps(ImportConfig.from_dict(json.loads(serialized)).to_dict())
        == serialized
    )
    with pytest.raises(ValueError, match="time zone"):
        ImportConfig("main", datetime(2025, 1, 1))
