"""Tests that evaluate models, sketches and sampling on held-out data. All people are synthetic."""

import math
import random
import string
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, row_multiset, data_folder, make_df, run_sql
from wildledger import schemas
from wildledger.functions import geometry, rules
from wildledger.models import habitat, linkage, rejection, terrain
from wildledger.operators.taxa import get_sensitive_taxa
from wildledger.queries import with_shared_sql
from wildledger.reports import atlas, estimates, validation
from wildledger.sources.tables import ParquetSource, conform_schema

CUTOFF_DATE = date(2022, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return ParquetSource(spark, data_folder("sf0.1"))


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_rejection_model_predicts_holdout_without_label_leakage(tables):
    raw_df = tables.read("src_sightings")
    roles_df = tables.read("src_people", schemas.ACCOUNT_ROLES)
    label_cols = ("statut_validation", "decision_validation", "validateur")
    masked_df = raw_df.withColumns(
        {
            name: F.when(rules.sighting_day() < CUTOFF_DATE, F.col(name))
            for name in label_cols
        }
    )
    predictions, masked_predictions = (
        rejection.predict_rejection(df, roles_df, CUTOFF_DATE)
        .orderBy("id_obs")
        .toPandas()
        for df in (raw_df, masked_df)
    )
    labelled = predictions.dropna()
    assert area_under_roc(labelled.p_rejected, labelled.label == 1) >= 0.7
    assert (predictions.p_rejected - masked_predictions.p_rejected).abs().max() < 1e-6


def test_team_experience_feature_includes_all_listed_observers(spark):
    roles_df = make_df(
        spark, schemas.ACCOUNT_ROLES, [(1, "novice"), (2, "novice"), (3, "expert")]
    )
    rows = [
        {"id_obs": i, "observateur": observers}
        for i, observers in enumerate(["1&2", "1&2&9&3", None])
    ]
    features_df = rejection.build_features(
        make_df(spark, schemas.SIGHTINGS, rows), roles_df, CUTOFF_DATE
    )
    assert_rows(
        features_df,
        [(0, "novice"), (1, "expert&novice"), (2, "unknown")],
        "id_obs",
        "team_experience",
    )


def test_terrain_model_predicts_holdout_elevations(tables):
    raw_df = tables.read("src_sightings")
    positions_df = raw_df.select("id_obs", "geometrie")
    predictions = (
        terrain.estimate_elevations(raw_df, CUTOFF_DATE)
        .join(positions_df, "id_obs")
        .toPandas()
    )
    recorded = predictions.recorded.dropna()
    assert (predictions.predicted - recorded).abs().median() <= 0.1 * (
        recorded - recorded.median()
    ).abs().median()
    assert predictions.groupby("geometrie").predicted.nunique().max() == 1


def test_terrain_model_ignores_outliers_and_extrapolates_to_distant_points(spark):
    samples_df = make_df(
        spark,
        "x double, y double, height int",
        [(10, 10, 100), (20, 20, 100), (30, 30, 9000)],
    )
    points_df = make_df(
        spark, "id int, x double, y double", [(1, 50, 50), (2, -1e300, 1e300)]
    )
    assert_rows(
        terrain.predict_height(points_df, terrain.fit_terrain(samples_df), "id"),
        [(1, 100), (2, 100)],
        "id",
        "predicted",
    )


def test_habitat_suitability_predicts_future_presence_cells(tables):
    observations_df = tables.read("observations")
    is_train = F.col("date_debut") < date(2019, 1, 1)
    key_cols = ["cd_ref", "cell_x", "cell_y"]
    scores = habitat.habitat_suitability(
        observations_df.where(is_train), tables.read("taxon_status"), 5000
    ).toPandas()
    n_taxa = get_sensitive_taxa(tables.read("taxon_status"), habitat.THREATENED).count()
    assert (
        len(scores)
        == len(scores[key_cols].drop_duplicates())
        == n_taxa * len(scores[key_cols[1:]].drop_duplicates())
    )
    assert (
        scores.scored == (scores.groupby("cd_ref").n_records.transform("sum") > 0)
    ).all()
    holdout_df = atlas.filter_presence_points(
        observations_df.where(~is_train)
    ).withColumns(geometry.grid_cell(5000))
    holdout_cells = holdout_df.select(*key_cols).distinct().toPandas()
    candidates = (
        scores[["cd_ref"]]
        .drop_duplicates()
        .merge(holdout_cells[key_cols[1:]].drop_duplicates(), how="cross")
        .merge(scores, on=key_cols, how="left")
        .merge(holdout_cells.assign(found=1), on=key_cols, how="left")
        .fillna(0)
        .query("n_records == 0")
    )
    taxon_aucs = [
        area_under_roc(rows.suitability, rows.found == 1)
        for _, rows in candidates.groupby("cd_ref")
        if rows.found.any()
    ]
    assert len(taxon_aucs) > 30 and sum(taxon_aucs) / len(taxon_aucs) >= 0.65


def test_linkage_matches_misspelt_and_changed_names_and_rejects_name_collisions(spark):
    rng = random.Random(5)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    accounts, people, expected_matches = [], [], {}
    for i in range(900):
        surname, given_name, email, org_id = (
            random_word(),
            random_word(),
            f"{random_word()}@x.example",
            i % 30,
        )
        scenario = ["exact", "misspelt", "renamed", "moved", "namesake", "colleague"][
            i // 150
        ]
        account = {
            "id_personne": i,
            "nom": surname,
            "prenom": given_name,
            "email": email,
            "id_structure": org_id,
        }
        person = {
            "id_personne": -i,
            "nom": surname.upper(),
            "prenom": given_name,
            "mail": email,
            "organisme": f"club {org_id}",
        }
        non_match = {
            "nom": random_word(),
            "prenom": random_word(),
            "mail": f"{random_word()}@x.example",
            "organisme": random_word(),
        }
        if scenario == "namesake":
            account |= {"nom": "Common", "prenom": "Name"}
        if scenario == "colleague":
            account |= {"email": "desk@x.example"}
        person |= {
            "misspelt": {"nom": surname[1:].upper(), "mail": None},
            "renamed": {"nom": random_word()},
            "moved": {"mail": non_match["mail"]},
            "namesake": non_match | {"nom": "COMMON", "prenom": "Name"},
            "colleague": non_match | {"mail": "desk@x.example"},
        }.get(scenario, {})
        accounts.append(account)
        people.append(person)
        if scenario not in ("namesake", "colleague"):
            expected_matches[i] = -i
    orgs_df = make_df(
        spark,
        schemas.ORGANISATIONS,
        [(org_id, f"Club {org_id}") for org_id in range(30)],
    )
    matches_df = linkage.match_people(
        make_df(spark, schemas.ACCOUNTS, accounts),
        orgs_df,
        make_df(spark, schemas.PEOPLE, people),
    )
    assert matches_df.count() == len(accounts)
    assert_rows(
        matches_df.where("probability > 0.5"),
        expected_matches.items(),
        "source_id",
        "target_id",
    )


def test_linkage_rejects_rare_name_collisions_and_scores_every_account(spark):
    rng = random.Random(6)
    surnames, given_names = (
        ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n)]
        for n in (150, 40)
    )

    def make_person(i):
        return (
            rng.choice(surnames),
            rng.choice(given_names),
            f"{i}@x.example",
            rng.randrange(30),
        )

    population = [make_person(i) for i in range(1500)]
    accounts = [(i, *population[i]) for i in range(1000)]
    people = [
        {
            "id_personne": i,
            "nom": surname,
            "prenom": given_name,
            "organisme": f"club {org_id}",
        }
        | {"mail": email if i % 4 else f"new.{email}"}
        for i, (surname, given_name, email, org_id) in enumerate(population[500:], 500)
    ]
    orgs_df = make_df(
        spark,
        schemas.ORGANISATIONS,
        [(org_id, f"Club {org_id}") for org_id in range(30)],
    )
    input_dfs = (
        make_df(spark, schemas.ACCOUNTS, accounts),
        orgs_df,
        make_df(spark, schemas.PEOPLE, people),
    )
    matches = (
        linkage.match_people(*input_dfs).toPandas().set_index("source_id").sort_index()
    )
    assert list(matches.index) == list(range(1000))
    non_matches = matches[:500]
    true_matches = matches[500:]
    name_collisions = non_matches.query(
        "name_agreement == 'same' and organisation_agreement == 'different'"
    )
    assert len(name_collisions) > 40 and name_collisions.probability.max() < 0.5
    assert (non_matches[non_matches.target_id.isna()].probability == 0).all()
    assert (
        (true_matches.target_id == true_matches.index)
        & (true_matches.probability > 0.5)
    ).mean() > 0.98


def test_linkage_agrees_with_holdout_curator_labels(spark, tables):
    matches_df = linkage.match_people(
        *map(tables.read, ["src_people", "src_organisations", "people"])
    )
    labels_df = spark.read.parquet(tables.path("person_reviews")).where(
        "same_person IS NOT NULL"
    )
    labelled = matches_df.join(labels_df, ["source_id", "target_id"]).toPandas()
    is_match = labelled.probability > 0.5
    assert (
        labelled.same_person[is_match].mean() > 0.9
        and is_match[labelled.same_person].mean() > 0.8
    )
    assert area_under_roc(labelled.probability, labelled.same_person) > 0.8


def test_sampling_is_unbiased_and_ignores_row_order_and_duplicates(tables):
    raw_df = tables.read("src_sightings")
    taxa_df = tables.read("taxa")
    sample = validation.sample_pending(raw_df, taxa_df).toArrow()
    duplicated_df = raw_df.union(raw_df.where("diffusable")).repartition(5)
    assert row_multiset(
        validation.sample_pending(duplicated_df, taxa_df)
    ) == row_multiset(sample)
    rank_sql = """SELECT cd_ref, id_obs, rank() OVER (PARTITION BY cd_ref ORDER BY id_obs) AS place
               FROM sightings WHERE validite_niveau IN ('3', '6')"""
    pending = sample.to_pandas().merge(
        run_sql(tables.folder, with_shared_sql(rank_sql)).to_pandas()
    )
    assert len(pending) == pending.id_obs.nunique() == sample.num_rows
    subsampled = pending[pending.n_pending > 5]
    assert ((subsampled.place - 0.5) / subsampled.n_pending).mean() == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(subsampled))
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    observations_df = spark.range(200_000).selectExpr(
        "if(id < 100000, 'a', 'b') AS jdd_id",
        "if(id < 100000, id, id - 40000) AS cd_ref",
        "'POINT(1 1)' AS geom",
    )
    cardinalities = estimates.estimate_dataset_overlap(observations_df).first()[2:]
    assert cardinalities == pytest.approx((100_000, 100_000, 160_000, 40_000), rel=0.05)
    sightings_df = spark.range(1, 100_001).selectExpr(
        "id AS id_obs",
        "-id AS cd_nom",
        "concat(id, '&', -id) AS observateur",
        "'001' AS code_insee",
        "DATE'2020-01-01' AS date_obs",
    )
    richness_df = estimates.estimate_commune_richness(
        conform_schema(sightings_df, schemas.SIGHTINGS),
        make_df(spark, schemas.TAXA, []),
    )
    for row in richness_df.collect():
        assert row[2:] == pytest.approx((100_000, 100_000, 200_000), rel=0.05)
