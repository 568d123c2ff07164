"""Predict a sighting's rejection probability from past validation outcomes, to prioritise sightings for review.

All features are categorical, so training rows are aggregated into counts per feature combination in one pass.
The logistic regression then iterates over those counts instead of the individual sightings.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import rules, text
from wildledger.functions import vocabulary as V
from wildledger.session import materialise

# To avoid leakage, features use only data available when a sighting is entered. Each training row is excluded
# from its own taxon's history (leave-one-out), so its features are computed as for a new sighting.
FEATURES = {
    "method": "determination",
    "accuracy": "precision",
    "experience": "lead_role",
    "team_experience": "array_join(team_roles, '&')",
    "photographed": "has_photo",
    "flock_size": "floor(log(4, greatest(head_count, 1)))",
    "familiarity": "floor(log(3, 1 + coalesce(n_judged, 0) - int(training)))",
    "off_altitude": """floor(sqrt(abs(
        elevation - try_divide(elevation_sum - if(training, elevation, 0), n_elevations - int(training))) / 100))""",
}

HASHED_FEATURES = 4096
REGULARISATION = 0.01


def predict_rejection(
    deliveries: DataFrame, roles: DataFrame, train_before: date
) -> DataFrame:
    """Train on labelled sightings dated before ``train_before`` and predict ``p_rejected`` for all others."""
    sightings = build_features(deliveries, roles, train_before)
    predictions = fit(sightings.filter("training")).transform(
        sightings.filter("NOT training")
    )
    return predictions.select(
        "id_obs", "label", vector_to_array("probability")[1].alias("p_rejected")
    )


def build_features(
    deliveries: DataFrame, roles: DataFrame, train_before: date
) -> DataFrame:
    """Return each sighting's features, ``label`` (null unless accepted or rejected) and ``training`` flag."""
    label = V.recode(F.col("statut_validation"), {V.REJECTED: 1, V.ACCEPTED: 0})
    columns = {
        "label": label,
        "training": (
            label.isNotNull() & (rules.sighting_day() < train_before)
        ).eqNullSafe(True),
        "taxon": text.parse_integer(F.col("cd_nom")),
        "observers": text.parse_id_list(F.col("observateur")),
        "has_photo": F.expr("coalesce(url_photo, '') <> ''"),
        "head_count": F.expr("greatest(effectif, effectif_min, effectif_max)"),
        "elevation": rules.usable_elevation(),
    }
    sightings = materialise(
        deliveries.select(
            "id_obs", "determination", "precision", *rules.alias_columns(columns)
        ).distinct()
    )
    taxon_history = materialise(
        sightings.filter("training")
        .groupBy("taxon")
        .agg(
            F.expr("count(*) AS n_judged"),
            F.expr("count(elevation) AS n_elevations"),
            F.expr("sum(elevation) AS elevation_sum"),
        )
    )
    observer_roles = (
        sightings.select(
            "id_obs", F.posexplode("observers").alias("position", "id_personne")
        )
        .join(roles, "id_personne")
        .groupBy("id_obs")
        .agg(
            F.expr(
                "get(collect_list(role) FILTER (WHERE position = 0), 0) AS lead_role"
            ),
            F.expr("sort_array(collect_set(role)) AS team_roles"),
        )
    )
    feature_exprs = [
        f"coalesce(string({expr}), 'unknown') AS {name}"
        for name, expr in FEATURES.items()
    ]
    return (
        sightings.join(taxon_history, "taxon", "left")
        .join(observer_roles, "id_obs", "left")
        .selectExpr("id_obs", "label", "training", *feature_exprs)
    )


def fit(training_df: DataFrame) -> PipelineModel:
    """Fit the model, adding one pseudo-observation per class so it stays defined when a class has no examples."""
    prior = training_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS label", "1L AS count"
    )
    counts = (
        training_df.groupBy("label", *FEATURES)
        .count()
        .unionByName(prior, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4, family="binomial"
    )
    # Use a new session: it is sent to executors with the model, and one that has observed a write is not serialisable.
    return Pipeline(stages=[hasher, regression]).fit(
        materialise(counts, training_df.sparkSession.newSession())
    )
