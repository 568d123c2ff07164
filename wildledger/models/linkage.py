"""Unsupervised probabilistic record linkage between accounts and stored persons.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969). Name, email address and organisation
each contribute a likelihood ratio: the probability of that agreement level among true matches (m) divided by
its probability by chance (u). The m-probability is fitted by expectation maximisation. The u-probability is
lower for rarer values, so a common name or a shared office address is weak evidence.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import text
from wildledger.operators.people import organisation_label
from wildledger.operators.skew import salted_join
from wildledger.reports.identity import folded_name, names_one_edit_apart
from wildledger.session import materialise

FIELDS = ("name", "mail", "organisation")
SAME = "same"
SIMILAR = "similar"
DIFFERENT = "different"
MISSING = "missing"

# Pseudo-count for a value that does not occur outside the candidate pair.
UNSEEN_VALUE_COUNT = 0.1
ITERATIONS = 50

_PATTERN_COLUMNS = [
    f"{field}_{suffix}" for field in FIELDS for suffix in ("agreement", "commonness")
]


class RecordCounts(NamedTuple):
    """The number of records on each side of the linkage."""

    n_accounts: int
    n_persons: int


def match_people(
    accounts: DataFrame, organisations: DataFrame, people: DataFrame
) -> DataFrame:
    """Return each account's best-matching stored person, with per-field agreement levels and the match probability.

    An account with no similar name or matching email address gets a null ``target_id`` and probability zero.
    """
    labels = organisations.select(
        "id_structure", organisation_label().alias("organisme")
    )
    enriched_accounts = accounts.join(labels, "id_structure", "left").withColumnRenamed(
        "email", "mail"
    )
    records = materialise(
        _normalise_match_fields(enriched_accounts, True).union(
            _normalise_match_fields(people, False)
        )
    )
    record_counts = RecordCounts(
        *records.selectExpr("count_if(is_account)", "count_if(NOT is_account)").first()
    )
    pairs = materialise(
        _compare_fields(
            _generate_candidate_pairs(
                records.where("is_account"), records.where("NOT is_account")
            ),
            records,
        )
    )
    # Safe to collect for any number of pairs: each field has four agreement levels and a few dozen frequency bins.
    patterns = pairs.groupBy(*_PATTERN_COLUMNS).count().toArrow()
    probabilities = pa.array(fit_probabilities(patterns.to_pandas(), record_counts))
    scores = pairs.sparkSession.createDataFrame(
        patterns.append_column("probability", probabilities)
    )
    output_columns = ", ".join(
        ["target_id", *[f"{field}_agreement" for field in FIELDS], "probability"]
    )
    best = F.expr(
        f"min_by(struct({output_columns}), struct(-probability, target_id)) AS best"
    )
    best_matches = (
        pairs.join(scores, _PATTERN_COLUMNS)
        .groupBy("source_id")
        .agg(best)
        .select("source_id", "best.*")
    )
    account_ids = records.where("is_account").selectExpr("id AS source_id")
    return account_ids.join(best_matches, "source_id", "left").fillna(
        {"probability": 0.0}
    )


def _normalise_match_fields(df: DataFrame, is_account: bool) -> DataFrame:
    normalised = [
        text.empty_to_null(F.lower(F.trim(column))) for column in ("mail", "organisme")
    ]
    return df.select("id_personne", F.lit(is_account), folded_name(), *normalised).toDF(
        "id", "is_account", *FIELDS
    )


def _generate_candidate_pairs(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one candidate ``person`` per account and agreement pattern.

    Persons with the same agreement pattern for an account score equally, so only the lowest id is kept. This
    finds the best match without cross-joining records that share a name. In a blocking key, each field is
    either a one-element array holding the value (null if missing) or an empty array acting as a wildcard.
    """
    index = persons
    for field in FIELDS:
        index = index.withColumn(
            f"{field}_key", F.expr(f"explode(array(array({field}), array()))")
        )
    blocking_keys = [f"{field}_key" for field in FIELDS]
    has_identifier = "get(name_key, 0) IS NOT NULL OR get(mail_key, 0) IS NOT NULL"
    first_per_key = (
        index.where(has_identifier)
        .groupBy(*blocking_keys)
        .agg(F.min(F.struct("id", *FIELDS)).alias("person"))
    )

    similar_names = names_one_edit_apart(
        *[side.selectExpr("name AS folded") for side in (accounts, persons)]
    )
    by_name = salted_join(
        accounts,
        similar_names.selectExpr(
            "source_name AS name", "array(target_name) AS name_key"
        ),
        ["name"],
        "id",
    )
    by_email = accounts.selectExpr(
        "*", "explode(array(array(NULL), array())) AS name_key"
    )
    probes = materialise(by_name).unionByName(by_email)
    for field in FIELDS[1:]:
        key_variants = f"array_distinct(array(array({field}), array(NULL), array()))"
        probes = probes.withColumn(f"{field}_key", F.expr(f"explode({key_variants})"))
    candidates = salted_join(
        probes.where(has_identifier), first_per_key, blocking_keys, "id"
    )
    return candidates.selectExpr("id AS source_id", *FIELDS, "person").distinct()


def _compare_fields(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Compute ``agreement`` per pair and field and, for agreeing fields, the ``commonness`` of the account's value."""
    values = records.unpivot(
        ["id", "is_account"], list(FIELDS), "field", "value"
    ).where("value IS NOT NULL")
    frequencies = (
        salted_join(
            values.where("is_account"),
            values.groupBy("field", "value").count(),
            ["field", "value"],
            "id",
        )
        .groupBy(F.col("id").alias("source_id"))
        .agg(
            *[
                F.expr(f"max(if(field = '{field}', count, 0)) AS {field}_bearers")
                for field in FIELDS
            ]
        )
    )
    columns = []
    for field in FIELDS:
        is_similar = (
            "levenshtein(name, person.name, 1) = 1" if field == "name" else "false"
        )
        columns += [
            f"""CASE WHEN {field} IS NULL OR person.{field} IS NULL THEN '{MISSING}'
                     WHEN {field} = person.{field} THEN '{SAME}'
                     WHEN {is_similar} THEN '{SIMILAR}' ELSE '{DIFFERENT}' END AS {field}_agreement""",
            # Frequency bin: floor(log2(1 + occurrences of the value outside the pair)).
            f"""CASE {field}_agreement WHEN '{SAME}' THEN floor(log2({field}_bearers - 1))
                     WHEN '{SIMILAR}' THEN floor(log2({field}_bearers)) ELSE 0 END AS {field}_commonness""",
        ]
    return candidates.join(frequencies, "source_id").selectExpr(
        "source_id", "person.id AS target_id", *columns
    )


def fit_probabilities(
    patterns: pd.DataFrame, record_counts: RecordCounts
) -> np.ndarray:
    """Estimate the match probability of each agreement pattern, given its number of pairs (``count``)."""
    n_pairs = max(record_counts.n_accounts * record_counts.n_persons, 1)
    n_records = max(sum(record_counts), 1)
    probability = np.full(len(patterns), 0.5)
    for _ in range(ITERATIONS):
        expected_matches = probability * patterns["count"].to_numpy(float)
        odds = np.full(len(patterns), expected_matches.sum() / n_pairs)
        for field in FIELDS:
            level_masks = {
                level: (patterns[f"{field}_agreement"] == level).to_numpy()
                for level in (SAME, SIMILAR, DIFFERENT)
            }
            match_counts = {
                level: expected_matches[mask].sum() + 1
                for level, mask in level_masks.items()
            }
            u_prob = (
                2.0 ** patterns[f"{field}_commonness"].to_numpy(float)
                - 1
                + UNSEEN_VALUE_COUNT
            ) / n_records
            for level, mask in level_masks.items():
                m_prob = match_counts[level] / sum(match_counts.values())
                # Agreement never lowers the match odds, and disagreement never raises them.
                odds[mask] *= (
                    m_prob
                    if level == DIFFERENT
                    else np.maximum(m_prob / u_prob[mask], 1)
                )
        probability = odds / (1 + odds)
    return probability
