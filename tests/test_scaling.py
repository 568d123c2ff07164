"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import data_folder, settings
from wildledger import ImportConfig
from wildledger.operators import datasets, keys, skew
from wildledger.queries import get_query_catalogue
from wildledger.session import materialise
from wildledger.sources.tables import ParquetSource

# Disable automatic broadcast joins and partition coalescing so that plans match those for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan(spark, capsys):
    def explain(query):
        if isinstance(query, str):
            query = get_query_catalogue()[query](spark, data_folder("sf0.001"))
        with settings(spark, LARGE_TABLE_CONF):
            query.select("*").explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query",
    [
        "approx_dataset_overlap",
        "attach_dataset",
        "conform_observations",
        "cross_dataset_duplicates",
        "export_occurrences",
        "habitat_suitability",
        "nearest_place",
        "observer_activity",
        "observer_networks",
        "shape_zone_relationships",
        "similar_person_names",
        "surrogate_keys",
        "zone_taxon_inventory",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, plan, monkeypatch, query
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    result_df = get_query_catalogue()[query](spark, data_folder("sf0.001"))
    for df in [*written_dfs, result_df]:
        assert not re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython",
            plan(df),
        )


def test_dataset_registration_uses_equi_join(spark, plan):
    registry_df = ParquetSource(spark, data_folder("sf0.001")).read("datasets")
    candidate_df = datasets.build_dataset_candidate(
        spark, ImportConfig("it's ${new} \\?")
    )
    missing_df = datasets.build_missing_entries(registry_df, candidate_df, "casual")
    assert "NestedLoop" not in plan(missing_df)
    assert missing_df.first()[:3] == ("it's ${new} \\?", None, None)


def test_conform_observations_shuffles_wide_rows_once(plan):
    exchanges = re.findall(r"\) Exchange\nInput.*", plan("conform_observations"))
    # The wide comment column appears under its source or target name, or nested in the first() aggregation buffer.
    assert (
        sum(
            bool(re.search("remarque_obs#|commentaire#|sighting#|first#", exchange))
            for exchange in exchanges
        )
        == 1
    )


def test_scan_prunes_unused_columns(plan):
    assert (
        "ReadSchema: struct<id_obs:bigint,effectif_min:int,effectif_max:int,effectif:int>"
        in plan("harmonise_counts")
    )


def test_dataset_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: .*\(jdd_id,main\)", plan("filter_dataset"))


def test_sample_applies_partial_group_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("validation_review_sample"))


def test_lookup_is_broadcast_only_within_size_limit(spark, plan):
    df = spark.range(1000)
    assert "BroadcastHashJoin" in plan(
        df.join(skew.broadcast_if_small(spark.range(10), max_bytes=320), "id")
    )
    assert "BroadcastHashJoin" not in plan(
        df.join(skew.broadcast_if_small(spark.range(11), max_bytes=320), "id")
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    df = materialise(
        spark.range(40_000).selectExpr("id", "if(id < 30000, 0, id) AS key")
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert max_partition_fraction(df.join(df.groupBy("key").count(), "key")) > 0.75
        assert (
            max_partition_fraction(
                skew.salted_join(df, df.groupBy("key").count(), ["key"], "id")
            )
            < 0.2
        )
        assert max_partition_fraction(skew.with_group_summary(df, ["key"], "id")) < 0.2


def test_salted_fanout_join_distributes_output_across_partitions(spark):
    left_df = materialise(spark.range(0, 1000, 1, 1).selectExpr("id", "'same' AS name"))
    right_df = left_df.withColumnRenamed("id", "other")
    assert max_partition_fraction(left_df.join(right_df, "name")) == 1
    pairs_df = skew.salted_fanout_join(left_df, right_df, ["name"], "id")
    assert pairs_df.count() == 1000**2 and max_partition_fraction(pairs_df) < 0.25


def test_surrogate_key_assignment_is_balanced_for_skewed_ids(spark):
    ids_df = spark.range(1_000_000).union(spark.range(2**62, 2**62 + 1))
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_fraction(
                keys.surrogate_keys(ids_df, "id", "key").filter("key > 0")
            )
            < 0.25
        )
