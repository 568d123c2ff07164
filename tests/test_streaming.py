"""Tests that streaming results match batch SQL regardless of arrival order, micro-batch boundaries and failures."""

import random
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from tests.support import (
    arrow_table,
    assert_rows,
    make_df,
    local_path,
    write_data_folder,
)
from wildledger import ImportConfig, SensitiveList, Warehouse, schemas
from wildledger.sources.tables import ParquetSource
from wildledger.streaming import ingest, monitors
from wildledger.streaming.feed import Feed

ID_COLUMNS = ["identifiant_origine", "identifiant_permanent"]


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(str(tmp_path / "inbox"))


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "target"))


def write_feed_file(feed, name, rows):
    """Write to a hidden file, then rename it so the stream never reads a partial file."""
    hidden_path = local_path(feed.path) / f".{name}"
    pq.write_table(arrow_table(schemas.SIGHTINGS, rows), hidden_path)
    hidden_path.rename(hidden_path.with_name(f"{name}.parquet"))


MONITORS = {
    "stream_monthly_taxon_counts": (
        monitors.MONTHLY_COUNTS,
        monitors.stream_monthly_counts,
        ["taxa"],
        [],
    ),
    "stream_threatened_alerts": (
        monitors.ALERTS,
        monitors.stream_alerts,
        ["taxa", "taxon_status"],
        [SensitiveList()],
    ),
    "stream_first_records": (
        monitors.FIRST_RECORDS,
        monitors.stream_first_records,
        ["taxa"],
        [],
    ),
    "stream_observer_campaigns": (
        monitors.CAMPAIGNS,
        monitors.stream_campaigns,
        [],
        [],
    ),
}


def test_running_stream_merges_campaigns_when_late_record_fills_gap(feed, target):
    def make_sighting(day):
        return {"id_obs": day, "observateur": "7", "date_obs": date(2010, 1, day)}

    stream = monitors.stream_campaigns(
        Feed(feed.path, interval="100 milliseconds"), target
    )
    try:
        write_feed_file(feed, "early", [make_sighting(1), make_sighting(7)])
        stream.processAllAvailable()
        assert target.read(monitors.CAMPAIGNS).count() == 2
        write_feed_file(feed, "late", [make_sighting(4), make_sighting(1)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(
        target.read(monitors.CAMPAIGNS), [(7, date(2010, 1, 1), date(2010, 1, 7), 3, 3)]
    )


def test_stream_skips_keys_of_orphaned_links_and_uses_injected_clock(
    spark, tmp_path, feed, target
):
    source = ParquetSource(
        spark,
        write_data_folder(
            tmp_path / "given", observation_people=[(1, 50, "Obs"), (2, 50, "Obs")]
        ),
    )
    noon = datetime(2030, 1, 1, 12, tzinfo=UTC)

    def ingest_sighting(id_obs):
        write_feed_file(feed, str(id_obs), [{"id_obs": id_obs}])
        ingest.stream_observations(
            feed, target, source, ImportConfig("main"), lambda: noon
        ).awaitTermination()

    target.adopt(source.folder, ["observation_people"])
    ingest_sighting(10)
    ingest_sighting(11)
    with target.begin("another job") as run:
        run.append(
            "observation_people",
            make_df(spark, schemas.OBSERVATION_PEOPLE, [(5, 50, "Obs")]),
        )
    ingest_sighting(12)
    assert_rows(
        target.read("observations"),
        [(3, noon), (4, noon), (6, noon)],
        "cle_obs",
        "dee_date_transformation",
    )


@pytest.mark.parametrize(
    "query",
    [*sorted(MONITORS.keys() - {"stream_threatened_alerts"}), "stream_id_ledger"],
)
def test_single_row_batch_rewrites_one_bucket(spark, tmp_path, feed, target, query):
    def make_sighting(id_obs, year):
        date_and_commune = {"date_obs": date(year, 1, 1), "code_insee": str(year)}
        return {
            "id_obs": id_obs,
            "cd_nom": "-1",
            "effectif": 1,
            "observateur": "7",
        } | date_and_commune

    entries_without_public_id = [("main", "1", None), ("main", "2", None)]
    source = ParquetSource(
        spark,
        write_data_folder(tmp_path / "given", id_ledger=entries_without_public_id),
    )
    table, start_stream, lookups, extra_args = MONITORS.get(
        query, ("id_ledger", ingest.stream_ledger, [], ["main"])
    )
    target.adopt(source.folder, ["id_ledger"])
    folders = []
    batches = {
        "many": [make_sighting(2 + (n << 20), 2005 + n) for n in range(8)],
        "one": [make_sighting(1, 2005)],
    }
    for name, rows in batches.items():
        write_feed_file(feed, name, rows)
        start_stream(
            feed, target, *map(source.read, lookups), *extra_args
        ).awaitTermination()
        folders.append(set(target.version().folders(table)))
    before, after = folders
    assert len(before) > 4 and len(before - after) == len(after - before) == 1
