"""Test that streaming jobs recover from a failure after the sink commits a batch but before Spark checkpoints it."""

import pytest
from pyspark.errors import StreamingQueryException
from hexloom.operators.anchors import find_anchors
from hexloom.plans.sql import get_reference_sql
from hexloom.sources.tables import Tables
from hexloom.streaming import scoring
from hexloom.streaming.addresses import AddressEnricher
from hexloom.streaming.pings import HourlyCounter, PingIndexer, ProfileUpdater
from tests.helpers import assert_same_rows, expected_rows


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/landing", f"{tmp_path}/output"


def run_with_restart(make_job, df, first_batch_filter, get_last_sink):
    """Ingest ``df`` in two batches, failing and restarting the job after its last sink commits the first batch."""
    job = make_job()
    sink = get_last_sink(job)
    original_commit = sink._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped")

    sink._commit = commit_then_fail
    df.filter(first_batch_filter).write.parquet(job.landing_path, mode="append")
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()
    df.filter(f"NOT ({first_batch_filter})").write.parquet(
        job.landing_path, mode="append"
    )
    restarted_job = make_job()
    restarted_job.catch_up()
    return restarted_job


def test_out_of_order_pings_are_stored_exactly_once(spark, world, folders):
    pings = Tables(spark, world)["pings"]
    job = run_with_restart(
        lambda: PingIndexer(spark, *folders),
        pings,
        "day(delivered_on) > 15",
        lambda j: j.reports,
    )
    assert_same_rows(job.read(), expected_rows("stream_index_pings", world))
    assert job.quarantine.read().count() == 12


def test_hourly_counts_recover_after_restart_and_account_for_every_ping(
    spark, world, folders
):
    pings = Tables(spark, world)["pings"]
    early_filter = "delivered_on < DATE '2023-03-18'"
    job = run_with_restart(
        lambda: HourlyCounter(spark, *folders), pings, early_filter, lambda j: j.updates
    )
    expected = expected_rows("stream_hourly_cell_devices", world)
    assert_same_rows(job.read(), expected)
    assert job.set_aside.read().count() == pings.count() - sum(
        row[2] for row in expected
    )


def test_running_hourly_counter_processes_late_arriving_file(spark, world, folders):
    pings = Tables(spark, world)["pings"]
    job = HourlyCounter(spark, *folders)
    pings.filter("delivered_on >= DATE '2023-03-16'").write.parquet(job.landing_path)
    (query,) = job.start(interval="1 second")
    try:
        query.processAllAvailable()
        pings.filter("delivered_on < DATE '2023-03-16'").write.parquet(
            job.landing_path, mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = expected_rows("stream_hourly_cell_devices", world)
    assert_same_rows(job.read(), expected)
    assert (
        job.set_aside.read().count() + sum(row[2] for row in expected) == pings.count()
    )


def test_profile_is_exact_with_out_of_order_batches(
    spark, world, folders, small_slices
):
    pings = Tables(spark, world)["pings"]
    recent_filter = "delivered_on > DATE '2023-03-18'"
    job = run_with_restart(
        lambda: ProfileUpdater(spark, *folders),
        pings,
        recent_filter,
        lambda j: j.store.ledger,
    )
    assert_same_rows(job.read(), expected_rows("stream_mobility_profile", world))


def test_address_upsert_ignores_stale_records(spark, world, folders):
    records, codes, gazetteer = Tables(spark, world).open(
        "address_csv", "province_codes", "gazetteer"
    )
    job_args = (spark, *folders, codes, find_anchors(gazetteer))
    job = run_with_restart(
        lambda: AddressEnricher(*job_args), records, "line_no > 18", lambda j: j.table
    )
    assert_same_rows(job.read(), expected_rows("stream_address_enrichment", world))
