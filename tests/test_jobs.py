"""Tests for batch job output, input validation and failure recovery."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from hexloom import cli
from hexloom.errors import InputError
from hexloom.jobs import features as feature_jobs
from hexloom.jobs.addresses import AddressStore
from hexloom.jobs.incremental import DailyCounts, ProfileStore
from hexloom.jobs.mobility import profile_in_batches, save_indexed_pings
from hexloom.operators.mobility import mobility_profile
from hexloom.plans import mobility, places
from hexloom.sources.schemas import SCHEMAS
from hexloom.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    expected_rows,
    with_injected_failure,
    collect_tuples,
    table,
)
from tests.world import START_S, build_test_dataset, cell_centre_lat_lon, write_tables

PINGS_SCHEMA = SCHEMAS["pings"].ddl


def test_indexing_accounts_for_every_ping_and_overwrites_output(spark, world, tmp_path):
    paths = (f"{world}/pings.parquet", f"{tmp_path}/indexed", f"{tmp_path}/quarantine")
    save_indexed_pings(spark, *paths)
    cli.main(["index", *paths, "--resolution", "6"], spark)
    source, indexed, quarantined = map(spark.read.parquet, paths)
    assert (quarantined.count(), indexed.count()) == (7, source.count() - 7)
    assert indexed.filter("hex_id NOT LIKE 'g6:%'").isEmpty()


def test_cli_exits_with_message_on_invalid_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="table pings"):
        cli.main(["validate", str(tmp_path)], spark)


def test_h3_profile_matches_brute_force_profile_of_h3_index(spark, world):
    indexed = mobility.h3_cell_index(spark, world).selectExpr(
        "device_id", "unix_seconds(ping_time)", "hex_id"
    )
    assert_same_rows(
        mobility.h3_mobility_profile(spark, world),
        brute_force.profile(collect_tuples(indexed)),
    )


def test_batched_profile_resumes_without_reprocessing_completed_batches(
    spark, world, tmp_path
):
    source = f"{world}/pings.parquet"
    output = tmp_path / "profile"
    calls = []
    (output / "instalment=7").mkdir(parents=True)
    (output / "instalment=7" / "stale.csv").write_text(
        "batch_no,hex_id,devices_count,duration_s\n9,old,1,1.0\n"
    )

    def fail_on_second_call(pings, scope):
        calls.append(scope)
        return (
            with_injected_failure(mobility_profile(pings, scope))
            if len(calls) == 2
            else mobility_profile(pings, scope)
        )

    with pytest.raises(Exception, match="stopped"):
        profile_in_batches(spark, source, str(output), aggregate=fail_on_second_call)
    with pytest.raises(InputError, match="can't resume"):
        profile_in_batches(spark, source, str(output), batch_size=7, resume=True)
    resumed = profile_in_batches(
        spark, source, str(output), aggregate=fail_on_second_call, resume=True
    )
    assert len(calls) == 3
    columns = ("hex_id", "batch_no", "devices_count", "duration_s")
    for result in (resumed, spark.read.csv(str(output), header=True, inferSchema=True)):
        assert_same_rows(
            result.select(*columns),
            expected_rows("mobility_profile_batched_job", world),
        )


def test_incremental_profile_with_late_pings_matches_full_recompute(spark, tmp_path):
    """Use thousands of short trajectories, each over a few seconds and cells, to cover every late-arrival case."""
    rng = random.Random(6)
    timestamps = [*range(86_396, 86_402), None]
    pings = [
        (
            rng.choice([device] * 30 + [None]),
            rng.choice(timestamps),
            (2 * device + rng.randrange(2), 0),
        )
        for device in range(2500)
        for _ in range(rng.randint(1, 12))
    ]
    rng.shuffle(pings)
    batches = [
        table(
            spark,
            [
                (device, *cell_centre_lat_lon(*cell), ts)
                for device, ts, cell in pings[n::3]
            ],
            PINGS_SCHEMA,
        )
        for n in range(3)
    ]
    ProfileStore(spark, str(tmp_path)).apply("first", batches[0])
    # Simulate a failure between appending the second batch and updating the profile.
    ProfileStore(spark, str(tmp_path)).append("second", batches[1])
    store = ProfileStore(spark, str(tmp_path))
    store.apply("third", batches[2])
    store.apply("second", batches[1])
    assert store.pings.read().count() == len(pings)
    assert_same_rows(
        store.profile.read(),
        brute_force.profile([(*p[:2], brute_force.make_cell_id(*p[2])) for p in pings]),
    )


def test_single_device_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def apply_batch(name, pings):
        store.apply(
            name,
            table(
                spark,
                [
                    (device, *cell_centre_lat_lon(*cell), ts)
                    for device, ts, cell in pings
                ],
                PINGS_SCHEMA,
            ),
        )

    def make_round_trip(device, day):
        return [
            (device, START_S + day * 86_400 + n * (day + 1), (device + n % 2, 0))
            for n in range(3)
        ]

    store = ProfileStore(spark, str(tmp_path), days_per_part=1)
    history = [
        [ping for device in range(40) for ping in make_round_trip(device, day)]
        for day in range(10)
    ]
    for day, pings in enumerate(history):
        apply_batch(f"day {day}", pings)
    existing_paths = set(tmp_path.glob("*/*/part_no=*"))
    read_paths = set()
    original_read = DataFrameReader.parquet

    def record_read(reader, *paths):
        read_paths.update(map(Path, paths))
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", record_read)
    apply_batch("one device", make_round_trip(7, 10))

    partitions_read = Counter(
        table_name
        for table_name, _ in {
            (path.parts[-3], path.name) for path in read_paths & existing_paths
        }
    )
    assert (
        partitions_read <= Counter(indexed_pings=1, device_days=1, ledger=2, profile=2)
        and len(partitions_read) == 4
    )
    before, after = (store.profile.parts(name) for name in ("day 9", "one device"))
    assert len(before) == 8 and 1 <= len(after.items() - before.items()) <= 2
    all_pings = [
        (*ping[:2], brute_force.make_cell_id(*ping[2]))
        for pings in [*history, make_round_trip(7, 10)]
        for ping in pings
    ]
    assert_same_rows(store.profile.read(), brute_force.profile(all_pings))


def test_each_instalment_reads_only_its_partition_and_not_raw_pings(
    spark, world, tmp_path
):
    input_partitions = []

    def count_pings(pings, scope):
        input_partitions.append({Path(file).parent.name for file in pings.inputFiles()})
        return pings.groupBy(*scope).count()

    counts = profile_in_batches(
        spark, f"{world}/pings.parquet", str(tmp_path), 2, count_pings, instalments=5
    )
    assert input_partitions == [{f"part_no={n}"} for n in range(5)]
    assert counts.selectExpr("sum(count)").first()[0] == len(
        expected_rows("index_pings_job", world)
    )


def test_backfill_is_idempotent_and_rewrites_only_affected_date_partitions(
    spark, tmp_path
):
    def make_batch(*pings):
        rows = [
            (device, 0.0, 0.0, START_S + day * 86_400, date(2023, 3, load_day))
            for device, day, load_day in pings
        ]
        return table(spark, rows, PINGS_SCHEMA)

    counts = DailyCounts(spark, str(tmp_path))
    counts.apply("first", make_batch((1, 0, 6), (1, 1, 7), (None, 1, 8)))
    before = {
        path.parent.name: path.name
        for path in Path(counts.table_path).glob("*/*.parquet")
    }
    for _ in range(2):
        counts.apply("late", make_batch((1, 1, 9), (2, 1, 9)))
    after = {
        path.parent.name: path.name
        for path in Path(counts.table_path).glob("*/*.parquet")
    }
    assert [
        partition for partition in before if before[partition] == after[partition]
    ] == ["ping_date=2023-03-06"]
    expected = [(6, 1, 1, 0, 6), (7, 4, 3, 2, 9)]
    assert_same_rows(
        counts.read(),
        [
            (date(2023, 3, d), "g8:0:0", *n, date(2023, 3, last))
            for d, *n, last in expected
        ],
    )


def test_address_merge_is_idempotent(spark, world, tmp_path):
    addresses, updates = Tables(spark, world).open("addresses", "address_csv")
    store = AddressStore(spark, str(tmp_path))
    store.create(addresses)
    store.merge("monday", updates)
    store.merge("sent again", updates)
    assert_same_rows(store.table.read(), store.table.read(as_of="monday"))
    raw_lines = dict(updates.collect())
    rejected = [
        (n, status, raw_lines[n])
        for n, status, *_ in expected_rows("address_csv_ingest", world)
        if status != "ok"
    ]
    assert {status for _, status, _ in rejected} == {
        "malformed",
        "header",
        "no_key",
        "bad_number",
    }
    assert_same_rows(store.quarantine.read("monday"), rejected)


def test_feature_refresh_is_idempotent_and_does_not_require_pings(
    spark, world, tmp_path
):
    feature_jobs.FeatureStore(Tables(spark, world), str(tmp_path)).create()
    without_pings = Tables(spark, world, pings=f"{tmp_path}/absent")
    store = feature_jobs.FeatureStore(without_pings, str(tmp_path))
    for batch_id in ("monday", "sent again"):
        store.refresh(batch_id, without_pings["address_csv"])
    assert_same_rows(store.table.read(), store.table.read(as_of="monday"))


def test_invalid_records_are_quarantined_and_raise_in_strict_mode(
    spark, world, tmp_path
):
    tables = Tables(spark, world)
    feature_jobs.report_unknown_codes(tables, f"{tmp_path}/codes")
    feature_jobs.quarantine_prices(tables["prices"], f"{tmp_path}/prices")
    assert {
        row.iso3166_2_lvl4 for row in spark.read.parquet(f"{tmp_path}/codes").collect()
    } == {"p-a"}
    assert spark.read.parquet(f"{tmp_path}/prices").count() == 7
    for query, message in [
        (places.address_hierarchy, "unknown province code"),
        (places.city_prices, "unreadable"),
    ]:
        with pytest.raises(InputError, match=message):
            query(spark, world, strict=True)


@pytest.mark.parametrize("name", ["census", "quality_of_life"])
def test_compute_features_rejects_duplicate_keys(spark, tmp_path, name):
    tables = build_test_dataset()
    tables[name].append(tables[name][0])
    with pytest.raises(InputError, match=f"table {name}.*occurs 2 times"):
        feature_jobs.compute_features(Tables(spark, write_tables(tmp_path, tables)))
