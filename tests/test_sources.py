import json
import math
from pathlib import Path

import pytest

from hexloom import runtime
from hexloom.errors import InputError
from hexloom.functions.sql import literal, literal_rows
from hexloom.sources import files
from hexloom.sources.formats import read_csv, write_csv
from hexloom.sources.stored import AppendTable, SnapshotTable
from hexloom.sources.tables import Tables
from tests.helpers import assert_same_rows, with_injected_failure, explain_plan, table
from tests.world import EDGE_CASE_TEXTS


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2]
    texts = [None, *EDGE_CASE_TEXTS]
    rows = [(text, n, numbers[n % len(numbers)], text) for n, text in enumerate(texts)]
    written_df = write_csv(
        table(spark, rows, "first string, n long, x double, `a.b-c` string"),
        f"{tmp_path}/out",
    )
    assert_same_rows(written_df, rows, tolerance=0)
    assert_same_rows(written_df.select("`a.b-c`", "n"), [row[:2] for row in rows])
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", dict(written_df.dtypes)), rows, tolerance=0
    )


def test_csv_overwrite_and_append_keep_single_header(spark, tmp_path):
    path = f"{tmp_path}/out"
    write_csv(spark.range(100, 105), path)
    write_csv(spark.range(3), path)
    assert_same_rows(
        write_csv(spark.range(3, 5), path, mode="append"), [(n,) for n in range(5)]
    )


def test_overwrite_rejects_unrelated_files_and_source_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    source_df = write_csv(spark.range(3), f"{tmp_path}/año 1")
    for target, message in [
        ("", "it holds"),
        ("notes.txt", "is a file"),
        ("año 1", "reads from"),
    ]:
        with pytest.raises(InputError, match=message):
            write_csv(source_df, f"{tmp_path}/{target}")
    assert (tmp_path / "notes.txt").read_text() == "keep" and source_df.count() == 3


def test_csv_schema_inference_includes_last_row(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        ("code,a,b,c\r\n" + "007,1,1,1\r\n" * 3000 + "008,2,2.5,x\r\n").encode()
    )
    df = read_csv(spark, f"{tmp_path}/in.csv", {"code": "string"})
    assert df.dtypes == [
        ("code", "string"),
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]
    assert_same_rows(df.distinct(), [("007", 1, 1.0, "1"), ("008", 2, 2.5, "x")])


def test_input_validation_errors_identify_table_and_column(spark, tmp_path):
    spark.range(1).selectExpr("id AS hex_id", "1D AS cost_of_living").write.parquet(
        f"{tmp_path}/train_cells.parquet"
    )
    (tmp_path / "gazetteer.csv").write_text("name,lat,lon\nQuito,0,0\n")
    spark.sql("SELECT 'Quito' AS city, 'high' AS safety_index").write.parquet(
        f"{tmp_path}/quality_of_life.parquet"
    )
    tables = Tables(spark, str(tmp_path))
    for name, message in [
        ("quality_of_life", "quality_of_life: column safety_index is string"),
        ("train_cells", "train_cells: column hex_id is bigint"),
        ("gazetteer", "gazetteer: required column priority"),
        ("census", "census: neither"),
    ]:
        with pytest.raises(InputError, match=message):
            tables.open(name)


def test_tables_resolve_aliases_widen_numeric_types_and_default_province_codes(
    spark, tmp_path
):
    pings = spark.sql(
        "SELECT 7 AS device_id, float(1) AS lat, 2 AS lon, 0L AS timestamp, 'x' AS extra"
    )
    pings.write.parquet(f"{tmp_path}/pings.parquet")
    tables = Tables(spark, str(tmp_path))
    assert tables["pings"].first().asDict() == {
        "device_id": 7,
        "lat": 1.0,
        "lon": 2.0,
        "timestamp_s": 0,
        "extra": "x",
    }
    assert [dtype for _, dtype in tables["pings"].dtypes] == [
        "bigint",
        "double",
        "double",
        "bigint",
        "string",
    ]
    codes = dict(tables["province_codes"].collect())
    assert (len(codes), codes["EC-P"], codes["EC-F"]) == (24, "Pichincha", "Cañar")


def test_stored_table_commits_are_atomic_and_idempotent(spark, tmp_path):
    log = AppendTable(spark, f"{tmp_path}/log")
    snapshot = SnapshotTable(spark, f"{tmp_path}/snapshot")
    first_batch, second_batch = (
        spark.range(n, n + 2).selectExpr("id", f"{n} AS version") for n in (0, 1)
    )
    for write in (log.append, lambda batch_id, df: snapshot.upsert(batch_id, df, "id")):
        write("first", first_batch)
        with pytest.raises(Exception, match="stopped"):
            write("second", with_injected_failure(second_batch))
    for stored_table in (log, snapshot):
        assert_same_rows(stored_table.read(), first_batch)
    for _ in range(2):
        log.append("second", second_batch)
        snapshot.upsert("second", second_batch, "id")
    assert_same_rows(log.read(), first_batch.union(second_batch))
    assert_same_rows(snapshot.read(), [(0, 0), (1, 1), (2, 1)])
    assert_same_rows(snapshot.read(as_of="first"), first_batch)


def test_sql_literals_round_trip(spark):
    assert_same_rows(
        literal_rows(spark, zip(EDGE_CASE_TEXTS), "text string"), zip(EDGE_CASE_TEXTS)
    )
    values = (0.1, -1e-300, math.inf, math.nan, True, None, -(2**63))
    assert_same_rows(
        spark.range(1).selectExpr(
            *(f"{literal(v)} AS c{n}" for n, v in enumerate(values))
        ),
        [values],
        0,
    )


def test_pin_writes_checkpoint_to_shared_folder(spark):
    shared_dir = Path(runtime.get_shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = runtime.pin(spark.range(5))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - existing_paths
        and checkpointed_df.count() == 5
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    plans = [
        explain_plan(
            spark.range(10**6).join(runtime.prepare_lookup_table(spark.range(n)), "id")
        )
        for n in (100, 10_000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
