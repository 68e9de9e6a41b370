"""Tests for skewed joins too large to broadcast: a third of the rows share a hot key and a third have a null key."""

import pytest
from pyspark.sql import functions as F

from hexloom.ml.design import DesignEncoder
from hexloom.operators.addresses import normalize_addresses
from hexloom.operators.census import PLACE_KEY, match_census
from tests.helpers import assert_same_rows, explain_plan, collect_tuples, table

ROWS, TASKS = 9000, 8

OPERATORS = {
    "census": match_census,
    "spelling": normalize_addresses,
    "design": lambda places, _: DesignEncoder.fit(places).transform(places),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_skewed_shuffle_join_balances_partitions_and_matches_broadcast_join(
    spark, settings, operator
):
    name_expr = "CASE id % 3 WHEN 0 THEN 'Guayaquil' WHEN 1 THEN NULL ELSE 'guayaquil' || (id % 20) END"
    key_exprs = (f"{name_expr} AS {level}" for level in PLACE_KEY)
    places = spark.range(ROWS).selectExpr(
        "string(id) AS hex_id", "true AS train", "0D AS cost_of_living", *key_exprs
    )
    census = table(
        spark,
        [("Guayaquil",) * 3 + (9.0,)],
        " string, ".join([*PLACE_KEY, "pop_density_km2 double"]),
    )
    broadcast_rows = collect_tuples(OPERATORS[operator](places, census))

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    shuffled = OPERATORS[operator](places, census).select("*", F.spark_partition_id())
    rows = collect_tuples(shuffled)
    assert "Broadcast" not in explain_plan(shuffled)
    assert (
        max(
            sum(row[-1] == partition_id for row in rows)
            for partition_id in range(TASKS)
        )
        < 1.6 * ROWS / TASKS
    )
    assert_same_rows([row[:-1] for row in rows], broadcast_rows)
