import random
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from hexloom.llm.components import EDGES, connected_components
from hexloom.llm.salting import with_group_totals
from hexloom.llm.tiles import map_tiles, replicate_to_tiles
from tests.helpers import assert_same_rows, collect_tuples, table


def test_connected_components_handles_path_star_and_cycles_across_partitions(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 160)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    components = connected_components(
        table(spark, edges, EDGES).repartition(6), edges_per_task=40
    )
    star_rows = [(node, 100) for node in [999, *range(100, 160)]]
    assert_same_rows(
        components,
        [*((node, 0) for node in path), *star_rows, (70, 70), (71, 71), (72, 71)],
    )


def test_salting_distributes_skewed_group_across_partitions(
    spark, settings, no_broadcasts
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS group")
    totals = with_group_totals(skewed_df, "group", "id", size="count(*)").select(
        "*", F.spark_partition_id().alias("task")
    )
    totals = totals.toPandas()
    assert (
        len(totals) == 9000
        and (totals["size"] == np.where(totals["group"] == 0, 3000, 1)).all()
    )
    assert totals["task"].value_counts().max() < 1.5 * 9000 / 8


def test_each_pair_in_bucket_appears_in_exactly_one_small_tile(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    members = spark.range(90).selectExpr(
        "id AS node", "id % 2 AS bucket", "1 + 4 * (id % 2) AS blocks"
    )

    def emit_all_pairs(tile):
        nodes = tile.rows["node"].to_numpy()
        left_idx, right_idx = tile.pairs(
            np.ones((len(nodes[tile.left]), len(nodes[tile.right])))
        )
        return {
            "a": nodes[left_idx],
            "b": nodes[right_idx],
            "rows": np.full(len(left_idx), len(nodes)),
        }

    pairs = collect_tuples(
        map_tiles(
            replicate_to_tiles(members),
            emit_all_pairs,
            "a bigint, b bigint, rows bigint",
        )
    )
    assert_same_rows(
        (sorted(pair[:2]) for pair in pairs),
        [(a, b) for b in range(90) for a in range(b % 2, b, 2)],
    )
    assert max(tile_size for a, _, tile_size in pairs if a % 2) < 30
