"""Test that large per-ping expressions use generated code that the JVM can JIT-compile."""

import re

import pytest

from hexloom.operators.pings import with_cells
from tests.helpers import explain_plan

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("resolution", [0, 1, 7, 8, 9, 15])
def test_h3_codegen_avoids_interpreted_loops_and_stays_under_jit_size_limit(
    spark, tmp_path, resolution
):
    spark.range(0, 9, 1, 1).selectExpr("id / 7 AS lat", "id / 3 AS lon").write.parquet(
        f"{tmp_path}/points"
    )
    cells = with_cells(spark.read.parquet(f"{tmp_path}/points"), resolution, "h3")
    assert "aggregate(" not in explain_plan(cells)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(cells, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
