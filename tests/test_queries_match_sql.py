"""Check that queries expressible in SQL match the results of their reference SQL in DuckDB."""

import pytest

from hexloom.cli import QUERIES
from hexloom.plans import sql
from tests.helpers import assert_same_rows, data_dir, connect_duckdb


def assert_query_matches_sql(spark, name, input_dir):
    result = QUERIES[name](spark, input_dir)
    expected = connect_duckdb(input_dir).sql(sql.get_reference_sql(name))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "multi_resolution_profile",
        "device_travel_distances",
        "visitor_home_cost",
        "nearest_place",
        "admin_mobility_rollup",
        "feature_table_job",
        "feature_label_correlations",
        "design_matrix",
    ],
)
def test_large_data_plans_match_reference_sql(spark, small_slices, no_broadcasts, name):
    assert_query_matches_sql(spark, name, data_dir("sf0.01"))
