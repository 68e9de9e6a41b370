"""Reference DuckDB SQL for validating query results against an independent engine.

The statements favour clarity over performance: they sort entire groups and compare all pairs.
A ``${name}`` placeholder in a file expands to the contents of ``name.sql``, wrapped in parentheses.
"""

from __future__ import annotations

import re
from importlib import resources

# Maps each query name to its reference SQL file.
STATEMENTS = {
    "index_pings_job": "indexed_pings",
    "pings_in_target_cells": "pings_in_target_cells",
    "ping_delivery_delays": "delivery_delays",
    "mobility_profile_job": "mobility_profile",
    "mobility_profile_batched_job": "batched_profile",
    "ping_feed_profile_job": "app_profiles",
    "multi_resolution_profile": "multi_resolution_profile",
    "mobility_profile_incremental": "profile_changes",
    "daily_cell_counts_backfill": "daily_cell_counts",
    "device_visits": "device_visits",
    "device_travel_distances": "device_travel_distances",
    "device_jump_report": "device_jumps",
    "device_home_cells": "device_home_cells",
    "visitor_home_cost": "visitor_home_cost",
    "cell_hourly_presence": "cell_hourly_presence",
    "cell_dwell_distribution": "cell_dwell_distribution",
    "cell_flows": "cell_flows",
    "city_distances_job": "city_distances",
    "nearest_place": "nearest_place",
    "nearest_labelled_cost": "nearest_labelled_cost",
    "cost_autocorrelation": "cost_autocorrelation",
    "neighbour_ring_features": "neighbour_ring_features",
    "admin_mobility_rollup": "admin_mobility_rollup",
    "city_distance_band_activity": "distance_band_activity",
    "top_cells_per_city": "top_cells_per_city",
    "address_hierarchy": "address_hierarchy",
    "place_name_corrections": "place_name_corrections",
    "normalized_addresses": "normalized_addresses",
    "district_corrections_within_county": "district_corrections",
    "unmatched_places_report": "unmatched_places",
    "census_ratios": "census_ratios",
    "address_census_match": "address_census_match",
    "city_prices": "city_prices",
    "address_csv_ingest": "address_records",
    "address_csv_type_inference": "address_column_types",
    "address_upsert": "merged_addresses",
    "input_validation_report": "input_validation",
    "feature_table_job": "feature_table",
    "feature_table_refresh": "refreshed_feature_table",
    "feature_label_correlations": "feature_label_correlations",
    "train_test_feature_shift": "train_test_feature_shift",
    "standardized_features": "standardized_features",
    "one_hot_features": "one_hot_features",
    "out_of_fold_category_means": "category_means",
    "design_matrix": "design_matrix",
    "fold_assignment": "fold_assignment",
    "fold_preprocessing_stats": "fold_preprocessing_stats",
    "stream_index_pings": "distinct_reports",
    "stream_hourly_cell_devices": "hourly_cell_devices",
    "stream_mobility_profile": "mobility_profile",
    "stream_address_enrichment": "enriched_addresses",
    "stream_best_trials": "study_summaries",
}


def get_reference_sql(query_name: str) -> str:
    """Return the reference SQL for the given query."""
    return load(STATEMENTS[query_name])


def load(name: str) -> str:
    """Load ``name.sql`` and expand its includes. The statement reads from views named after the input tables."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load(match[1])})", sql)
