import pytest
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.functions.text import csv_fields, replace_first
from hexloom.operators.addresses import build_address_hierarchy
from hexloom.operators.census import match_census, convert_counts_to_shares
from hexloom.operators.joins import attach
from hexloom.operators.prices import compute_city_prices
from hexloom.sources.schemas import SCHEMAS
from tests.helpers import assert_same_rows, table
from tests.world import EDGE_CASE_TEXTS, format_csv_record


def test_rewrite_rules_apply_in_order_to_first_match_only(spark):
    expected_by_town = {
        "Parroquia Durán": ("Parroquia Durán", "Eloy Alfaro"),
        "La Parroquia X": ("La Parroquia X", "La Parroquia X"),
        "a\nParroquia Durán Durán": (
            "a\nParroquia Durán Durán",
            "a\nParroquia Eloy Alfaro Durán",
        ),
        "San Miguel de Ibarra": (
            "San Miguel de Ibarra",
            "San Miguel de San Miguel De Ibarra",
        ),
        "Machachi": ("Mejía", "Machachi"),
        "": ("", ""),
    }
    addresses = table(
        spark,
        [(town, 0.0, 0.0, "P", None, None, town) for town in expected_by_town],
        SCHEMAS["addresses"].ddl,
    )
    hierarchy = build_address_hierarchy(
        addresses, table(spark, [("P", "Pichincha")], "code string, province string")
    )
    assert_same_rows(
        hierarchy,
        [(town, "Pichincha", *names, None) for town, names in expected_by_town.items()],
    )


def test_replace_first_treats_replacement_as_literal(spark):
    assert (
        spark.range(1).select(replace_first(F.lit("a-b-c"), "-|c", "1$1\\")).first()[0]
        == "a1$1\\b-c"
    )


def test_csv_records_round_trip_at_any_length(spark):
    values = [[text, None, text] for text in [*EDGE_CASE_TEXTS, 'q"' * 200_000]]
    records = table(
        spark,
        [(n, format_csv_record(fields)) for n, fields in enumerate(values)],
        "n long, record string",
    )
    assert_same_rows(
        records.select("n", csv_fields(F.col("record"), 3)), enumerate(values)
    )


def test_count_columns_are_paired_by_prefix(spark):
    rows = [(1, 30, 1, 3, 10), (2, 0, 0, 0, 5), (3, None, 2**62, 2**62, 5)]
    shares = convert_counts_to_shares(
        table(spark, rows, "id long, a_y long, `b.c_y` long, `b.c_n` long, a_n long")
    )
    assert shares.columns == ["id", "a_y", "b.c_y"]
    assert_same_rows(shares, [(1, 0.75, 0.25), (2, 0.0, None), (3, None, 0.5)])


@pytest.mark.parametrize("column", ["b_y", "b_n"])
def test_rejects_unpaired_count_column(spark, column):
    with pytest.raises(InputError, match=column):
        convert_counts_to_shares(table(spark, [], f"a_y long, a_n long, {column} long"))


def test_census_match_falls_back_to_county(spark):
    key_schema = "province string, county string, district string"
    census_rows = [("P", "C", "D", 10.0), ("P", "C", "C", 20.0), ("P", "C", "E", None)]
    cases = {
        ("C", "D"): ("D", "direct", 10.0),
        ("C", "X"): ("C", "fallback", 20.0),
        ("C", None): ("C", "fallback", 20.0),
        ("C", "E"): ("C", "fallback", 20.0),
        ("Z", "X"): ("Z", "unresolved", None),
        (None, "D"): (None, "unresolved", None),
    }
    places = table(spark, [("P", *case) for case in cases], key_schema)
    matched_df = match_census(
        places, table(spark, census_rows, f"{key_schema}, pop_density_km2 double")
    )
    assert_same_rows(
        matched_df,
        [("P", county, *expected) for (county, _), expected in cases.items()],
    )


def test_missing_prices_are_imputed_with_global_mean(spark):
    rows = [
        ("Cuenca", "2"),
        ("Cuenca", "-"),
        ("Quito", "4"),
        ("Quito", "12"),
        ("Guayaquil", "-"),
        ("Quito", "?"),
    ]
    mean_prices = compute_city_prices(
        table(spark, rows, "city string, `Meal, 1.5 courses` string")
    )
    assert_same_rows(mean_prices, [("Cuenca", 4.0), ("Guayaquil", 6.0), ("Quito", 8.0)])


def test_attach_preserves_column_order_and_renames_conflicting_columns(spark):
    left_df = table(spark, [(1, "a"), (2, None)], "n long, closest string")
    joined_df = attach(
        left_df,
        table(spark, [("a", 7), (None, 8)], "city string, n long"),
        ["closest"],
        right_on=["city"],
    )
    assert joined_df.columns == ["n", "closest", "n_right"]
    assert_same_rows(joined_df, [(1, "a", 7), (2, None, None)])
