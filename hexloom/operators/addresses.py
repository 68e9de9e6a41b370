"""Normalize sparse geocoder fields to census place names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import ident, literal, named_columns
from hexloom.functions.text import replace_first
from hexloom.operators.census import PLACE_KEY
from hexloom.operators.joins import attach
from hexloom.operators.lookup import Lookup
from hexloom.operators.matching import (
    fuzzy_match_within_block,
    correct_names,
    unpivot_names,
)
from hexloom.presets import ADDRESS_FIELDS, MATCH_THRESHOLD, NAME_REWRITES
from hexloom.runtime import pin

PROVINCE_CODE_COL = "iso3166_2_lvl4"


def build_address_hierarchy(
    addresses: DataFrame,
    province_codes: DataFrame,
    fields: Mapping[str, Sequence[str]] = ADDRESS_FIELDS,
    rewrites: Mapping[str, Sequence[tuple[str, str]]] = NAME_REWRITES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cell with its ``province``, looked up by code, and a name for each level in ``fields``.

    Each level coalesces its source fields. Each of its ``rewrites`` then replaces the first match of a
    regular expression. An unknown code gives a null province. ``keep`` lists extra columns to pass through.
    """
    level_cols = [
        F.coalesce(*source_cols).alias(level) for level, source_cols in fields.items()
    ]
    coalesced = addresses.select(
        "hex_id", *keep, PROVINCE_CODE_COL, *level_cols
    ).distinct()
    with_province = attach(
        coalesced,
        province_codes.select("code", "province"),
        [PROVINCE_CODE_COL],
        right_on=["code"],
    )
    name_cols = [
        reduce(
            lambda name, rule: replace_first(name, *rule),
            rewrites.get(level, ()),
            F.col(level),
        ).alias(level)
        for level in ("province", *fields)
    ]
    return with_province.select("hex_id", *keep, *name_cols)


def find_unknown_province_codes(
    addresses: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Return the address rows whose non-null province code is missing from ``province_codes``."""
    with_code = addresses.select("hex_id", PROVINCE_CODE_COL).filter(
        f"{PROVINCE_CODE_COL} IS NOT NULL"
    )
    return with_code.join(
        province_codes, F.col(PROVINCE_CODE_COL) == F.col("code"), "left_anti"
    )


def correct_place_names(
    hierarchy: DataFrame,
    census: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    levels: Sequence[str] = PLACE_KEY,
    approximate: bool = False,
) -> DataFrame:
    """Map each distinct name at the given levels to its census spelling. See ``correct_names``."""
    return correct_names(
        unpivot_names(hierarchy, levels),
        unpivot_names(census, levels),
        threshold,
        approximate,
    )


def normalize_addresses(
    hierarchy: DataFrame,
    census: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    levels: Sequence[str] = PLACE_KEY,
) -> DataFrame:
    """Replace names with their census spelling, matching each of the given levels independently."""
    corrected = pin(hierarchy)
    corrections = correct_place_names(corrected, census, threshold, levels)
    changes = corrections.filter("raw_name != corrected_name")
    lookup = Lookup(
        changes.selectExpr("struct(level, raw_name) AS key", "corrected_name AS value")
    )
    lookup_keys = {
        f"_{level}": f"struct('{level}' AS level, {level} AS raw_name)"
        for level in levels
    }
    corrected = lookup.add_to(corrected, **lookup_keys)
    name_exprs = {level: f"coalesce(_{level}, {level}) AS {level}" for level in levels}
    return corrected.selectExpr(
        *(name_exprs.get(name, ident(name)) for name in hierarchy.columns)
    )


def correct_district_names(
    hierarchy: DataFrame, census: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Correct each ``raw_district`` by edit distance, matching only against districts in its normalized county."""
    county_key = ["province", "county"]
    normalized = normalize_addresses(
        hierarchy.selectExpr(*county_key, "district AS name"),
        census,
        threshold,
        county_key,
    )
    name_counts = pin(
        normalized.dropna()
        .groupBy(*county_key, "name")
        .agg(*named_columns(cells="count(*)"))
    )
    return fuzzy_match_within_block(
        name_counts, census.selectExpr(*county_key, "district AS name"), county_key
    ).selectExpr(
        *county_key,
        "name AS raw_district",
        "cells",
        f"IF(score >= {literal(float(threshold))}, match, name) AS district",
        "score",
    )
