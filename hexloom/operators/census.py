"""Census features and address-to-census matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.functions.sql import ident, named_columns
from hexloom.operators.lookup import Lookup
from hexloom.runtime import prepare_lookup_table

PLACE_KEY = ("province", "county", "district")
DENSITY_COL = "pop_density_km2"


def convert_counts_to_shares(
    census: DataFrame, yes_suffix: str = "_y", no_suffix: str = "_n"
) -> DataFrame:
    """Replace each pair of counts ``<stem>_y`` and ``<stem>_n`` with the share ``<stem>_y``, null where undefined.

    Columns are paired by stem, regardless of position. Other columns pass through.
    """
    yes_stems, no_stems = (
        {c.removesuffix(suffix) for c in census.columns if c.endswith(suffix)}
        for suffix in (yes_suffix, no_suffix)
    )
    unpaired = [stem + yes_suffix for stem in yes_stems - no_stems] + [
        stem + no_suffix for stem in no_stems - yes_stems
    ]
    if unpaired:
        raise InputError(
            f"table census: no partner for column {', '.join(sorted(unpaired))}"
        )
    shares = {}
    for stem in sorted(yes_stems):
        yes_count, no_count = (
            f"double({ident(stem + suffix)})" for suffix in (yes_suffix, no_suffix)
        )
        shares[stem + yes_suffix] = F.expr(
            f"nanvl(try_divide({yes_count}, {yes_count} + {no_count}), NULL)"
        )
    return census.withColumns(shares).drop(*(stem + no_suffix for stem in no_stems))


def match_census(places: DataFrame, census: DataFrame) -> DataFrame:
    """Join one census row to each place and record the match type in ``match_kind``.

    The match is ``direct`` if province, county and district match a row with a non-null density. Otherwise the
    district is replaced by the county, because geocoders often return only one of the two when they share a name.
    The result is then ``fallback`` if a row matches and ``unresolved`` if not. Census keys must be unique.
    """
    value_cols = [name for name in census.columns if name not in PLACE_KEY]
    key_template = "struct(province, county, {} AS district)"
    lookup_cols = named_columns(
        key=key_template.format("district"),
        value=f"struct({', '.join(map(ident, value_cols))})",
    )
    lookup = Lookup(census.dropna(subset=PLACE_KEY).select(*lookup_cols))
    joined = lookup.add_to(
        places,
        _direct=key_template.format("district"),
        _fallback=key_template.format("county"),
    )
    is_direct = f"_direct.{DENSITY_COL} IS NOT NULL"
    census_exprs = {
        (
            f"{name}_right" if name in places.columns else name
        ): f"IF({is_direct}, _direct, _fallback).{ident(name)}"
        for name in value_cols
    }
    match_kind = f"CASE WHEN {is_direct} THEN 'direct' WHEN _fallback IS NOT NULL THEN 'fallback' ELSE 'unresolved' END"
    rekeyed = joined.withColumn(
        "district", F.expr(f"IF({is_direct}, district, county)")
    )
    return rekeyed.select(
        *map(ident, places.columns),
        *named_columns(match_kind=match_kind, **census_exprs),
    )


def find_unmatched_places(places: DataFrame, census: DataFrame) -> DataFrame:
    """Return the place keys with no direct match, with their cell counts and the level at which matching failed."""
    place_counts = places.groupBy(*PLACE_KEY).agg(*named_columns(cells="count(*)"))
    districts = census.selectExpr(
        *PLACE_KEY, f"{DENSITY_COL} IS NOT NULL AS has_density"
    )
    areas = prepare_lookup_table(
        census.rollup("province", "county").agg(
            *named_columns(has_namesake="bool_or(district = county)")
        )
    )
    counties = areas.filter("county IS NOT NULL")
    provinces = areas.filter("county IS NULL").selectExpr(
        "province", "true AS has_province"
    )
    unmatched = place_counts.join(districts, list(PLACE_KEY), "left").filter(
        "has_density IS NOT TRUE"
    )
    return (
        unmatched.join(counties, ["province", "county"], "left")
        .join(provinces, "province", "left")
        .selectExpr(
            *PLACE_KEY,
            "cells",
            """CASE WHEN has_province IS NULL THEN 'province' WHEN has_namesake IS NULL THEN 'county'
                    WHEN has_density IS NULL THEN 'district' ELSE 'density' END AS reason""",
            "coalesce(has_namesake, false) AS fallback_found",
        )
    )
