"""Expected schema for each table. Unlisted columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from hexloom.errors import InputError
from hexloom.functions.sql import ident

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_COMPATIBLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
    "double": {"float", "double"} | _INTEGER_TYPES,
}


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and types. ``aliases`` maps vendor-specific column names to canonical ones.

    ``required`` columns must be present. ``optional`` columns may be absent, and accept any type if declared as string.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{ident(name)} {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame, table_name: str) -> DataFrame:
        """Apply aliases and cast compatible numeric types. Raise an error naming the table and column on a mismatch."""
        column_exprs = {}
        for source_name, dtype in df.dtypes:
            name = self.aliases.get(source_name, source_name)
            name = source_name if name in df.columns else name
            expected_type = (
                dtype
                if self.optional.get(name) == "string"
                else self.types.get(name, dtype)
            )
            if dtype not in _COMPATIBLE_TYPES.get(expected_type, {expected_type}):
                raise InputError(
                    f"table {table_name}: column {name} is {dtype}, expected {expected_type}"
                )
            column_exprs[name] = (
                ident(source_name)
                if dtype == expected_type
                else f"CAST({ident(source_name)} AS {expected_type})"
            )
        for name in self.required:
            if name not in column_exprs:
                raise InputError(
                    f"table {table_name}: required column {name} is missing"
                )
        if all(sql == ident(name) for name, sql in column_exprs.items()):
            return df
        return df.selectExpr(
            *(f"{sql} AS {ident(name)}" for name, sql in column_exprs.items())
        )


def _columns_of_type(dtype: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), dtype)


_CELL_COLUMNS = {"hex_id": "string"}
_POINT_COLUMNS = _columns_of_type("double", "lat lon")
_PLACE_COLUMNS = _columns_of_type("string", "province county district")
_CENSUS_COLUMNS = {"county_seat": "string", "population": "bigint"}
_PROFILE_COLUMNS = {"devices_count": "bigint", "duration_s": "double"}
_DISTANCE_COLUMNS = _columns_of_type("double", "cuenca_km guayaquil_km quito_km")
_QUALITY_COLUMNS = _columns_of_type("double", "quality_index safety_index health_index")
_ADDRESS_COLUMNS = {
    **_columns_of_type(
        "string", "iso3166_2_lvl4 county city town city_district municipality village"
    ),
    **_columns_of_type(
        "string", "locality suburb neighbourhood hamlet isolated_dwelling quarter"
    ),
}

SCHEMAS = {
    "pings": TableSchema(
        {"device_id": "bigint", **_POINT_COLUMNS, "timestamp_s": "bigint"},
        optional={"delivered_on": "date"},
        aliases={"timestamp": "timestamp_s"},
    ),
    "train_cells": TableSchema({**_CELL_COLUMNS, "cost_of_living": "double"}),
    "test_cells": TableSchema(_CELL_COLUMNS, optional={"cost_of_living": "string"}),
    "addresses": TableSchema(
        {**_CELL_COLUMNS, **_POINT_COLUMNS, **_ADDRESS_COLUMNS},
        aliases={"ISO3166-2-lvl4": "iso3166_2_lvl4"},
    ),
    "address_points": TableSchema(
        {**_CELL_COLUMNS, **_POINT_COLUMNS}, optional=_ADDRESS_COLUMNS
    ),
    "address_csv": TableSchema({"line_no": "bigint", "csv_text": "string"}),
    "census": TableSchema(
        {**_PLACE_COLUMNS, "pop_density_km2": "double"},
        optional={
            **_CENSUS_COLUMNS,
            **_columns_of_type(
                "bigint",
                "internet_y internet_n computer_y computer_n fridge_y fridge_n poor_y poor_n",
            ),
        },
    ),
    "prices": TableSchema(
        {"city": "string"},
        optional={
            **_columns_of_type("string", "meal milk bus_fare rent school_fee"),
            "petrol": "double",
        },
    ),
    "quality_of_life": TableSchema({"city": "string"}, optional=_QUALITY_COLUMNS),
    "gazetteer": TableSchema({"name": "string", **_POINT_COLUMNS, "priority": "int"}),
    "province_codes": TableSchema(_columns_of_type("string", "code province")),
    "tuning_trials": TableSchema(
        {
            "study": "string",
            "trial": "bigint",
            "state": "string",
            "score": "double",
            "params": "string",
            "logged_at": "timestamp",
        }
    ),
    "param_files": TableSchema(_columns_of_type("string", "file_name json_text")),
    "indexed_pings": TableSchema(
        {"device_id": "bigint", "ping_time": "timestamp", **_CELL_COLUMNS}
    ),
    "mobility_profile": TableSchema({**_CELL_COLUMNS, **_PROFILE_COLUMNS}),
    "city_distances": TableSchema(
        {**_CELL_COLUMNS, **_POINT_COLUMNS, "closest_city": "string"},
        optional=_DISTANCE_COLUMNS,
    ),
    "predictions": TableSchema({**_CELL_COLUMNS, "cost_of_living": "double"}),
    "feature_table": TableSchema(
        {**_CELL_COLUMNS, "cost_of_living": "double", "train": "boolean"},
        optional={
            **_PLACE_COLUMNS,
            "neighbourhood": "string",
            **_CENSUS_COLUMNS,
            **_columns_of_type(
                "double", "pop_density_km2 internet_y computer_y fridge_y poor_y"
            ),
            **_PROFILE_COLUMNS,
            **_POINT_COLUMNS,
            **_DISTANCE_COLUMNS,
            "closest_city": "string",
            **_QUALITY_COLUMNS,
            **_columns_of_type("double", "meal milk bus_fare rent school_fee petrol"),
        },
    ),
}
