"""Small synthetic input tables for tests. Many rows are deliberately malformed."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hexloom.sources.schemas import SCHEMAS

START_S = 1_678_060_800
NAN, INF = math.nan, math.inf

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash",
    "ends\\",
    'mix\\"ed',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "tab\t",
    "#hash",
    "null",
    "NaN",
    "it's",
    "${var}",
    "__THIS__",
    "Ñandú",
    "\U0001f3d4 peak",
    "\uffee",
    "nul\x00",
    "\ufeffbom",
    "next\x85line\u2028",
    "long " * 500,
]

QUICK_PARAMETERS = {
    "xgb": {
        "params": {
            "n_estimators": 4,
            "max_depth": 2,
            "learning_rate": 0.3,
            "subsample": 0.8,
            "reg_alpha": 0.1,
        }
    },
    "lgbm": {
        "params": {
            "n_estimators": 3,
            "max_depth": 4,
            "learning_rate": 0.3,
            "num_leaves": 7,
        }
    },
    "cat": {
        "params": {
            "iterations": 3,
            "depth": 2,
            "learning_rate": 0.3,
            "colsample_bylevel": 0.7,
        }
    },
}

_CENSUS_COLUMNS = """province county district county_seat population pop_density_km2
    internet_y internet_n computer_y fridge_y fridge_n computer_n poor_n poor_y""".split()

_FEED_TYPES = dict(
    device_no="bigint",
    ad_id="string",
    app="string",
    latitude="double",
    longitude="double",
    epoch_s="bigint",
    delivered_on="date",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        types = (
            _FEED_TYPES
            if name == "world_pings"
            else SCHEMAS[name.removeprefix("h3_")].types
        )
        schema = pa.schema(
            {
                c: _ARROW_TYPES[types[c]]
                for c in (_CENSUS_COLUMNS if name == "census" else types)
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def cell_centre_lat_lon(q: int, r: int) -> tuple[float, float]:
    """Return the latitude and longitude of the centre of a resolution-8 grid cell."""
    x = 0.533 * math.sqrt(3) * (q + r / 2)
    y = 0.533 * 1.5 * r
    return round(math.degrees(math.asin(y / 6371.0088)), 6), round(
        math.degrees(x / 6371.0088), 6
    )


def build_test_dataset(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    towns = [(-9314, -403), (-9470, -305), (-9441, -31)]
    cells = [
        (q + dq, r + dr)
        for q, r in towns
        for dq in range(-3, 4)
        for dr in range(-3, 4)
        if rng.random() < 0.7
    ]
    cells += [(-9000, -200), (0, 0)]
    hex_ids = [f"g8:{q}:{r}" for q, r in cells]
    addresses = [
        _make_address(rng, hex_id, *cell_centre_lat_lon(*cell))
        for hex_id, cell in zip(hex_ids, cells)
        if rng.random() < 0.95
    ]
    labelled = [
        (hex_id, round(0.5 + r / 2000 + rng.random() / 20, 4))
        for hex_id, (_, r) in zip(hex_ids[:-2], cells)
    ]
    labelled = rng.sample(labelled, 72) + [("elsewhere", 0.5)]
    unlabelled = sorted(set(hex_ids) - {hex_id for hex_id, _ in labelled[3:]}) + [
        "g7:1:1",
        "",
    ]
    gazetteer = [
        ("Cuenca", -2.9, -79.0, 3),
        ("Guayaquil", -2.19, -79.89, 2),
        ("Quito", -0.22, -78.51, 1),
    ]
    gazetteer += [
        ("Twin b", -2.9, -79.0, 1),
        ("Twin a", -2.9, -79.0, 1),
        ("Nowhere", 95.0, 0.0, 0),
    ]
    gazetteer += [
        (f"Place {n}", rng.uniform(-4, 1), rng.uniform(-81, -77), n % 3)
        for n in range(150)
    ]
    prices = ["1.5", "2", "-0.25", "300.10", "7", "-", None]
    pings = _make_pings(rng, cells)
    return {
        "pings": pings,
        "world_pings": _make_feed(random.Random(seed), pings),
        "train_cells": labelled,
        "test_cells": [
            (hex_id, rng.choice([None, None, "", "0.25", "1e3", "0.5\n"]))
            for hex_id in unlabelled
        ],
        "addresses": addresses
        + addresses[:5]
        + [_make_address(rng, "g8:5:5", 0.03, 0.06)],
        "address_csv": list(enumerate(_make_csv_records(rng, addresses), start=-3)),
        "census": _make_census(rng),
        "prices": [
            (
                city,
                *rng.choices(prices, k=4),
                "-",
                rng.choice([0.5, 1e-5, NAN, INF, None]),
            )
            for city in ["Cuenca", "Quito", "quito", " Quito", "-", None, ""] * 4
        ]
        + [
            ("Guayaquil", invalid_price, "1", "1", "1", "1", 1.0)
            for invalid_price in ("1,250.00", "?", "NaN", " 1", "", "1.", "1\n")
        ],
        "tuning_trials": _make_trials(rng),
        "param_files": [("params.json", json.dumps(QUICK_PARAMETERS))],
        "gazetteer": gazetteer,
        "quality_of_life": [
            ("Cuenca", 110.0, NAN, 7.0),
            ("Quito", 90.5, None, 7.0),
            ("Lima", 1.0, 2.0, 3.0),
        ],
        "province_codes": [
            ("P-A", "Azuay"),
            ("P-S", "Santo Domingo de los Tsáchilas"),
            ("P-N", "Not In Census"),
        ],
    }


def _make_pings(rng: random.Random, cells: list[tuple[int, int]]) -> list[tuple]:
    pings = []
    for device_id in [1] * 12 + [None, -(2**63), 2**63 - 1, *range(2, 30)]:
        device_cells, timestamp_s = rng.sample(cells, 4), START_S + rng.randrange(
            20 * 86_400
        )
        for _ in range(rng.choice([1, 2, 30, 60])):
            timestamp_s += rng.choice([0, 0, 1, 600, 3600, 40_000])
            delay_days = rng.choice([0] * 8 + [-1, 1, 2, 3, 7])
            delivered_on = date(1970, 1, 1) + timedelta(
                timestamp_s // 86_400 + delay_days
            )
            point = cell_centre_lat_lon(*rng.choice(device_cells[: rng.randint(1, 4)]))
            pings += [(device_id, *point, timestamp_s, delivered_on)] * rng.choice(
                [1, 1, 2]
            )
    pings += [(*ping[:4], ping[4] + timedelta(20)) for ping in rng.sample(pings, 20)]
    edge_case_date = date(2023, 4, 5)
    edge_case_points = [
        (None, -79.0),
        (-2.9, None),
        (NAN, -79.0),
        (NAN, -79.0),
        (-2.9, INF),
        (90.1, 0.0),
        (0.0, -180.1),
    ]
    edge_case_points += [(90.0, 180.0), (0.0, 0.0), (-79.0, -2.9)]
    pings += [(2, *point, START_S, edge_case_date) for point in edge_case_points]
    return pings + [
        (3, -2.9, -79.0, timestamp_s, edge_case_date)
        for timestamp_s in (None, -1, 0, 4_000_000_000, 2**63 - 1, -(2**63))
    ]


def _make_feed(rng: random.Random, pings: list[tuple]) -> list[tuple]:
    ad_ids = ["7", "007", "A", "a", *EDGE_CASE_TEXTS]
    apps = [None, *["maps"] * 40, "Maps", *EDGE_CASE_TEXTS]
    return [
        (0, device_id and ad_ids[device_id % len(ad_ids)], rng.choice(apps), *rest)
        for device_id, *rest in pings
    ]


_COUNTIES = ["Cuenca", "Mejía", "Rumiñahui", "Santa Rosa"]
_DISTRICTS = [
    "Baños",
    "Eloy Alfaro",
    "San Miguel De Ibarra",
    "Riobamba",
    "Puerto Viejo Alto",
    "Guayaquil",
    "Quito",
    "",
]


def _make_census(rng: random.Random) -> list[tuple]:
    counts = [0, 0, 5, 10, 30, None]
    return [
        (
            province,
            county,
            district,
            rng.choice(["yes", None]),
            rng.choice([None, 100, 2500]),
            density,
        )
        + tuple(rng.choices(counts, k=8))
        for province in ("AZUAY", "Santo Domingo De Los Tsáchilas")
        for county in _COUNTIES
        for district in rng.sample([county, *_DISTRICTS], 7)
        for density in [rng.choice([None, 10.5, 80.0, 300.25])]
    ]


def _make_address(rng: random.Random, hex_id: str, lat: float, lon: float) -> tuple:
    counties = _COUNTIES + [
        "cuenca",
        "Machachi",
        "Sangolqui",
        "Rosa, Santa",
        "Santa Rosaxx",
        "Cuenka",
        None,
    ]
    districts = _DISTRICTS + [
        "Parroquia Durán",
        "Durán Durán",
        "Ibarra",
        "La Parroquia X",
        "Riobanba",
        "Guayaqil",
    ]
    districts += [
        "Quit",
        "Ban\u0303os",
        "Alto Puerto Viejo",
        "Vía a Guayaquil km 5",
        "Puerto",
        "Santo Domingo",
    ]
    lat = rng.choice([lat] * 20 + [None, NAN, 999.0])
    areas = [
        rng.choice(districts * 3 + EDGE_CASE_TEXTS) if rng.random() < 0.35 else None
        for _ in range(5)
    ]
    streets = [
        rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.25 else None for _ in range(6)
    ]
    province_code = rng.choice(["P-A", "P-A", "P-A", "P-S", "P-S", "P-N", "p-a", None])
    return (hex_id, lat, lon, province_code, rng.choice(counties), *areas, *streets)


def format_csv_record(values: tuple) -> str:
    def format_field(value) -> str:
        if isinstance(value, str) and (not value or set(value) & set('",\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, values))


def _make_csv_records(rng: random.Random, addresses: list[tuple]) -> list[str]:
    updates = [
        _make_address(rng, row[0], -2.5, -79.5)
        for row in rng.choices(addresses[:20], k=25)
    ]
    valid_records = [
        format_csv_record(row)
        for row in [*addresses[20:30], *updates, _make_address(rng, "g8:9:9", 1.0, 2.0)]
    ]
    key, empty_fields = addresses[0][0], "," * 13
    malformed_records = [
        "",
        valid_records[0] + ",",
        valid_records[0] + "\n" + valid_records[1],
        f'{key},1,2{empty_fields}"open',
        f'{key},1,2{empty_fields}stray"quote',
        f'{key},1,2{empty_fields}"a"b',
        ",".join(SCHEMAS["addresses"].types),
        f",1,2{empty_fields}",
        f'"",1,2{empty_fields}',
        f'{key},"1,5",2{empty_fields}',
        f'{key},"",2{empty_fields}',
        f"{key},1,1e3{empty_fields}",
        f"{key}, 1,2{empty_fields}",
        f"far,{'9' * 19},-{'9' * 18}{empty_fields}",
    ]
    return valid_records + malformed_records


def _make_trials(rng: random.Random) -> list[tuple]:
    records = []
    for study, outcomes in [
        ("xgb_study", "CCCF-"),
        ("lgbm_study", "CCF-"),
        ("cat_study", "F-"),
    ]:
        params = json.dumps(QUICK_PARAMETERS[study.removesuffix("_study")]["params"])
        for trial in range(60):
            states = {
                "C": ["RUNNING", "COMPLETE"],
                "F": ["RUNNING", "FAIL"],
                "-": ["RUNNING"],
            }[rng.choice(outcomes)]
            for state in rng.choice([states] * 8 + [states[-1:], ["PRUNED"]]):
                score = (
                    rng.choice([-0.3, -0.2, -0.2, -1 / (trial + 5), NAN, INF, None])
                    if state != "RUNNING"
                    else None
                )
                logged_at = datetime(2023, 4, 17, tzinfo=timezone.utc) + timedelta(
                    minutes=rng.randrange(999)
                )
                saved_params = (
                    params if study == "xgb_study" and state != "RUNNING" else None
                )
                records += [
                    (study, trial, state, score, saved_params, logged_at)
                ] * rng.choice([1, 1, 2])
    return records
