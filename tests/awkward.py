"""Generate a small edge-case dataset with many ties, nulls, duplicates and boundary values.

All data is synthetic, and the malformed CSV lines and API pages are intentional.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

from cabstand.services import SERVICES
from cabstand.sources.tables import SCHEMAS
from tests.samples import csv_line, build_page_rows, trip, write_parquet

_PICKUPS = [
    None,
    "1969-12-31 23:59:30",
    "2019-09-30 23:50",
    "2019-10-18 00:00",
    "2019-10-18 10:00:59",
    "2019-10-18 23:59:59",
    "2019-10-19 00:00",
    "2019-10-25 12:00",
    "2019-10-31 23:50",
    "2019-11-03 01:55",
    "2024-02-29 23:50",
    "2024-03-10 01:55",
    "2024-03-10 02:30",
    "2024-03-14 23:50",
    "2024-03-15 00:00",
    "2024-07-20 08:00",
    "2024-07-26 08:00",
    "2071-05-06 12:00",
]
_MINUTES = [None, -1.5, 0, 1 / 30, 10, 10, 10, 45, 1440, 1440.5]
_AMOUNTS = [None, 0.0, -0.0, 0.1, 0.29, 7.35, -7.35, 12.5, 12.5, 6500.0, 13000.0]
_CHOICES = {
    "file_name": [
        f"yellow_tripdata_{month}.parquet"
        for month in ("2023-12", "2024-01", "2024-02", "2024-03")
    ]
    + [
        "yellow_tripdata_2024-04.parquet",
        "yellow_tripdata_2024-07.parquet",
        "late rows+100%.parquet",
    ],
    "vendorid": [None, 1, 2],
    "passenger_count": [None, 0, 1],
    "trip_distance": [
        None,
        -1.0,
        0.0,
        1.0,
        1.01,
        3.0,
        7.0,
        10.0,
        200.0,
        515.88,
        515.89,
    ],
    "ratecodeid": [None, 1, 1, 2],
    "store_and_fwd_flag": [None, "", "N", "n", "N "],
    "pulocationid": [None, 1, 1, 2, 3, 4, 5, 999],
    "dolocationid": [None, 1, 2, 3, 4, -7],
    "payment_type": [None, 1, 1, 2],
    "fare_amount": _AMOUNTS,
    "tip_amount": _AMOUNTS,
    "total_amount": _AMOUNTS,
    "congestion_surcharge": [None, 2.5],
    "dispatching_base_num": [
        None,
        "",
        "  ",
        "K1",
        " k1 ",
        "K2",
        "k10",
        "straße 5",
        "K3\t",
        "🚕",
    ],
    "affiliated_base_number": [None, "K1", "k2 ", "B7", "no base"],
    "sr_flag": [None, 1],
}
_ZONE_ROWS = [
    (1, "North", "East Marrow North", "Core"),
    (2, "North", "Twin", "Core"),
    (3, "Île", "Twin", None),
    (4, None, None, None),
    (5, "North", "East Marrow North ", "Core"),
    (6, "South", 'Unused, "quiet"', "Outer"),
]
_EDGE_CASE_FIELDS = [
    *(
        "",
        "N/A",
        "n/a",
        " ",
        "2.0",
        "2.",
        "1.9",
        ".3",
        "-.5",
        "+1",
        " 1",
        "1e3",
        "NaN",
        "007",
        "٣",
        '"1"',
        "1\x85",
    ),
    *(
        "1234567890123456789",
        "2019-02-30 10:00:00",
        "2019-03-10 02:30:00",
        "2019-01-01 24:00:00",
        "2019-01-01",
    ),
]
_TIMES = [
    *(
        "2019-06-01 10:00:59",
        "2019-06-01T10:01:01Z",
        "2019-06-01T22:30:00-04:00",
        "2019-06-02 01:00:00+05:30",
    ),
    *(
        "2019-03-10 02:30:00",
        "2019-06-01T00:10:00-00:30",
        "2019-06-31 10:00:00",
        "2019-06-01 10:00:00.5",
    ),
    *("unknown", 1559383200, None),
]
_RIDE_CHOICES = {
    "vendor_name": ["Tally", "", 7, None, {"a": [1, [2]]}],
    "Trip_Pickup_DateTime": _TIMES,
    "Trip_Dropoff_DateTime": _TIMES,
    "Passenger_Count": [1, -3, 1.5, "2", True, None],
    "Trip_Distance": [2, 0.29, 1e21, "3.5", None],
    "Payment": [
        {"Type": "CARD", "Fare_Amt": 7, "Tip_Amt": 1.25},
        {"Type": 1, "Fare_Amt": "7"},
        {},
        "cash",
        [],
        None,
    ],
    "Surcharges": [
        [],
        [{"Kind": "toll", "Amt": 6.05}] * 2,
        [None, 3, {"Amt": "x"}],
        {"Kind": "toll"},
        None,
    ],
    "driverNote": ['line\nbreak "größe" 🚕', None],
    "drivernote": ["another key"],
}


def _trips(rng: Random, count: int) -> list[dict]:
    trips = [
        trip(
            rng.choice(_PICKUPS),
            rng.choice(_MINUTES),
            **{k: rng.choice(v) for k, v in _CHOICES.items()},
        )
        for _ in range(count)
    ]
    duplicates = [
        row | {"file_name": rng.choice(_CHOICES["file_name"])}
        for row in rng.choices(trips, k=count // 8)
    ]
    reversals = [
        row | {"total_amount": -row["total_amount"]}
        for row in trips[: count // 8]
        if row["total_amount"]
    ]
    return trips + duplicates + reversals


def _generate_revisions(rng: Random, trips: list[dict]) -> list[dict]:
    base_trips = rng.choices(trips[:40] + _trips(rng, 10), k=80)
    changed_columns = rng.choices(
        ["tip_amount", "total_amount", "store_and_fwd_flag", "file_name"],
        k=len(base_trips),
    )
    revisions = [
        row | {column: rng.choice(_CHOICES[column]), "revision_id": revision_id}
        for revision_id, (row, column) in enumerate(zip(base_trips, changed_columns))
    ]
    return rng.sample(revisions + revisions[:20], 100)


def _generate_csv_tables(rng: Random) -> tuple[list[tuple], list[tuple]]:
    files, lines = [("fhv_tripdata_2019-11.csv.gz", "Not Found")], [
        ("yellow_tripdata_2019-08.csv.gz", "not,listed")
    ]
    for service in SERVICES.values():
        headers = {
            "2019-01.csv.gz": service.columns,
            "2019-06.csv.gz": [column.upper() for column in reversed(service.columns)],
            "2019-10.csv.gz": service.columns[:-1],
            "2020-01.csv.gz": ["airport_fee", *service.columns],
            "2021-01.csv": service.columns,
        }
        for suffix, header in headers.items():
            file_name = f"{service.name}_tripdata_{suffix}"
            base_rows = _trips(rng, 8)
            fuzz_columns = [
                column for column in header if column.lower() != "total_amount"
            ]
            fuzzed_rows = [
                rng.choice(base_rows) | {rng.choice(fuzz_columns).lower(): value}
                for value in _EDGE_CASE_FIELDS
            ]
            raw_lines = [csv_line(row, header) for row in base_rows + fuzzed_rows]
            raw_lines += [
                "",
                ",".join(header),
                raw_lines[0] + ",",
                raw_lines[0][:20],
                "," * (len(header) - 1),
            ]
            files.append((file_name, ",".join(header)))
            lines += [(file_name, text) for text in raw_lines]
    return files, rng.sample(
        [(3 * i, *line) for i, line in enumerate(lines)], len(lines)
    )


def _generate_pages(rng: Random) -> list[tuple]:
    def make_rides() -> list[dict]:
        key_samples = (
            rng.sample(sorted(_RIDE_CHOICES), 8) for _ in range(rng.randint(1, 12))
        )
        return [
            {key: rng.choice(_RIDE_CHOICES[key]) for key in keys}
            for keys in key_samples
        ]

    terminal_payloads = [
        "[]",
        " [\n] ",
        None,
        "",
        "{}",
        "null",
        "[1]",
        "[{}, null]",
        "[{'a': 1}]",
    ]
    terminal_payloads += ["[{}", "[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]"]
    pages = [
        (100, 2, make_rides()),
        (101, 0, make_rides()),
        (101, 1, [{}]),
        (101, 3, make_rides()),
        (102, -1, "[]"),
    ]
    for feed_id, payload in enumerate(terminal_payloads):
        pages += [
            (feed_id, 1, make_rides()),
            (feed_id, 2, make_rides()),
            (feed_id, 3, payload),
            (feed_id, 4, make_rides()),
        ]
    return build_page_rows(
        rng.sample(pages * 2, 2 * len(pages))[: -len(pages) // 4] + pages[:5]
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    yellow_trips = _trips(rng, 300)
    csv_files, csv_lines = _generate_csv_tables(rng)
    return {
        "yellow_trips": yellow_trips,
        "yellow_revisions": _generate_revisions(rng, yellow_trips),
        "green_trips": _trips(rng, 300),
        "fhv_trips": _trips(rng, 100),
        "taxi_zones": _ZONE_ROWS,
        "csv_files": csv_files,
        "csv_lines": csv_lines,
        "ride_pages": _generate_pages(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        write_parquet(output_dir / f"{name}.parquet", records, schema)
    return str(output_dir)
