"""Synthetic input tables for tests. All names, times and malformed strings are fictitious."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridform.domain import CIRCUIT_PREFIX, NUMERIC_FEATURES
from gridform.sources.schemas import INPUT_TABLES, SHEET_HEADERS

Tables = Mapping[str, Sequence[dict]]

NAN, INFINITY = float("nan"), float("inf")
NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)

_TREE_NODE_TYPE = pa.struct(
    {
        "feature_name": pa.string(),
        "threshold": pa.float64(),
        "if_below": pa.int32(),
        "if_not_below": pa.int32(),
        "if_missing": pa.int32(),
        "leaf_value": pa.float64(),
    }
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two driver codes sort differently by code point and by UTF-16 code unit.
_DRIVERS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B,B",
    "CCC",
    "DDD",
    "ÉÉÉ",
    "\uff21",
    "\U0001d400",
]
_CIRCUITS = ["Alpha", "Alpha", "Alpha", "alpha", "St. Béta, North", "O'Gamma"]
_TEAM_NAMES = [
    "Red",
    "Red",
    "red",
    " Red ",
    "",
    'Say "Go", Ltd',
    "a\r\nb\rc\nd\\",
    "id:x",
    None,
]
_TEAM_IDS = ["red", "red", "red", "Red", "blue", "x", None, None]
_PLACES = [*range(-1, 10)] * 8 + [-(2**31), 2**31 - 1]
_STATUSES = ["Finished"] * 5 + [
    "DNF",
    "DNF",
    "finished",
    "DNF ",
    "+1 Lap",
    "(missing)",
    "",
    None,
]
_WHOLE_NUMBERS = [
    "1",
    "2",
    "3.0",
    " 4 ",
    "007",
    "5.00",
    "-1",
    "+2",
    "x",
    "٣",
    "9" * 19,
    " ",
    "",
]
_DECIMALS = [
    "81.5",
    "80",
    " 79.25 ",
    "-3.5",
    "1e2",
    ".5",
    "5.",
    "21,4",
    "nan",
    "9" * 400,
    "",
]
_DURATIONS = [
    "0 days 00:01:31.207000",
    " 0 days 00:01:31 ",
    "12 days 23:59:59.5",
    "0 days 24:00:00",
    "0 days 00:01:31.1234567",
    "10000 days 00:00:00",
    "-1 days +23:59:58.500000",
    "0 days 00:01:31\n",
    "1:31.207",
    "NaT",
    "",
]


def write_tables(data_dir: Path, tables: Tables, without: Sequence[str] = ()) -> str:
    """Append one Parquet part file to each table. Columns missing from a row are null."""
    for name, rows in tables.items():
        column_types = {
            column: _ARROW_TYPES.get(data_type, pa.list_(_TREE_NODE_TYPE))
            for column, data_type in INPUT_TABLES[name].items()
            if column not in without
        }
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(column_types)), part_path
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates, corrections and near-miss strings.

    The data is skewed: one driver starts in every race and one race is far larger than the rest.
    Drivers share car numbers, and round numbers sort differently as strings.
    """
    rng = random.Random(seed)
    round_numbers = [0, 2, 3, 5, 7, 8, 9, 10, 11, 21, 100, 101, 10**17]
    races = [
        {"season": s, "round_number": n}
        for s in range(2021, 2027)
        for n in round_numbers
    ]
    starts = [
        {**race, "driver": driver}
        for race in races
        if rng.random() < 0.95
        for driver in _make_race_entrants(rng, race)
    ]
    return {
        "race_schedule": [
            _make_event(rng, race) for race in races if rng.random() < 0.95
        ],
        "race_results": _make_feed(
            rng, [s for s in starts if s["round_number"] != 8], _make_race_result
        ),
        "qualifying_results": _make_feed(
            rng, [s for s in starts if s["round_number"] != 7], _make_qualifying_result
        ),
        "laps": _make_feed(
            rng,
            [{**s, "lap_number": n} for s in starts for n in _make_lap_numbers(rng)],
            _make_lap,
        ),
        "forecasts": _make_feed(
            rng, [{**s, "model_name": m} for s in starts for m in "aAb"], _make_forecast
        ),
        "history_archive": _add_row_numbers(
            [_make_archive_line(rng) for _ in range(300)]
        ),
        "entry_sheets": _add_row_numbers(
            [_make_sheet_row(rng, races[::6]) for _ in range(250)]
        ),
        "sheet_files": _add_row_numbers(
            [_make_sheet_file(rng) for _ in range(40)], "file_id"
        ),
        "driver_codes": [
            {"driver_id": number, "driver": f"D{number}"} for number in range(1, 6)
        ],
        "model_inputs": _make_model_inputs(rng),
        "model_trees": [
            {"tree_id": 7 * n % 13, "nodes": _make_tree(rng, n % 4)} for n in range(12)
        ],
    }


def _add_row_numbers(rows: list[dict], column: str = "row_id") -> list[dict]:
    return [{**row, column: row_number} for row_number, row in enumerate(rows, 1)]


def _make_feed(rng: random.Random, keys: list[dict], make_record) -> list[dict]:
    """Generate up to three revisions per key in random order, with some duplicate deliveries."""
    revisions = [
        make_record(rng, key)
        for key in keys
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    rows = _add_row_numbers(rng.sample(revisions, len(revisions)))
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _maybe_null(rng: random.Random, value, null_rate: float = 0.15):
    return None if rng.random() < null_rate else value


def _make_race_entrants(rng: random.Random, race: dict) -> list[str]:
    extra_drivers = (
        [f"G{n}" for n in range(90)] if list(race.values()) == [2024, 9] else []
    )
    return [_DRIVERS[0], *rng.sample(_DRIVERS[1:], rng.randrange(8)), *extra_drivers]


def _make_event(rng: random.Random, race: dict) -> dict:
    name = rng.choice(_CIRCUITS)
    is_testing = rng.random() < 0.05
    if list(race.values()) > [2025, 99]:
        name = "Newcastle Ring"
    return {**race, "event_name": name, "is_testing": is_testing, "starts_at": NOON}


def _make_session_result(rng: random.Random, start: dict) -> dict:
    return {
        **start,
        "driver_number": rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
        "abbreviation": _maybe_null(rng, start["driver"], 0.03),
        "team_name": rng.choice(_TEAM_NAMES),
        "team_id": rng.choice(_TEAM_IDS),
        "place": _maybe_null(rng, rng.choice(_PLACES)),
        "published_at": NOON + timedelta(microseconds=rng.randrange(10**12)),
    }


def _make_race_result(rng: random.Random, start: dict) -> dict:
    note = _maybe_null(rng, "Penalty.\nSee the report.", 0.9)
    return {
        **_make_session_result(rng, start),
        "status": rng.choice(_STATUSES),
        "steward_note": note,
    }


def _make_qualifying_result(rng: random.Random, start: dict) -> dict:
    times = {
        segment: _maybe_null(rng, _make_lap_time(rng), 0.5)
        for segment in ("q1", "q2", "q3")
    }
    return {**_make_session_result(rng, start), **times}


def _make_lap_time(rng: random.Random) -> int:
    if rng.random() < 0.01:
        return rng.choice([0, -1_500_000, 90_000_000_001])
    return 80_000_000 + 250_000 * rng.randrange(12)


def _make_lap_numbers(rng: random.Random) -> list[int]:
    return rng.choice(
        [[], [1, 2, 3], [1, 2, 4, 5], [-1, 0, 63, 64, 65], [2**31 - 2, 2**31 - 1]]
    )


def _make_lap(rng: random.Random, key: dict) -> dict:
    boundary_offset = timedelta(microseconds=-rng.randrange(2))
    return {
        **key,
        "driver": _maybe_null(rng, key["driver"], 0.03),
        "lap_time": _maybe_null(rng, _make_lap_time(rng), 0.3),
        "pit_in_time": _maybe_null(rng, rng.randrange(5) * 7_500_000, 0.5),
        "pit_out_time": _maybe_null(rng, rng.randrange(5) * 7_500_000, 0.5),
        "ended_at": NOON + timedelta(seconds=150 * rng.randrange(8)) + boundary_offset,
    }


def _make_forecast(rng: random.Random, key: dict) -> dict:
    probability_by_model = {
        "a": rng.randrange(21) / 20,
        "A": rng.random() * 0.52,
        "b": 0.3 + rng.random() / 1e7,
    }
    invalid_value = rng.choice([None, NAN, INFINITY, -1.0, 55.0])
    probability = (
        invalid_value if rng.random() < 0.1 else probability_by_model[key["model_name"]]
    )
    return {**key, "probability": probability, "issued_at": NOON}


def _make_race_id(rng: random.Random, season: int, round_number: int) -> str | None:
    valid_id = f"{season}_{round_number}"
    malformed_ids = [
        f" {valid_id}",
        f"{valid_id}\n",
        f"{season}_R{round_number}",
        f"{season}_{'1' * 19}",
        "",
        None,
    ]
    return rng.choice(
        [valid_id] * 20 + [f"{season}_{round_number:03d}"] * 3 + malformed_ids
    )


def _make_archive_line(rng: random.Random) -> dict:
    choices = {
        **dict.fromkeys(
            ["driver_id", "finish_position", "grid_position"], _WHOLE_NUMBERS
        ),
        **dict.fromkeys(["qualifying_time", "fastest_lap_time"], _DURATIONS),
        "driver": _DRIVERS,
        "constructor": _TEAM_NAMES,
        "status": _STATUSES,
        "pit_stop_duration": _DECIMALS,
        "season": ["2020", "2022", " 2022.0", "Season", "2147483648"],
        "circuit_name": _CIRCUITS,
        "race_id": [_make_race_id(rng, 2022, rng.choice([2, 9, 10]))],
    }
    return {
        name: _maybe_null(rng, rng.choice(values), 0.05)
        for name, values in choices.items()
    }


def _make_sheet_row(rng: random.Random, races: list[dict]) -> dict:
    times = [80 + rng.randrange(40) / 8] * 10 + [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -2.5,
    ]
    return {
        "driver_id": _maybe_null(rng, rng.randrange(1, 12), 0.05),
        "grid_position": _maybe_null(rng, rng.randrange(10)),
        "qualifying_time": rng.choice(times),
        "race_id": _make_race_id(rng, *rng.choice(races).values()),
        "circuit_name": rng.choice([*_CIRCUITS, "Alpha ", "Nowhere", None]),
    }


def _make_sheet_file(rng: random.Random) -> dict:
    header = rng.sample(list(SHEET_HEADERS.values()), 5)
    header = rng.choice(
        [header] * 6
        + [["Note", *header], [f" {name} " for name in header]] * 2
        + [header[1:], [*header, header[0]], [name.lower() for name in header]]
    )
    choices = {
        "Driver_ID": _WHOLE_NUMBERS + _WHOLE_NUMBERS[:5] * 8,
        "Grid_Position": _WHOLE_NUMBERS + _WHOLE_NUMBERS[:5] * 8,
        "Qualifying_Time": _DECIMALS + _DECIMALS[:3] * 12,
        "Race_ID": ["2025_10"] * 12 + ["2021_2", "2025_010", " 2025_10", ""],
    }
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.randrange(14)):
        default_choices = [*_CIRCUITS, 'The "Ring", East', " Alpha", ""]
        fields = [
            rng.choice(choices.get(name.strip(), default_choices)) for name in header
        ]
        writer.writerow(
            rng.choice([fields] * 10 + [[], fields[:3], [*fields, "extra"]])
        )
    csv_text = rng.choice(
        [buffer.getvalue()] * 8 + ["\ufeff" + buffer.getvalue()] * 3 + [""]
    )
    return {"file_name": "entries.csv", "csv_text": csv_text}


def _make_model_inputs(rng: random.Random) -> list[dict]:
    circuit_features = [
        CIRCUIT_PREFIX + name for name in ("Alpha", "alpha", "O'Gamma", "Closed")
    ]
    names = rng.sample([*NUMERIC_FEATURES, "wet_track_share", *circuit_features], 14)
    return [
        {"feature_name": name, "slot": 2 * slot} for slot, name in enumerate(names)
    ][::-1]


def _make_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a random decision tree whose splits may have a separate missing-value branch."""
    split_features = [
        *NUMERIC_FEATURES,
        "wet_track_share",
        *(CIRCUIT_PREFIX + c for c in _CIRCUITS[2:]),
    ]
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-0.6, 0.5)})
        if remaining_depth:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature_name": rng.choice(split_features),
                "threshold": rng.uniform(-0.2, 1) * rng.choice([1, 1, 5]),
                "if_below": left,
                "if_not_below": right,
                "if_missing": rng.choice([left, right, build_subtree(0)]),
            }
        return node_index

    build_subtree(depth)
    return nodes
