"""Input tables for a synthetic championship, small enough to verify every job's output by hand.

Three drivers compete across rounds 9 and 10 of 2024 and round 1 of 2025, and two have qualified for
round 2. Edge cases include a tie, a retirement, a correction, a duplicate row and a renamed team.
"""

import math
from datetime import timedelta

from tests.made_up import NAN, NOON

SEASON_OF_ROUND = {9: 2024, 10: 2024, 0: 2025, 1: 2025, 2: 2025}
CARS = {"A": (1, "Red", "red"), "B": (2, "Red", "red"), "C": (3, "Blue", "blue")}

EVENTS = [(9, "Alpha"), (10, "Beta"), (0, "Test"), (1, "Alpha"), (2, "Beta")]
# Round, driver, position and status. The fourth row corrects the first.
RESULTS = [
    (9, "A", 5, "Finished"),
    (9, "C", 4, "Finished"),
    (9, "B", 4, "+1 Lap"),
    (9, "A", 1, "Finished"),
    (10, "A", None, "DNF"),
    (10, "B", 2, "Finished"),
    (10, "C", 1, "Finished"),
    (1, "A", 3, "Finished"),
    (1, "C", 6, None),
]
# Round, driver, position and the time in seconds for each segment reached (Q1-Q3).
QUALIFYING = [
    (9, "A", 2, 81, 80.5, 82),
    (9, "B", 1, 80),
    (9, "C", 3, 81),
    (10, "A", 1, 70),
    (10, "B", 2, 70),
    (1, "A", 1, 79),
    (1, "C", 2),
    (2, "A", 2, 60.5),
    (2, "C", 1, 60),
]
# Round, driver, lap number and lap/pit-in/pit-out times in seconds. Row 3 corrects row 2's lap time.
LAPS = [
    (9, "A", 1, 92, 100),
    (9, "A", 2, 90, None, 125),
    (9, "A", 2, 91, None, 125),
    (9, "B", 1, 92, 200, 220),
    (9, "B", 2, 92, 400),
    (9, "C", 1, 94),
    (9, None, 1),
    (10, "B", 1, 80),
    (10, "C", 1, 82),
    (1, "A", 1, 88),
]
FORECASTS = [
    (9, "A", 0.1),
    (9, "A", 0.9),
    (9, "B", 0.6),
    (9, "C", NAN),
    (10, "A", 0.4),
    (10, "B", 0.4),
    (10, "C", 0.2),
    (2, "A", 0.5),
]
# Driver ID (car number), grid position, qualifying time in seconds, race ID and circuit.
SHEET = [
    (1, 1, 70.0, "2024_10", "Beta"),
    (2, None, 71.0, "2024_10", "Beta"),
    (2, 2, 69.0, "2024_10", "Beta"),
    (9, 4, NAN, "2024_10", "Gamma"),
    (None, 5, 72.0, "2024_x", "Beta"),
]
SHEET_FILE = (
    "Driver_ID,Grid_Position,Qualifying_Time,Race_ID,Circuit_Name\n"
    "1,3,70.5,2024_10,Beta\n"
    "2,1,fast,2024_10,Beta\n"
)
# Race ID, constructor and finish position for driver A, as raw strings.
ARCHIVE = [
    ("2020_9", "red", "2.0"),
    ("2020_10", "Red", "4"),
    ("2020_9", "", "1"),
    ("x", "red", "NC"),
]
# The saved model predicts a probability of 3/4 for grid position 1 and 1/4 otherwise.
TREE = [
    {
        "feature_name": "grid_position",
        "threshold": 2.0,
        "if_below": 1,
        "if_not_below": 2,
        "if_missing": 2,
    },
    {"leaf_value": math.log(3)},
    {"leaf_value": -math.log(3)},
]
MODEL_INPUTS = ["grid_position", "circuit_name_Beta", "circuit_name_Alpha", "withdrawn"]


def tables() -> dict[str, list[dict]]:
    results = [
        {**_make_entry(rnd, driver, position), "status": status}
        for rnd, driver, position, status in RESULTS
    ]
    results[7]["team_name"] = "Crimson"
    laps = _add_row_ids(
        {
            **_race_key(rnd),
            "driver": driver,
            "lap_number": lap_number,
            "ended_at": NOON + timedelta(minutes=5 * (lap_number - 1)),
            **_to_microseconds(["lap_time", "pit_in_time", "pit_out_time"], seconds),
        }
        for rnd, driver, lap_number, *seconds in LAPS
    )
    sheet_columns = [
        "driver_id",
        "grid_position",
        "qualifying_time",
        "race_id",
        "circuit_name",
    ]
    archive_columns = ["season", "driver", "race_id", "constructor", "finish_position"]
    return {
        "race_schedule": [
            {**_race_key(rnd), "event_name": name, "is_testing": name == "Test"}
            for rnd, name in EVENTS
        ],
        "race_results": _add_row_ids(results),
        "qualifying_results": _add_row_ids(
            _make_entry(rnd, driver, position)
            | _to_microseconds(["q1", "q2", "q3"], seconds)
            for rnd, driver, position, *seconds in QUALIFYING
        ),
        "laps": [*laps, laps[5]],
        "forecasts": _add_row_ids(
            {
                **_race_key(rnd),
                "model_name": "m",
                "driver": driver,
                "probability": probability,
            }
            for rnd, driver, probability in FORECASTS
        ),
        "entry_sheets": _add_row_ids(dict(zip(sheet_columns, row)) for row in SHEET),
        "sheet_files": [
            {"file_id": 1, "file_name": "sheet.csv", "csv_text": SHEET_FILE}
        ],
        "history_archive": _add_row_ids(
            dict(zip(archive_columns, ("2020", "A", *row))) for row in ARCHIVE
        ),
        "driver_codes": [{"driver_id": 1, "driver": "A"}],
        "model_inputs": [
            {"feature_name": name, "slot": slot}
            for slot, name in enumerate(MODEL_INPUTS)
        ],
        "model_trees": [{"tree_id": 0, "nodes": TREE}],
    }


def _race_key(round_number: int) -> dict:
    return {"season": SEASON_OF_ROUND[round_number], "round_number": round_number}


def _make_entry(round_number: int, driver: str, position: int | None) -> dict:
    car = dict(zip(["driver_number", "team_name", "team_id"], CARS[driver]))
    return {**_race_key(round_number), **car, "abbreviation": driver, "place": position}


def _to_microseconds(columns: list[str], seconds: list) -> dict:
    return {
        column: value and round(value * 1e6) for column, value in zip(columns, seconds)
    }


def _add_row_ids(rows) -> list[dict]:
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows, 1)]
