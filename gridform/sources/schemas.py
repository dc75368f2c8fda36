"""Declared schemas. Durations are in microseconds unless noted otherwise."""

from collections.abc import Iterable, Mapping

from gridform.domain import FORM_FEATURES

Schema = Mapping[str, str]

_SESSION_RESULT_SCHEMA = {
    "row_id": "bigint",
    "season": "int",
    "round_number": "bigint",
    "driver_number": "bigint",
    "abbreviation": "string",
    "team_name": "string",
    "team_id": "string",
    "place": "int",
}

_HISTORY_LINE_SCHEMA = {
    "row_id": "bigint",
    "driver_id": "string",
    "driver": "string",
    "constructor": "string",
    "finish_position": "string",
    "status": "string",
    "grid_position": "string",
    "qualifying_time": "string",
    "fastest_lap_time": "string",
    "pit_stop_duration": "string",
    "season": "string",
    "circuit_name": "string",
    "race_id": "string",
}

INPUT_TABLES: dict[str, Schema] = {
    "race_schedule": {
        "season": "int",
        "round_number": "bigint",
        "event_name": "string",
        "is_testing": "boolean",
        "starts_at": "timestamp",
    },
    "race_results": {
        **_SESSION_RESULT_SCHEMA,
        "status": "string",
        "steward_note": "string",
        "published_at": "timestamp",
    },
    "qualifying_results": {
        **_SESSION_RESULT_SCHEMA,
        "q1": "bigint",
        "q2": "bigint",
        "q3": "bigint",
        "published_at": "timestamp",
    },
    "laps": {
        "row_id": "bigint",
        "season": "int",
        "round_number": "bigint",
        "driver": "string",
        "lap_number": "int",
        "lap_time": "bigint",
        "pit_in_time": "bigint",
        "pit_out_time": "bigint",
        "ended_at": "timestamp",
    },
    "history_archive": _HISTORY_LINE_SCHEMA,
    "processed": _HISTORY_LINE_SCHEMA
    | dict.fromkeys(["constructor_id", *FORM_FEATURES], "string"),
    "entry_sheets": {
        "row_id": "bigint",
        "driver_id": "bigint",
        "grid_position": "int",
        "qualifying_time": "double",  # seconds
        "race_id": "string",
        "circuit_name": "string",
    },
    "sheet_files": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "driver_codes": {"driver_id": "bigint", "driver": "string"},
    "forecasts": {
        "row_id": "bigint",
        "model_name": "string",
        "season": "int",
        "round_number": "bigint",
        "driver": "string",
        "probability": "double",
        "issued_at": "timestamp",
    },
    "model_inputs": {"feature_name": "string", "slot": "int"},
    "model_trees": {
        "tree_id": "bigint",
        "nodes": "array<struct<feature_name: string, threshold: double, if_below: int,"
        " if_not_below: int, if_missing: int, leaf_value: double>>",
    },
}

# Read as null when missing from the source. A missing team ID falls back to the team name.
OPTIONAL_COLUMNS = {"team_id", "steward_note", "starts_at", "published_at", "issued_at"}

# A CSV row is rejected if its table declares one of these as numeric and it cannot be parsed.
NUMERIC_KEY_COLUMNS = {"row_id", "season", "round_number", "lap_number", "file_id"}

# These tables have no multiline fields, so their CSV files can be split across tasks.
SINGLE_LINE_TABLES = {
    "race_schedule",
    "laps",
    "forecasts",
    "entry_sheets",
    "driver_codes",
}

HISTORY_SCHEMA: Schema = {
    "season": "int",
    "round_number": "bigint",
    "driver": "string",
    "race_id": "string",
    "circuit_name": "string",
    "driver_id": "bigint",
    "constructor": "string",
    "constructor_id": "bigint",
    "finish_position": "int",
    "status": "string",
    "grid_position": "int",
    "qualifying_time": "bigint",
    "fastest_lap_time": "bigint",
    "pit_stop_duration": "double",  # seconds
}
HISTORY_DURATION_COLUMNS = ["qualifying_time", "fastest_lap_time"]

# Maps each column name to its header in an entry sheet file.
SHEET_HEADERS = {
    "driver_id": "Driver_ID",
    "grid_position": "Grid_Position",
    "qualifying_time": "Qualifying_Time",
    "race_id": "Race_ID",
    "circuit_name": "Circuit_Name",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the table."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns {', '.join(missing)}; it has {', '.join(columns)}"
        )


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
