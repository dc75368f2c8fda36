"""Helpers for race ids like ``2025_17``. Ids are labels; compare races by season and round."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, when

_RACE_ID_PATTERN = "[0-9]{4}_[0-9]{1,18}"
_ANCHORED_RACE_ID_PATTERN = rf"\A{_RACE_ID_PATTERN}\z"


def format_race_id(season: Column, round_number: Column) -> Column:
    """Build ``<season>_<round_number>`` without zero padding; null if either input is null."""
    return concat(season.cast("string"), lit("_"), round_number.cast("string"))


def is_well_formed(race_id: Column) -> Column:
    """Check that the id is four digits, an underscore and 1 to 18 digits; false for null."""
    return coalesce(race_id.rlike(_ANCHORED_RACE_ID_PATTERN), lit(False))


def parse_race_id(race_id: Column) -> dict[str, Column]:
    """Extract ``season`` and ``round_number`` for ``withColumns``; null for a malformed id."""
    valid_id = when(is_well_formed(race_id), race_id)
    return {
        "season": substring_index(valid_id, "_", 1).cast("int"),
        "round_number": substring_index(valid_id, "_", -1).cast("bigint"),
    }


def matches_race_id(race_id: str | None) -> Column:
    """Return a predicate matching the given race, or all rows if ``race_id`` is None."""
    if race_id is None:
        return lit(True)
    if not re.fullmatch(_RACE_ID_PATTERN, race_id):
        raise ValueError(f"{race_id!r} is not a race id such as 2025_17")
    season, round_number = map(int, race_id.split("_"))
    return (col("season") == season) & (col("round_number") == round_number)
