"""Keys, column names and constants shared by all jobs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

# The race key identifies races and sorts them chronologically. An entry is one driver in one race.
RACE_KEY = ["season", "round_number"]
RACE_ENTRY_KEY = [*RACE_KEY, "driver"]

PODIUM_PLACES = 3
DECISION_THRESHOLD = 0.5

# Rolling window sizes, in rows, for the "_l5" and "_l22" features.
SHORT_WINDOW_SIZE = 5
LONG_WINDOW_SIZE = 22

# Numeric features in model input order. They are followed by the one-hot circuit columns.
FORM_FEATURES = [
    "avg_finish_position_l5",
    "recent_dnf_count_l5",
    "avg_racecraft_score_l22",
    "track_specialization_index_l22",
    "recent_car_pace_delta_l5",
    "team_avg_pace_delta_l22",
    "overall_reliability_rate_l22",
    "qualifying_gap_to_pole",
]
NUMERIC_FEATURES = [*FORM_FEATURES, "grid_position"]
CIRCUIT_PREFIX = "circuit_name_"


class SeasonRange(NamedTuple):
    """An inclusive range of seasons."""

    first: int
    last: int

    def cover(self) -> Column:
        """Return a predicate matching rows whose ``season`` is in the range."""
        return col("season").between(self.first, self.last)


HISTORY_SEASONS = SeasonRange(2022, 2025)
# Open-ended range from the first history season through the latest season in the data.
SEASONS_TO_DATE = SeasonRange(HISTORY_SEASONS.first, 9999)


def is_at_or_after_race(season: int, round_number: int) -> Column:
    """Match rows from the given race onwards, in a form that supports predicate pushdown."""
    at_or_after_round = col("round_number") >= round_number
    return (col("season") >= season) & ((col("season") > season) | at_or_after_round)
