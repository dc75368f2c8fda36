"""Rolling feature definitions, shared by all jobs that compute them.

A window frame covers a group's trailing rows, including the current row unless ``skip`` is 1. Nulls
count toward the frame size but are excluded from means. Team frames count car starts, not races.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from gridform.domain import (
    LONG_WINDOW_SIZE,
    RACE_KEY,
    SHORT_WINDOW_SIZE,
    RACE_ENTRY_KEY,
)
from gridform.functions.durations import to_seconds
from gridform.functions.racing import is_finished, places_gained
from gridform.operators.groups import WindowFrame, Groups, group_rows


def recent_form_frames(skip: int = 0) -> dict[str, WindowFrame]:
    return {
        "avg_finish_position_l5": WindowFrame(
            avg, "finish_position", SHORT_WINDOW_SIZE, skip
        ),
        "recent_dnf_count_l5": WindowFrame(
            count_if, ~is_finished(), SHORT_WINDOW_SIZE, skip
        ),
    }


def racecraft_frames(skip: int = 0) -> dict[str, WindowFrame]:
    return {
        "avg_racecraft_score_l22": WindowFrame(
            avg, places_gained(), LONG_WINDOW_SIZE, skip
        )
    }


def team_frames(skip: int = 0) -> dict[str, WindowFrame]:
    return {
        "recent_car_pace_delta_l5": WindowFrame(
            avg, "car_pace_delta", SHORT_WINDOW_SIZE, skip
        ),
        "team_avg_pace_delta_l22": WindowFrame(
            avg, "car_pace_delta", LONG_WINDOW_SIZE, skip
        ),
        "overall_reliability_rate_l22": WindowFrame(
            avg, is_finished().cast("int"), LONG_WINDOW_SIZE, skip
        ),
    }


def with_track_index(driver_circuit_groups: Groups) -> Groups:
    """Add the difference between a driver's rolling and all-time mean finish at a circuit.

    ``driver_circuit_groups`` must be grouped by driver and circuit, and ordered chronologically.
    """
    return (
        driver_circuit_groups.stats(circuit_mean_finish=avg("finish_position"))
        .trailing(
            recent_circuit_finish=WindowFrame(avg, "finish_position", LONG_WINDOW_SIZE)
        )
        .derive(
            track_specialization_index_l22=col("recent_circuit_finish")
            - col("circuit_mean_finish")
        )
    )


def with_gap_to_pole(race_groups: Groups) -> Groups:
    """Add the gap in seconds to the race's fastest qualifying time, regardless of grid order."""
    return race_groups.stats(pole_time=F.min("qualifying_time")).derive(
        qualifying_gap_to_pole=to_seconds(col("qualifying_time") - col("pole_time"))
    )


def with_pace_delta(team_race_groups: Groups) -> Groups:
    """Add each car's fastest lap time minus its team's mean for that race, in seconds."""
    return team_race_groups.stats(team_lap_time=avg("fastest_lap_time")).derive(
        car_pace_delta=to_seconds(col("fastest_lap_time") - col("team_lap_time"))
    )


def with_race_context(history: DataFrame, team: str) -> DataFrame:
    """Add the gap to pole and the pace delta in a single shuffle by race."""
    return with_pace_delta(
        with_gap_to_pole(group_rows(history, *RACE_KEY)).within(team)
    ).rows()


def with_team_form(
    entries: DataFrame, team: str, skip: int = 0, sized_like: DataFrame | None = None
) -> Groups:
    """Add the three rolling team features. ``entries`` must include ``car_pace_delta``."""
    team_groups = group_rows(entries, team, sized_like=sized_like)
    return team_groups.ordered_by(*RACE_ENTRY_KEY).trailing(**team_frames(skip))


def with_driver_form(
    history: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add the four rolling driver features in a single shuffle."""
    frames = recent_form_frames() | racecraft_frames()
    driver_groups = (
        group_rows(history, "driver", sized_like=sized_like)
        .ordered_by(*RACE_KEY)
        .trailing(**frames)
    )
    return with_track_index(
        driver_groups.within("circuit_name").ordered_by(*RACE_KEY)
    ).rows()
