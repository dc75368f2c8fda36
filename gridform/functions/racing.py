"""Racing domain rules as expressions over the standard result, qualifying and lap columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit

from gridform.domain import PODIUM_PLACES

# Status values used by the features. Both require an exact match.
FINISHED = "Finished"
DID_NOT_FINISH = "DNF"


def is_in_top_n(
    position_col: str = "finish_position", places: int = PODIUM_PLACES
) -> Column:
    """Check whether the position is between 1 and ``places`` inclusive; false for null."""
    return coalesce(col(position_col).between(1, places), lit(False))


def podium_label(
    position_col: str = "finish_position", places: int = PODIUM_PLACES
) -> Column:
    """Return ``is_in_top_n`` as a binary class label (1 or 0)."""
    return is_in_top_n(position_col, places).cast("int")


def is_finished() -> Column:
    """Check whether the car finished on the lead lap. Training counts all others as DNFs."""
    return col("status").eqNullSafe(FINISHED)


def has_dnf_status() -> Column:
    """Check whether the status is exactly ``DNF``. Serving counts only these rows as DNFs."""
    return col("status").eqNullSafe(DID_NOT_FINISH)


def team_key() -> Column:
    """Return the ``team`` key: the team id, falling back to the team name if the id is null."""
    return coalesce("team_id", "team_name").alias("team")


def places_gained() -> Column:
    """Return grid position minus finishing position; null if either is null."""
    return col("grid_position").cast("bigint") - col("finish_position")


def best_segment_time() -> Column:
    """Return the fastest time across Q1-Q3, used as the qualifying time in the race history."""
    return least("q1", "q2", "q3")


def last_segment_time() -> Column:
    """Return the last non-null time across Q1-Q3, used as the qualifying time on entry sheets."""
    return coalesce("q3", "q2", "q1")


def pit_time_delta() -> Column:
    """Return pit exit time minus pit entry time within one lap row, in microseconds.

    A pit stop usually ends on the next lap's row, so the result is often null or negative.
    """
    return col("pit_out_time") - col("pit_in_time")
