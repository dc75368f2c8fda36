"""As-of join: look up the latest state of a key before a given time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gridform.operators.groups import group_rows
from gridform.operators.reshape import union_by_name


def join_latest_before(
    requests: DataFrame,
    states: DataFrame,
    key: str,
    time: Sequence[str],
    sequence: str,
    request_id: Sequence[str],
) -> DataFrame:
    """Join each request to the latest state for its key strictly before its ``time``.

    State columns are null if there is no match. ``sequence`` numbers a key's states in time order,
    and ``request_id`` breaks ties between requests with the same key and time.

    An equi-join on the key would pair each request with the key's entire history. Instead, both
    sides are unioned and sorted by time, and the latest state is forward-filled.
    """
    state_cols = [
        sequence,
        *(name for name in states.columns if name not in (key, *time, sequence)),
    ]
    timeline = union_by_name(
        [requests, states.select(key, *time, struct(*state_cols).alias("_state"))]
    )
    # Requests have a null sequence number, so they sort before states with the same time.
    window = group_rows(timeline, key).ordered_by(
        *time, col("_state")[sequence], *request_id
    )
    filled_df = window.running_max(_latest=col("_state")).rows()
    return filled_df.filter(col("_state").isNull()).select(
        *requests.columns, "_latest.*"
    )
