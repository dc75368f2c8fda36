"""Filter out invalid forecasts and label the rest with race outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridform.domain import RACE_ENTRY_KEY
from gridform.functions.racing import podium_label
from gridform.sources.feeds import Feeds


def is_valid_probability() -> Column:
    """Check that ``probability`` is in [0, 1]. NaN fails, as Spark orders it above all numbers."""
    return col("probability").between(0, 1)


def get_valid_forecasts(feeds: Feeds) -> DataFrame:
    """Return current forecasts with valid probabilities. An invalid revision voids earlier ones."""
    return (
        feeds.forecasts()
        .filter(is_valid_probability())
        .select("model_name", *RACE_ENTRY_KEY, "probability")
    )


def get_labelled_forecasts(feeds: Feeds) -> DataFrame:
    """Return the valid forecasts that have a matching race result, labelled with ``is_podium``."""
    labels = feeds.results().select(*RACE_ENTRY_KEY, podium_label().alias("is_podium"))
    return get_valid_forecasts(feeds).join(labels, RACE_ENTRY_KEY)
