"""Context shared by the stages of a pipeline run."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from gridform.domain import HISTORY_SEASONS, SeasonRange
from gridform.sources.feeds import Feeds
from gridform.sources.store import Workspace


class RunContext:
    """Holds a run's input tables, output directory and history season range.

    Stage functions come in pairs. One, such as ``store_history``, computes an output and overwrites
    the stored version. The other, such as ``load_or_build_history``, reads that output and rebuilds
    it if it is missing or its inputs have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        seasons: SeasonRange = HISTORY_SEASONS,
    ):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self.outputs = Workspace(spark, output_dir)
        self.seasons = seasons

    def sources(self, inputs: Iterable[str] = (), outputs: Iterable[str] = ()) -> dict:
        """Return current input fingerprints and output versions, to store as lineage metadata."""
        versions = {name: self.outputs.output(name).current() for name in outputs}
        return {
            "inputs": {name: self.feeds.fingerprint(name) for name in inputs},
            "outputs": {
                name: version.name for name, version in versions.items() if version
            },
        }

    def is_fresh(self, name: str) -> bool:
        """Return whether an output exists and none of its upstream dependencies have changed.

        An input table that is missing from this run is treated as unchanged.
        """
        output = self.outputs.output(name)
        if not output.exists():
            return False
        recorded = output.require().facts.get("sources") or self.sources()
        current = self.sources(recorded["inputs"], recorded["outputs"])
        return (
            all(
                fingerprint in (None, recorded["inputs"][table])
                for table, fingerprint in current["inputs"].items()
            )
            and current["outputs"] == recorded["outputs"]
            and all(map(self.is_fresh, recorded["outputs"]))
        )
