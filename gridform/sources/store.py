"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old table before it writes the new one, so a failure in between
loses both, and a table cannot be rewritten from itself. Here every write goes to a new version
folder, and a small commit file, written last, makes that version the current one::

    history/v00000001/   superseded
    history/v00000002/   current: the latest version with a _commit.json
    history/v00000003/   uncommitted, ignored

Each output supports one writer at a time. A run cleans up only the versions that it both wrote and
superseded. It never deletes versions from earlier runs.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gridform.functions.text import backticked
from gridform.operators.reshape import union_by_name
from gridform.operators.revisions import get_latest_records
from gridform.sources.csv_files import write_csv
from gridform.sources.files import ManagedFolder, HadoopPath
from gridform.sources.literals import create_literal_df
from gridform.sources.scratch import create_unique_folder

log = logging.getLogger(__name__)

_COMMIT_FILE = "_commit.json"
MAX_PATCHES = 8


@dataclass
class Version:
    """A numbered version folder and the metadata recorded in its commit file."""

    name: str
    folder: HadoopPath
    facts: dict[str, Any] = field(default_factory=dict)


class VersionedOutput:
    """A versioned folder for any kind of output, such as a table, an export or a model."""

    def __init__(self, workspace: Workspace, name: str):
        self.folder = workspace.folder / name
        self.stamp = workspace.stamp
        self._written = workspace.written[name]

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in reversed(self._version_names()):
            commit_file = self.folder / f"{name}/{_COMMIT_FILE}"
            if commit_file.exists():
                return Version(
                    name, self.folder / name, json.loads(commit_file.read_text())
                )
        return None

    def exists(self) -> bool:
        """Return whether a current version exists and matches this output's ``stamp``, if set."""
        version = self.current()
        return version is not None and self.stamp in (None, version.facts["stamp"])

    def require(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return version

    @contextmanager
    def replacing(self) -> Iterator[Version]:
        """Yield an empty version to write to, and commit it only if the block succeeds."""
        previous = self.current()
        last_number = max((int(name[1:]) for name in self._version_names()), default=0)
        name = f"v{last_number + 1:08d}"
        self._written[name] = (self.folder / name).create_folder()
        version = Version(name, self._written[name], {"stamp": self.stamp})
        yield version
        (version.folder / _COMMIT_FILE).create_text(json.dumps(version.facts))
        log.info("stored %s", version.folder)
        self._clear_all_but(version, previous)

    def _version_names(self) -> list[str]:
        return [
            name
            for name in self.folder.child_names()
            if name[0] == "v" and name[1:].isdigit()
        ]

    def _clear_all_but(self, *versions: Version | None) -> None:
        """Delete this run's unreferenced versions. The previous one is kept for active readers."""
        retained = set()
        for version in filter(None, versions):
            retained.update(
                [version.name, *version.facts.get("partitions", {}).values()]
            )
            retained.update(version.facts.get("layers", []))
        for name in self._written.keys() - retained:
            self._written.pop(name).remove()


class CsvExport(VersionedOutput):
    """A CSV export for users and external tools. The ``<name>`` folder holds only current files.

    Files are staged in the sibling folder ``_<name>`` and moved into place when complete. The
    previous export is archived in ``_<name>``.
    """

    def __init__(self, workspace: Workspace, name: str):
        super().__init__(workspace, f"_{name}")
        self.path = workspace.folder / name

    def overwrite(self, rows: DataFrame) -> str:
        """Replace the export and return the folder that holds its files."""
        with self.replacing() as version:
            staging_path = version.folder / "draft"
            write_csv(rows, str(staging_path))
            if self.path.exists():
                self.path.move_to(self.folder / f"before-{version.name}")
            staging_path.move_to(self.path)
        return str(self.path)


class Table(VersionedOutput):
    """A Parquet table that supports full overwrites and merge-on-read upserts."""

    def read(self) -> DataFrame:
        """Read the current rows using the schema recorded at write time."""
        version = self.require()
        reader = self.folder.spark.read.schema(_get_schema(version))
        layers = version.facts.get("layers", [version.name])
        base_df, *patches = (reader.parquet(str(self.folder / name)) for name in layers)
        return (
            _apply_patches(base_df, patches, version.facts["key"])
            if patches
            else base_df
        )

    def upsert(self, rows: DataFrame, key: Sequence[str], **metadata) -> DataFrame:
        """Upsert rows by their non-null ``key`` as a patch, without rewriting existing files.

        After ``MAX_PATCHES`` patches, the next upsert compacts the table with a full rewrite.
        """
        previous = self.require()
        layers = previous.facts.get("layers", [previous.name])
        if len(layers) > MAX_PATCHES:
            return self.overwrite(_apply_patches(self.read(), [rows], key), **metadata)
        with self.replacing() as version:
            rows.write.mode("append").parquet(str(version.folder))
            version.facts.update(
                metadata, schema=previous.facts["schema"], key=list(key)
            )
            version.facts["layers"] = [*layers, version.name]
        return self.read()

    def overwrite(
        self, rows: DataFrame, partition_by: Iterable[str] = (), **metadata
    ) -> DataFrame:
        """Overwrite the table, commit ``metadata`` with it, and return the stored rows."""
        with self.replacing() as version:
            rows.write.mode("append").partitionBy(*partition_by).parquet(
                str(version.folder)
            )
            version.facts.update(metadata, schema=rows.schema.jsonValue())
        return self.read()


class PartitionedTable(VersionedOutput):
    """A Parquet table partitioned by an integer column.

    A version holds only the partitions that it overwrote. Its commit file maps every partition to
    the version that stores it. One version, the bundle, may store its partitions in shared files
    instead of one folder each.
    """

    def __init__(self, workspace: Workspace, name: str, column: str):
        super().__init__(workspace, name)
        self.column = column

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        version = self.require()
        partition_versions = version.facts["partitions"]
        bundled = _get_bundled_partitions(version)
        selected = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & map(str, partitions)
        )
        if not selected:
            return create_literal_df(self.folder.spark, [], _get_schema(version))
        reader = self.folder.spark.read.schema(_get_schema(version))
        dfs = []
        if unbundled := selected - bundled:
            paths = (
                f"{self.folder}/{partition_versions[value]}/{self._folder_key}={value}"
                for value in unbundled
            )
            dfs.append(reader.parquet(*sorted(paths)))
        if values_sql := ", ".join(sorted(selected & bundled)):
            bundle_df = reader.parquet(str(self.folder / version.facts["bundle"]))
            dfs.append(bundle_df.filter(f"{backticked(self.column)} IN ({values_sql})"))
        return union_by_name(dfs)

    def can_bundle(self, partitions: Iterable[int]) -> bool:
        """Return whether ``partitions`` covers every partition still read from the bundle."""
        version = self.current()
        return version is None or _get_bundled_partitions(version) <= set(
            map(str, partitions)
        )

    def overwrite_bundled(self, rows: DataFrame, partitions: Sequence[int]) -> None:
        """Overwrite ``partitions`` with ``rows``, in one file per task for any partition count.

        Files are sorted by the partition column so that selective reads benefit from data skipping.
        """
        if not self.can_bundle(partitions):
            raise ValueError(
                f"a new bundle must replace all of the present one in {self.folder}"
            )
        previous = self.current()
        partition_versions = previous.facts["partitions"] if previous else {}
        with self.replacing() as version:
            rows.sortWithinPartitions(self.column).write.mode("append").parquet(
                str(version.folder)
            )
            version.facts.update(schema=rows.schema.jsonValue(), bundle=version.name)
            version.facts["partitions"] = partition_versions | dict.fromkeys(
                map(str, partitions), version.name
            )

    def overwrite_partitions(
        self, rows: DataFrame, also_clear: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others in ``also_clear``."""
        previous = self.current()
        partition_versions = dict(previous.facts["partitions"]) if previous else {}
        for value in also_clear:
            partition_versions.pop(str(value), None)
        with self.replacing() as version:
            writer = rows.withColumn(self._folder_key, col(self.column)).write.mode(
                "append"
            )
            writer.partitionBy(self._folder_key).parquet(str(version.folder))
            for name in version.folder.child_names():
                key, _, value = name.partition("=")
                if key == self._folder_key:
                    partition_versions[value] = version.name
            version.facts.update(
                schema=rows.schema.jsonValue(), partitions=partition_versions
            )
            version.facts["bundle"] = previous and previous.facts.get("bundle")

    def partitions(self) -> list[int]:
        """Return the sorted partition values of the current version."""
        version = self.current()
        return sorted(map(int, version.facts["partitions"])) if version else []

    @property
    def _folder_key(self) -> str:
        """Name of the column copy used for ``partitionBy``, so each folder can be read alone."""
        return f"by_{self.column}"


class Workspace:
    """The output folder for a set of jobs. Defaults to a new folder under the checkpoint folder.

    ``stamp`` is a fingerprint of the run's inputs. Outputs record it so that a resumed run can
    distinguish its own completed stages from those built from different inputs.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, stamp: str | None = None
    ):
        self.folder = HadoopPath(
            spark, path or str(create_unique_folder(spark, "output"))
        )
        self.stamp = stamp
        # Version folders created by this run, keyed by output name and version name.
        self.written: dict[str, dict[str, ManagedFolder]] = defaultdict(dict)

    def output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self, name)

    def table(self, name: str) -> Table:
        return Table(self, name)

    def partitioned_table(self, name: str, column: str) -> PartitionedTable:
        return PartitionedTable(self, name, column)

    def csv(self, name: str) -> CsvExport:
        return CsvExport(self, name)


def _get_schema(version: Version) -> StructType:
    return StructType.fromJson(version.facts["schema"])


def _get_bundled_partitions(version: Version) -> set[str]:
    bundle_name = version.facts.get("bundle")
    return {
        value
        for value, version_name in version.facts["partitions"].items()
        if version_name == bundle_name
    }


def _apply_patches(
    base_df: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    indexed_patches = [
        patch.withColumn("_patch", lit(i)) for i, patch in enumerate(patches)
    ]
    changed_df = get_latest_records(union_by_name(indexed_patches), key, "_patch").drop(
        "_patch"
    )
    unchanged_df = base_df.join(union_by_name(patches).select(*key), list(key), "anti")
    return unchanged_df.unionByName(changed_df).select(*base_df.columns)
