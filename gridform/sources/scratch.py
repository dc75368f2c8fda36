"""Store intermediate tables in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridform.sources.files import ManagedFolder, HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> HadoopPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gridform-")
        ManagedFolder(spark, folder).remove_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return HadoopPath(spark, folder)


def create_unique_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a uniquely named folder under the checkpoint folder."""
    return (
        get_checkpoint_folder(spark) / f"gridform-{purpose}-{uuid.uuid4().hex}"
    ).create_folder()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that is deleted when the active scope, or else the application, exits."""
    folder = create_unique_folder(spark, "scratch")
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back using ``spark`` or its own session.

    The result supports column pruning and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(str(folder))
    return spark.read.schema(df.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a block or decorated function when it exits."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def outside_scopes() -> Iterator[None]:
    """Exclude the tables materialized in a block from cleanup by any enclosing scratch scope."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint. Cheaper than ``materialize`` for loop state read in full."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
