"""Store intermediate results in a shared scratch directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_intermediate_paths: ContextVar[list[str]] = ContextVar("written_steps")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelchatter-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, grouped by application id for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_dir(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, schema: StructType | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics. By default the
    table is read back using the schema and session of ``df``.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    _intermediate_paths.get([]).append(path)
    return spark.read.schema(schema or df.schema).parquet(path)


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within the block.

    This prevents long-running jobs from filling the scratch directory.
    """
    created_paths: list[str] = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_paths = _intermediate_paths.get([])
    with discarding_steps(spark):
        result = materialize(compute())
        outer_paths.append(_intermediate_paths.get().pop())
    return result
