"""Session-level helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Executors and driver must share it. A session that runs on one machine and
    names none gets a new local folder; on a cluster that is an error.
    """
    current = checkpoint_dir(spark)
    if current is None:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the driver and all executors share."
            )
        current = tempfile.mkdtemp(prefix="flightdeck-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/flightdeck/{name}-{uuid.uuid4().hex}"


def kept_path(spark: SparkSession, name: str, source: str) -> str:
    """The one shared folder for a table made from ``source``, the same in every session."""
    ensure_checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/flightdeck/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark can reach."""
    system, target = _file_system(spark, path)
    return system.exists(target)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have each write inside delete its shuffle files when it ends.

    Otherwise they stay until Spark's driver collects its garbage, so a job of many
    steps holds those of all its steps.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Scratch:
    """Intermediate tables of one job, written once to the shared folder.

    Reading a table back cuts its lineage, as a checkpoint does, and lets later
    steps read only the columns they use.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.path = scratch_path(spark, name)

    def store(self, df: DataFrame, name: str, mode: str = "error") -> DataFrame:
        """Write ``df`` under ``name`` and read it back. With the mode ``append``, earlier rows stay."""
        path = f"{self.path}/{name}"
        with shuffles_removed(self._spark):
            df.write.mode(mode).option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this object stored and nothing reads any more."""
        system, target = _file_system(self._spark, f"{self.path}/{name}")
        system.delete(target, True)


def shuffle_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partition count, for steps whose output dwarfs their input.

    Adaptive execution sizes shuffle partitions by their input bytes; a join
    that fans out (one seat becoming many pairs) would then run in very few
    tasks. Such steps partition explicitly to this count instead.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return max(spark.sparkContext.defaultParallelism, 1)
