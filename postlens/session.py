"""Spark session defaults and the shared working folder.

Jobs that cut lineage (iterative graph rounds, stored intermediate tables,
streaming checkpoints) write under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; it is read from the
session and never overridden. Only a local session without the setting gets a
fresh private folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs: UTC rendering of catalog times, adaptive
# execution for skewed searches, and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "postlens", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the defaults above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Work folders named inside the innermost ``dropping_work_dirs`` block.
_named_in_block: ContextVar[list[str] | None] = ContextVar("named_in_block", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        root = tempfile.mkdtemp(prefix="postlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    path = f"{_checkpoint_root(spark)}/postlens/{purpose}/{uuid.uuid4().hex}"
    named = _named_in_block.get()
    if named is not None:
        named.append(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def drop_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run got from ``work_dir`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def dropping_work_dirs(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, every folder that ``work_dir`` named inside it.

    For jobs that write their result elsewhere before the block ends: tables that are
    still to be read lazily must not lie in these folders.
    """
    named: list[str] = []
    token = _named_in_block.set(named)
    try:
        yield
    finally:
        _named_in_block.reset(token)
        for path in named:
            drop_work_dir(spark, path)


class WorkTables:
    """Tables that a job of many rounds stores under the shared work folder and removes after use."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.paths = spark, purpose, []

    def store(self, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that a lost executor repeats one step at most."""
        self.paths.append(work_dir(self.spark, self.purpose))
        df.write.parquet(self.paths[-1])
        return self.spark.read.parquet(self.paths[-1])

    def drop_all_but_last(self, first: int = 0) -> None:
        """Remove the stored tables, save the ``first`` ones and the newest."""
        while len(self.paths) > first + 1:
            drop_work_dir(self.spark, self.paths.pop(first))

    def drop_all(self) -> None:
        """Remove every stored table."""
        while self.paths:
            drop_work_dir(self.spark, self.paths.pop())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared root."""
    return _checkpoint_root(spark)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's code to Python workers inside the task closures.

    Functions of the named module are pickled by value, so executors need not
    have this package installed to run its pandas UDFs.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
