"""Where jobs keep intermediate and output tables.

Intermediate tables and lineage cuts go to the shared folder the cluster names
in ``spark.checkpoint.dir``; every run takes its own new sub-folder, so runs
never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/plantwatch/{job}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    The result has no lineage (a lost executor re-reads the files instead of
    recomputing earlier stages), and the write runs the plan once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Intermediate tables of one run, each of which can be dropped once nothing reads it any more.

    They lie in a new folder under the shared checkpoint folder. Only tables that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_run_dir(spark, job)
        self._made: dict[str, int] = {}
        self._count = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and read it back; an earlier table of that name stays until it is dropped."""
        self._count += 1
        self._made[name] = self._count
        path = f"{self._folder}/{name}-{self._count}"
        df.write.parquet(path)
        return self._spark.read.parquet(path)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Like :meth:`store`, then drop the earlier table of that name, which ``df`` may have been made from."""
        earlier = self._made.get(name)
        stored = self.store(df, name)
        if earlier is not None:
            self._delete(f"{name}-{earlier}")
        return stored

    def drop(self, *names: str) -> None:
        for name in names:
            self._delete(f"{name}-{self._made.pop(name)}")

    def clear(self) -> None:
        """Drop every table that is left."""
        self.drop(*self._made)

    def _delete(self, table: str) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{table}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
