"""Session-level helpers: where shared job output lives, and lineage cuts.

Jobs that write tables (exports, current-state tables, streaming sinks) place
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by every executor, so a lost executor never takes written
data with it.  The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# folders given out by this process, the only ones that it may remove
_own_folders: set[str] = set()


# Settings the jobs are designed for; pass them to the session builder.
RECOMMENDED_SETTINGS = {
    # re-plan at run time: coalesce small shuffles, split skewed join partitions,
    # switch to broadcast joins for sides measured small
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # larger scan splits and shuffle targets keep task counts manageable on
    # very large inputs; adaptive execution still splits skewed partitions
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # streaming state (seen payment ids) can outgrow memory: keep it in RocksDB
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # timestamps in the tables carry no zone
    "spark.sql.session.timeZone": "UTC",
    # remove a checkpoint once nothing refers to it any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Windows-1252 and other Java charsets for legacy CSV files
    "spark.sql.legacy.javaCharsets": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    folder = f"{checkpoint_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def remove_job_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``job_folder`` gave out in this process, once it is no longer read."""
    if folder not in _own_folders:
        raise ValueError(f"{folder} was not made by this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _own_folders.discard(folder)


def write_result(df: DataFrame, folder: str) -> None:
    """Write ``df`` as Parquet and remove the shuffle files that only this write needed.

    Spark otherwise keeps them until the driver's garbage collector finds them unused, so a job
    of many written steps would hold the shuffles of all of them on disk.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(setting, before)


@contextmanager
def reused(df: DataFrame, how: str = "written") -> Iterator[DataFrame]:
    """Compute ``df`` once for several uses within a block, and release it at the end.

    ``written`` keeps it as Parquet in the shared folder, which survives lost executors;
    ``cached`` keeps it with the executors; ``plain`` computes it for each use.  What is made
    from it must be written or collected before the block ends.
    """
    spark = df.sparkSession
    if how == "plain":
        yield df
    elif how == "cached":
        df = df.cache()
        try:
            yield df
        finally:
            df.unpersist()
    elif how == "written":
        folder = job_folder(spark, "reused")
        try:
            write_result(df, folder)
            yield spark.read.schema(df.schema).parquet(folder)
        finally:
            remove_job_folder(spark, folder)
    else:
        raise ValueError(f"unknown way to reuse a table: {how!r}")


def side_table(df: DataFrame, name: str) -> DataFrame:
    """Write a job's side report and publish it as the temporary view ``name``."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    report = df.sparkSession.read.parquet(folder)
    report.createOrReplaceTempView(name)
    return report


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and drop its lineage.

    Uses ``checkpoint()``, which writes to the shared checkpoint folder; the
    context's checkpoint directory is pointed there when it is not set yet.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
