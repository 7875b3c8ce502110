"""Session settings and the shared working folder.

Jobs that cut lineage (iterative graph jobs, exact ranking) or write tables
need a folder that every executor can reach.  That folder is the one the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A file stream lists every new file as its own path; without a cap the
    # parallel listing job starts one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "quarry",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    would not be visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if current is None:
        if configured is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
                )
            configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        sc.setCheckpointDir(configured)
    return configured if configured is not None else os.path.dirname(sc.getCheckpointDir())


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-work/{label}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, qualified with its file system, and that file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.makeQualified(found), files


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the shared folder; cuts the lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    The written table cuts the lineage like a checkpoint, and because the
    planner then knows its real size, a small table can be broadcast.
    ``options`` go to the Parquet writer.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A table of more rows is shuffled to a join, never broadcast.
BROADCAST_ROWS = 100_000


def join_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, of ``rows`` rows (counted if not given), as one side of a join that doesn't broadcast large tables.

    The planner goes by the size of the written files, where an id takes a few
    bytes.  A broadcast passes through the driver, which needs many times as much for it.
    """
    return df.hint("merge") if (df.count() if rows is None else rows) > BROADCAST_ROWS else df
