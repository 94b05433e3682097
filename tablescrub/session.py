"""Spark session set-up and the shared working folder.

Jobs that must persist state between runs (ledgers, stream checkpoints,
versioned tables) or cut long lineages keep their files under the folder named
by ``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
it is only created here when the session runs in local mode and has none.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "tablescrub",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", conf.pop("driver_memory", "8g"))
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; made in a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage so that "
            "checkpoints and job state survive the loss of an executor")
    folder = tempfile.mkdtemp(prefix="tablescrub-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written once to a new folder under the checkpoint root and read back.

    For tables that several later steps read. Unlike a cached table it outlives a lost
    executor and holds no memory, and later steps read only the columns they need.
    """
    path = f"{work_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps what must outlive a run, for the tables in one folder.

    ``spark.tablescrub.stateDir`` names the shared folder for such state. With it, a job
    that runs again on the same tables carries on where it stopped. Without it, every run
    starts afresh in a new folder.
    """
    root = spark.conf.get("spark.tablescrub.stateDir", None)
    if not root:
        return work_folder(spark, job)
    of_tables = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{job}-{of_tables}"


def new_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where this run of a job writes its table; the next run and other jobs find it by ``latest_output``.

    Outputs stay under ``spark.tablescrub.stateDir``, or the session's warehouse without that
    setting. Each run writes a folder of its own, so one that fails leaves the last table as it is.
    """
    return f"{_outputs(spark, job, data_dir)}/v{time.time_ns():020d}"


def latest_output(spark: SparkSession, job: str, data_dir: str) -> str | None:
    """The folder of the last finished table of a job, if there is one."""
    root = _outputs(spark, job, data_dir)
    done = [name for name in list_dirs(spark, root) if committed(spark, f"{root}/{name}")]
    return f"{root}/{max(done)}" if done else None


def _outputs(spark: SparkSession, job: str, data_dir: str) -> str:
    root = spark.conf.get("spark.tablescrub.stateDir", None) or spark.conf.get("spark.sql.warehouse.dir")
    of_tables = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/tablescrub-outputs/{job}-{of_tables}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system (works on any cluster storage)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file (not a folder), through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())
