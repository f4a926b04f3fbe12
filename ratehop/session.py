"""Session construction and durable scratch locations.

Jobs that materialise intermediate state (graph rounds, incremental tables, stream
checkpoints) write it below the cluster's shared checkpoint folder, read from the
``spark.checkpoint.dir`` setting of the running session. A folder is only created
here when the setting is missing and Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "ratehop", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the UI turned off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Sketches of many keys otherwise fall back to sorting the input after 128 keys a task.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "20000",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    Only a local-mode session without either gets a fresh private folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="ratehop-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ratehop/{name}-{uuid.uuid4().hex[:12]}"


def store(frame: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` to the new folder ``path`` as Parquet and return the stored table.

    Its shuffle files leave the executors' disks once the table is written, so a job of
    many steps never holds more than one step's shuffles.
    """
    spark = frame.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.option("compression", compression).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one run, each stored in a new folder made for it.

    Those that no later step reads can be dropped, so a long job does not keep all of them on disk.
    """

    def __init__(self, spark: SparkSession, name: str, compression: str = "snappy"):
        self.spark, self.folder, self.compression = spark, scratch_dir(spark, name), compression
        self.written: set[str] = set()

    def __call__(self, frame: DataFrame, name: str) -> DataFrame:
        stored = store(frame, f"{self.folder}/{name}", self.compression)
        self.written.add(name)
        return stored

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote, by default all; any other name is an error."""
        context = self.spark.sparkContext
        for name in names or sorted(self.written):
            self.written.remove(name)
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table (a Parquet file or folder) inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
