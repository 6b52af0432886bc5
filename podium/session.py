"""Session defaults and the shared working folder.

Jobs that publish tables or keep state write under the cluster's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is shared storage every
executor can reach. Only a local-mode session without that setting gets a
private temporary folder, as in tests and notebooks.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings a report job wants at any scale: adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
# Shuffle partitions are sized by adaptive execution towards the advisory size,
# so the same job suits a small store and a very large one; scans split files
# into 256 MB pieces.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName("podium")
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when missing.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). A local-mode session without it gets one temporary
    folder; any other session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
            )
        configured = tempfile.mkdtemp(prefix="podium-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (``spark.checkpoint.dir``).

    Spark keeps RDD checkpoints in a per-application sub-folder of it; state
    that must outlive one application (incremental refresh progress) lives
    directly under the configured folder instead.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    return configured.rstrip("/") if configured else checkpoint_root(spark)


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared folder for published tables and state.

    With ``fresh=True`` a new unique sub-folder is returned, so that two runs
    never share output; without it the same path is returned to every
    application, which is what persistent state needs.
    """
    checkpoint_root(spark)
    root = shared_root(spark)
    path = "/".join([root, "podium", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


# So many rows reach one task of a grouping that keeps nearly all of them in memory.
ROWS_PER_TASK = 250_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` over more tasks the more ``rows`` there are, so that a task stays small in a large table.

    A grouping of rows that hardly repeat needs many times the memory of their compressed size, by which Spark sizes its
    tasks. After this step it needs no shuffle of its own, and no hash table over a whole piece of a file.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_step(df: DataFrame, path: str) -> None:
    """Write an intermediate result, and let go of its shuffle files at once.

    Spark otherwise keeps them until the driver happens to collect garbage, by
    which time a job of many steps has filled the executors' disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def remove_step(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_step`` wrote in this run and nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers (once per application).

    Jobs with Pandas UDFs need the package on the executors. On a cluster it is
    installed on the nodes or passed with ``--py-files`` when the application
    is submitted, so nothing is done here. In local mode the workers are
    processes on this machine that may start in another working directory;
    the package is zipped and handed to ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="podium-lib-"), "podium.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
