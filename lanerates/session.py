"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables, fitted models or streaming checkpoints
put them below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a cluster, so every executor and a restarted
driver can see it.  Only a local-mode session without the setting gets a
fresh temporary folder, because a machine-local folder is useless to a
cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new
    temporary folder is created and registered as the checkpoint folder.
    A cluster session without the setting is an error: a local temporary
    folder would not be visible to executors or survive the driver.
    """
    folder = _conf_value(spark, CHECKPOINT_CONF)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage that all "
            "executors and the driver can reach"
        )
    folder = tempfile.mkdtemp(prefix="lanerates-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the work folder for one job's output."""
    return f"{work_dir(spark)}/lanerates/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints land in the shared work folder."""
    folder = work_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of any executor, unlike a local
    checkpoint, so later stages never recompute from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks a core, each taking many, instead of one task a folder.

    Starting a task takes longer than listing a small folder.
    """
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

