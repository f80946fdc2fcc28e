"""Session settings, durable work folders and lineage cuts.

Jobs that write results or cut lineage use folders under the shared
location the cluster names in ``spark.checkpoint.dir`` (or under
``spark.aerodesk.outputDir`` when that is set). A folder is never reused:
every write goes to a fresh, uniquely named folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.aerodesk.outputDir"
_steps: ContextVar[str | None] = ContextVar("steps", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "aerodesk") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    join partitions and turns joins against small runtime results into
    broadcast joins, each based on measured sizes.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; only a local session without one gets a fresh
    private folder. On a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="aerodesk-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/") + "/aerodesk-output"
    return ensure_checkpoint_dir(spark).rstrip("/") + "/aerodesk-output"


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one job's output; nothing exists there yet."""
    return f"{_output_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def measured_steps(spark: SparkSession) -> Iterator[None]:
    """Let :func:`cut_lineage` store Parquet files inside this block, and remove them at its end.

    A checkpoint passes on the size that Spark estimated for its plan, and
    joins multiply estimates: a job of many steps soon takes tiny tables for
    huge ones and shuffles and sorts all of them. Files have their true size.
    Results must be written, or checkpointed, before the block ends.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/steps-{uuid.uuid4().hex}"
    outer = _steps.set(folder)
    try:
        yield
    finally:
        _steps.reset(outer)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where later stages would otherwise recompute a long plan, or where
    values assigned once (sequence numbers) must not change when a lost
    executor's work is redone.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if folder := _steps.get():
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return df.checkpoint(eager=True)
