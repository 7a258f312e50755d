"""Session construction and the shared work folder.

Jobs that cut lineage (``checkpoint``) or keep streaming progress need a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; a local session without one gets a fresh private
folder so that tests and single-machine runs still work.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DELIVERED = "delivery string, path string, modified long, length long"


def build_session(master: str = "local[*]", app_name: str = "claimscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession tuned for these jobs.

    AQE stays on so that shuffle partitions coalesce at small scale and skewed
    joins split at large scale; the UI is off because batch jobs do not need it.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the SparkContext's checkpoint directory or ``spark.checkpoint.dir``.
    Only a local session without either gets a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors")
    own = tempfile.mkdtemp(prefix="claimscope-checkpoint-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir() or own


def work_dir(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint root for one job run.

    Nothing is created here: Spark's writers make the folder in whatever file
    system the root names.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def progress_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which one job keeps its progress over one delivery of files at ``source``.

    A later call gets the same folder, so that a stopped stream resumes and new files
    are added, as long as all files of the delivery are still there unchanged. After
    one was replaced or removed, the files count as a new delivery with a new folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    base = f"{root.rstrip('/')}/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    listed = spark.read.format("binaryFile").load(source).select("path", F.unix_micros("modificationTime"), "length")
    current = {tuple(row) for row in listed.collect()}
    deliveries: dict[str, set] = {}
    try:
        for delivery, *file in spark.read.schema(_DELIVERED).parquet(f"{base}/files").collect():
            deliveries.setdefault(delivery, set()).add(tuple(file))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    unchanged = [d for d, files in deliveries.items() if files <= current]
    delivery = max(unchanged, key=lambda d: len(deliveries[d]), default=f"delivery-{uuid.uuid4().hex[:12]}")
    if added := current - deliveries.get(delivery, set()):
        spark.createDataFrame([(delivery, *file) for file in added], _DELIVERED).coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{delivery}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint root and read back.

    Cuts the lineage: later stages read files that outlive any executor instead
    of computing ``df`` again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
