"""Session helpers: the shared storage folder and a session builder for local runs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Optional session setting naming the folder where jobs write their tables.
STORE_CONF = "bunna.store.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or spark.sparkContext.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Folder for the tables this library writes.

    ``bunna.store.dir`` wins when set; otherwise a ``bunna_store`` folder under the
    cluster's shared ``spark.checkpoint.dir``.  There is no machine-local fallback:
    a job that must write fails clearly when neither is configured.
    """
    try:
        explicit = spark.conf.get(STORE_CONF, None)
    except Exception:
        explicit = None
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return base.rstrip("/") + "/bunna_store"


def store_for(spark: SparkSession, data_dir: str) -> str:
    """Store folder for the tables derived from one input folder.

    Outputs of different input folders never mix: the folder name carries the
    input folder's base name and a short hash of its full path.
    """
    clean = data_dir.rstrip("/")
    base = clean.rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{store_root(spark)}/{base}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Stored bytes of lines that one task should group.  Sorted in memory, they take up to forty times as much.
GROUPED_BYTES = 4 << 20


def grouping_tasks(spark: SparkSession, path: str) -> int | None:
    """How many tasks should group the rows stored at ``path``; None if the session's usual number will do.

    With a fixed number of tasks, each would hold more the more is stored, and spill.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    tasks = -(-size // GROUPED_BYTES)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def deal_out(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, of ``tasks`` or the session's usual number."""
    return rows.repartition(*keys) if tasks is None else rows.repartition(tasks, *keys)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run.

    Only for folders a job made for itself (such as a staging table under a fresh
    uuid); never call it on a path that came from an argument, a setting or data.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at ``spark.checkpoint.dir`` when it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = checkpoint_dir(spark)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(base)


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the store root for one run of a job."""
    return "/".join([store_root(spark), *parts, uuid.uuid4().hex])


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "bunna") -> SparkSession:
    """Session for local runs and tests: AQE on, UTC, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.driver.memory", os.environ.get("BUNNA_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
