"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# splitting and broadcast decisions made on measured sizes), and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", app: str = "barflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the defaults above plus ``conf``.

    In local mode the driver is the only JVM, so it gets the memory.
    """
    builder = SparkSession.builder.master(master).appName(app)
    local = {"spark.driver.memory": "16g"} if master.startswith("local") else {}
    for key, value in {**DEFAULT_CONF, **local, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the SparkContext. Jobs that cut lineage
    need it. In local mode, where every task runs on this machine, an unset
    folder is created once for the session; on a cluster a missing setting is
    an error rather than a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="barflow-ckpt-")
        sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext checkpoint folder match the session setting."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one intermediate table."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Cut a DataFrame's lineage by writing it as a Parquet table under the
    shared checkpoint folder and reading it back.

    Used for small per-key state that later rounds of an iterative job read
    several times. Unlike an RDD checkpoint, the stored table carries its real
    size, so the planner broadcasts this small side and streams the large one.
    """
    spark = df.sparkSession
    path = scratch_table_path(spark, "state")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    It keeps them until the driver's JVM collects its garbage. A driver that only
    plans jobs hardly ever does, so the files of all jobs would add up on disk.
    """
    spark.sparkContext._jvm.System.gc()


def materialize_large(df):
    """As :func:`materialize`, for a table about as large as the input: what was
    shuffled to build it is deleted at once."""
    stored = materialize(df)
    release_shuffles(df.sparkSession)
    return stored


def materialize_buckets(df, *keys):
    """As :func:`materialize`, for a large table that is joined by ``keys`` several
    times: its rows are dealt by them once, so that later joins shuffle only the
    other side. The table's name is gone from the catalog once it is read.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_table_path(spark, "buckets")
    name = f"buckets_{uuid.uuid4().hex}"
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    release_shuffles(spark)
    return stored
