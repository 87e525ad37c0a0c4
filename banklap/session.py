"""Session helpers: a tuned local session and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# partition counts at runtime, skew-join splitting handles hot keys, and the
# broadcast threshold is the size check behind every automatic broadcast.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "banklap") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("BANKLAP_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage. Only a local session
    without the setting gets a fresh private folder, so that tests and
    single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="banklap-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df):
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from what was written.

    Used where a result feeds several later plans or comes out of a Python
    stage: the plans that follow start from a scan of the written files and
    read only the columns they need, and a lost executor costs a re-read
    rather than a recomputation of everything before it.
    """
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int):
    """Python stages that run inside this block get at most ``rows`` rows at a time.

    Spark counts a batch in rows whatever their width, and every running task
    holds its batch twice outside the heap: in the JVM and in its Python worker.
    A smaller limit set by the caller stays, and the old one returns afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per Spark context).

    Python stages (HTML reduction, model scoring) unpickle functions from this
    package on the executors, so the package is zipped and added with
    ``addPyFile``; Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import pathlib
    import zipfile

    pkg = pathlib.Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for f in pkg.rglob("*.py"):
            z.write(f, f.relative_to(pkg.parent).as_posix())
    target = work_path(spark, "pyfiles")
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(target + "/banklap.zip")
    fs = jvm_path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(jvm_path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target + "/banklap.zip")
    _SHIPPED.add(sc.applicationId)
