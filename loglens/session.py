"""Session-level helpers: the shared work folder and path handling.

Jobs that write intermediate tables, stream checkpoints or sinks put them in
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Age up to which file streams read new files. Spark would skip those a week older than the newest.
ANY_AGE = "36500d"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh local folder; any other
    master must name a shared folder, since executors cannot see a machine's
    local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that it is computed once."""
    target = fresh_dir(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def accepted_rows(parsed: DataFrame, path: str | None = None) -> DataFrame:
    """Store parsed rows in one pass, accepted and rejected ones apart, and return the accepted.

    ``parsed`` has a column ``reject_reason``, NULL for accepted rows. The folder is ``path``
    or a new shared one; in it, ``outcome=rejected`` holds the quarantined rows.
    """
    spark, path = parsed.sparkSession, path or fresh_dir(parsed.sparkSession, "parsed")
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    rows = parsed.withColumn("outcome", outcome)
    rows.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where("outcome = 'accepted'").drop("outcome", "reject_reason")


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and those above it, where they are missing."""
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def stream_source_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a table at ``path``.

    A file stream watches a folder. A folder is streamed as it is; a single
    file is streamed through its parent folder with a filter on its name.
    """
    if is_directory(spark, path):
        return path, None
    return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest ``n`` of the folders ``path/v=<n>`` whose write committed (``_SUCCESS``)."""
    numbers = [int(name[2:]) for name in list_children(spark, path) if name.startswith("v=") and name[2:].isdigit()]
    for n in sorted(numbers, reverse=True):
        if path_exists(spark, posixpath.join(path, f"v={n}", "_SUCCESS")):
            return n
    return None
