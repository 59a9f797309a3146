"""Lake storage: working folders, whole tables and commit markers.

All paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store. Working data lives under the folder the cluster
names in ``spark.checkpoint.dir``; a local session without one gets a scratch
folder of its own, while a cluster session must configure it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the SparkContext). Only a
    local-mode session without one gets a fresh scratch folder; on a cluster the
    setting is required, because executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-checkpoint-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/fundlake/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, empty work folder that exists."""
    path = new_work_dir(spark, name)
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
    return path


def write_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Atomically create a small marker file; False if it already exists.

    A marker is a safe commit point for a multi-table write where the store
    creates a file without overwrite atomically, as HDFS does. An object store
    without that guarantee needs one writer per lake.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    try:
        out = fs.create(hpath, False)
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table, replacing what was at ``path``."""
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write a frame once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like a reliable checkpoint, but stores columnar data and
    computes the frame only once; a lost executor does not lose the result.
    Rows with equal values in the columns ``folders`` share a folder, so a filter
    on these reads only the folders it needs.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
