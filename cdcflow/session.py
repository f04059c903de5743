"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Jobs that cut lineage or need a table of their own write under it, so that
    a lost executor never takes intermediate state with it. Where no folder
    is named, the warehouse serves, which all executors share as well.
    """
    root = (spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """All report times are UTC; hour and day boundaries are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table `name` stored as `<folder>/<name>.parquet`, in a UTC session."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes DataFrame.checkpoint() write under the work root."""
    root = work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of one small file on whatever file system the path names, or None."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A").next()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes or replaces one small file."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark._jsc.hadoopConfiguration()).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_file(spark: SparkSession, path: str) -> bool:
    """Creates an empty file, and tells whether it was not there before. Of several
    writers only one succeeds, on file systems whose `create` can refuse to overwrite."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cuts lineage by writing `df` to the shared checkpoint folder.

    The rows are cached first: a reliable checkpoint otherwise computes its
    input twice (once to count, once to write).
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
