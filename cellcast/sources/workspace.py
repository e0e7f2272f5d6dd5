"""Where intermediate tables and checkpoints go.

Intermediate results (staged hotels, geocoder answers, checkpoints of
iterative jobs) are written under the session's checkpoint folder, which on
a cluster must be a shared file system that survives the loss of any
executor. The folder is read from ``spark.checkpoint.dir`` or from the
SparkContext. Only a session with a local master and no such setting gets a
fresh folder of its own, because there the local disk is the shared one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder that all executors reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellcast-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run's table."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the work root and read back.

    Cuts the lineage and lets several later steps share one computation. The
    folder is new for each call and is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run itself has made under a new name."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
