"""Where jobs keep their tables, checkpoints and progress markers.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
All reads and writes go through Spark, so the folder may be on HDFS or an
object store.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "tallyclock", job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from a written table: a lost executor costs no
    recomputation of earlier steps, and Spark knows the table's true size
    when it decides whether to broadcast it.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete table lies at ``path``.

    A write leaves its success marker last, so a half-written folder counts as
    no table. Any other storage error is raised.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_SUCCESS"))
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)
