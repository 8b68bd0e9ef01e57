"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster this must be a shared file system (HDFS, object store), and the cluster
    sets ``spark.checkpoint.dir``.  Only when it is unset, a new folder on Hadoop's default
    file system, which all machines of a cluster see, is registered.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"/tmp/meridian-checkpoints/{uuid.uuid4().hex}")
        root = jvm.org.apache.hadoop.fs.FileSystem.get(conf).makeQualified(folder).toString()
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``.

    Jobs write their tables, quarantines and stream checkpoints here.  Each call gives a
    path no earlier run has used, so a job never overwrites another run's output.  The
    folder is created by the first write into it.
    """
    return f"{checkpoint_root(spark)}/meridian/{name}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back, for one round of many.

    That cuts the lineage, and Spark learns the size from the files.  A checkpoint keeps the
    estimate, which every join multiplies, until planning alone takes for ever.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (e.g. a spent round).

    Only for paths returned by ``work_dir`` in this run and written by this library.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
