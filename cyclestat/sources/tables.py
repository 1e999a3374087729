"""Locating input tables and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session's parallelism over all cores.

    A raw table stored as one or a few large row groups would otherwise be
    typed, parsed or decoded by one task.  The check is made at plan time;
    tables that already split into enough partitions (any table of real
    size) are returned unchanged, so no shuffle is added at scale.  Filters
    and column pruning still reach the scan below the repartition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw input table whose rows need per-row parsing, spread over all cores."""
    return spread(read_table(spark, tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write intermediate and output tables to.

    It is the session's ``spark.checkpoint.dir``, so that written tables and
    checkpoints land on shared storage every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "before running jobs that write tables"
        )
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cyclestat/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (one listing call), empty when none match."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(hadoop_path)
    return [] if statuses is None else sorted(str(s.getPath().toString()) for s in statuses)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this process created itself in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text`` (used for commit markers); fails if it exists."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
