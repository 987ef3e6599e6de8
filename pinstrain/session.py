"""Where jobs write their outputs.

Outputs go under the folder named by the `spark.pinstrain.outputDir`
setting, or else under the session's checkpoint folder (the shared folder
named by `spark.checkpoint.dir`). Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.pinstrain.outputDir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write their outputs."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = checkpoint.rstrip("/") + "/pinstrain"
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder for one named output under the output root."""
    return "/".join([output_root(spark), *parts])


def source_path(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for one named output made from the data under `source`, so outputs of different inputs stay apart."""
    return output_path(spark, *parts, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def complete_outputs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path` whose writing was finished."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job wrote itself earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def smaller_splits(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Jobs started inside read at most `most_bytes` of files per task; a lower setting of the session is kept."""
    before = spark.conf.get(SPLIT_CONF)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > most_bytes:
        spark.conf.set(SPLIT_CONF, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_CONF, before)
