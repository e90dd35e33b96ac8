"""Path utilities built on the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The marker file for a committed write, and the option that controls whether Spark creates it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object-store location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of three per path.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, folder: str, unused_path: str) -> None:
    fs, target_path = resolve_path(spark, unused_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_path(spark, folder)[1], target_path
    ):
        raise OSError(f"cannot move {folder} to {unused_path}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    fs, marker_path = resolve_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(marker_path, False).close()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Only use this on directories created by the running job."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
