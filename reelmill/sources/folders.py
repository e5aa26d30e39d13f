"""Path and file utilities for Hadoop-compatible file systems."""

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments as strings, because `pathlib` would collapse the `//` of a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders under `parent` that contain a `_SUCCESS` marker."""
    file_system, pattern = resolve_hadoop_path(
        spark, join_path(parent, "*", "_SUCCESS")
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_folder_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
