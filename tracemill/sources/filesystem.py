"""File operations using the Hadoop FileSystem API, which supports local, HDFS and object-store paths."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    size: int
    modified_ms: int


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and authority that Spark resolves it to."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, folder)
    return (
        _fetch_names(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_file_info(spark: SparkSession, folder: str) -> dict[str, FileInfo]:
    """Return metadata for each file directly in `folder`, including hidden and empty files. The folder must exist."""
    fs, hadoop_path = resolve_filesystem(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    items = zip(_fetch_names(spark, statuses), statuses)
    return {
        name: FileInfo(status.getLen(), status.getModificationTime())
        for name, status in items
        if status.isFile()
    }


def read_first_bytes(
    spark: SparkSession, folder: str, names: list[str], num_bytes: int
) -> list[bytes]:
    """Read the first `num_bytes` bytes of each named file."""
    fs = _get_raw_filesystem(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    headers = []
    for name in names:
        with closing(fs.open(path_class(f"{folder}/{name}"))) as stream:
            headers.append(bytes(stream.readNBytes(num_bytes)))
    return headers


def copy(spark: SparkSession, source: str, target: str, prefix: bytes = b"") -> None:
    """Copy `source` to a new file at `target`, prepending `prefix`."""
    fs, hadoop_path = resolve_filesystem(spark, target)
    with closing(
        _get_raw_filesystem(spark, source).open(resolve_filesystem(spark, source)[1])
    ) as input_stream:
        with closing(fs.create(hadoop_path, False)) as output_stream:
            output_stream.write(prefix)
            input_stream.transferTo(output_stream)


def make_folders(spark: SparkSession, parent: str, names: list[str]) -> None:
    fs, parent_path = resolve_filesystem(spark, parent)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        fs.mkdirs(path_class(parent_path, name))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not exist yet."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def _fetch_names(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Fetch all names in a ``FileStatus`` array from the JVM in one call."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def _get_raw_filesystem(spark: SparkSession, path: str) -> JavaObject:
    """Return the file system for `path` without the local checksum wrapper, which fails on names with a colon."""
    fs, _ = resolve_filesystem(spark, path)
    return fs.getRawFileSystem() if "getRawFileSystem" in dir(fs) else fs
