"""File and directory helpers for any Spark-supported storage, using the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Join the paths in the JVM to avoid a Py4J round trip per entry.
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within a file system. Fails if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {target}.")


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for detecting changes to a file or a directory listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return " ".join(
        [
            path,
            *(
                f"{status.getModificationTime()}:{status.getLen()}"
                for status in statuses
            ),
        ]
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
