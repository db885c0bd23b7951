"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession

from fraudprep.errors import InputError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, for readers outside the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str) -> None:
    """Raise unless a file or directory exists at ``path``, which may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise InputError(f"{path} does not exist")


def list_names(spark: SparkSession, path: str, only_folders: bool = False) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = (
        status
        for status in fs.listStatus(hadoop_path)
        if not only_folders or status.isDirectory()
    )
    return sorted(status.getPath().getName() for status in statuses)


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()
