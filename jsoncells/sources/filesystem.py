"""Directory operations on the Hadoop file system that Spark uses for a given path."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize a path to its fully qualified form."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_file_stats(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each non-hidden file at or under ``path``, sorted."""
    fs, hadoop_path = resolve_path(spark, path)
    pending = list(fs.globStatus(hadoop_path) or ())
    file_stats = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending += [
                entry
                for entry in children
                if not entry.getPath().getName().startswith(("_", "."))
            ]
        else:
            file_stats.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(file_stats)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {directory}")
