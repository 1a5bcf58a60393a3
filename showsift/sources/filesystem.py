"""Path and file utilities backed by the Hadoop FileSystem that Spark uses for each location."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join(location: str, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(location).rstrip("/"), *segments])


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    filesystem, path = resolve(spark, location)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, path = resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    filesystem, path = resolve(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary file and renaming it."""
    temp_location = f"{location}.draft"
    filesystem, path = resolve(spark, temp_location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())
    publish(spark, temp_location, location)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a fully written file or directory to its final location, which must not already exist."""
    filesystem, path = resolve(spark, location)
    if filesystem.exists(path) or not filesystem.rename(resolve(spark, draft)[1], path):
        raise OSError(f"could not rename {draft} to {location}")


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
