"""File operations using the session's Hadoop file systems, supporting any path Spark can read."""

import json
import re
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Exceptions that a checksummed file system raises for a partially written file.
_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")

# Expected contents of a table directory: part files, markers, checksums and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d{5,}-[0-9a-f-]{36}[-._].*|_SUCCESS|_FINISHED\.json)(\.crc)?"
    r"|_temporary|\.spark-staging-.*"
)
_PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")


class FileSignature(NamedTuple):
    """Fingerprint used to detect changes to a file or directory."""

    n_bytes: int
    digest: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers would resolve it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's entry names in code point order, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _is_spark_output(fs: JavaObject, status: JavaObject) -> bool:
    hadoop_path = status.getPath()
    name = hadoop_path.getName()
    if _PARTITION_DIR_PATTERN.fullmatch(name) and status.isDirectory():
        return all(_is_spark_output(fs, child) for child in fs.listStatus(hadoop_path))
    return bool(_SPARK_OUTPUT_PATTERN.fullmatch(name))


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if overwriting the path would delete anything other than Spark table output."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    if not all(_is_spark_output(fs, status) for status in statuses):
        raise FileExistsError(
            f"{path} is in the way and is not just a table written by Spark"
        )


def signature(spark: SparkSession, path: str) -> FileSignature:
    """Return the size of a file or directory and a digest of each file's path, size and mtime."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return FileSignature(status.getLen(), status.getModificationTime())
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return FileSignature(
        *files_df.agg(F.zeroifnull(F.sum("length")), F.zeroifnull(digest)).first()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON document."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, returning None if it is missing or truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _TRUNCATED_FILE_ERRORS:
            return None
        raise
    finally:
        stream.close()
