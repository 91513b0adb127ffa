"""File system operations that the DataFrame API lacks, for any storage that Spark can access."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_alternation(names: Iterable[object]) -> str:
    """Build a glob alternation such as ``{a,b}``. Names must not contain glob metacharacters."""
    return "{" + ",".join(map(str, names)) + "}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that becomes visible at ``path`` only once fully written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_write_temp_file(spark, path, text), hadoop_path):
        raise FileExistsError(path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_cls.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(_write_temp_file(spark, path, text), hadoop_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the paths and their file counts, sizes and modification times."""
    metadata = []
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        metadata.append(
            (path, summary.getFileCount(), summary.getLength(), modified_at)
        )
    return sha256(repr(metadata).encode()).hexdigest()[:16]


def _write_temp_file(spark: SparkSession, path: str, text: str) -> JavaObject:
    """Write ``text`` to a hidden temporary file next to ``path`` and return its Hadoop path."""
    parent_dir, file_name = path.rsplit("/", 1)
    fs, temp_path = _resolve_hadoop_path(
        spark, f"{parent_dir}/.{file_name}.{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
