"""File utilities for any file system that Spark supports (HDFS, object store, local)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URL, without percent-encoding."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of all files at or under a path, without reading their contents."""
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return listing_fingerprint(listing_df.select("path", "length", "modificationTime"))


def listing_fingerprint(listing_df: DataFrame) -> str:
    """Compute the `fingerprint` from a DataFrame of file paths, sizes and modification times."""
    n_files, digest = listing_df.selectExpr("count(1)", "bit_xor(xxhash64(*))").first()
    return f"{n_files} files, digest {digest}"


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that Spark's file readers assign to one task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file URLs of `df` in a `value` column, including empty files that produce no rows."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a directory created by this application for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not put {path} in place.")
