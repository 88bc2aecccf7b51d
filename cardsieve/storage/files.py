"""File system utilities not provided by Spark's readers and writers."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that emits a ``_SUCCESS`` marker even if the cluster configuration disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer with small dictionaries, as building one for IDs or timestamps doubles the write cost."""
    return (
        create_writer(rows)
        .format("parquet")
        .option("compression", "zstd")
        .option("parquet.dictionary.page.size", 1 << 16)
    )


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = resolve_path(spark, location)
    fs.mkdirs(path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = resolve_path(spark, source)
    if not fs.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def size(spark: SparkSession, location: str) -> int:
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a hash that changes when a file under ``location`` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
        .coalesce(1)
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, temp_path = resolve_path(spark, generate_unique_name(location))
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(resolve_path(spark, location)[1]):
        raise FileExistsError(f"another writer has created {location}")
    move(spark, temp_path.toString(), location)
