"""Readers for the input tables and writers for the tables the jobs keep.

Inputs are Parquet folders (or files) named after the table inside one source
folder.  Every read declares its schema, so a file with a drifted type fails
at the scan instead of deep inside a job, and Catalyst can prune columns and
push filters into the Parquet reader.

Stored tables are written as versioned snapshots: each write goes to a new
``v=<n>`` folder and readers pick the highest complete version.  A job never
overwrites the folder it is reading, and a failed write leaves no
``_SUCCESS`` marker, so it is ignored.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.sources.schemas import INPUTS


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of input ``name`` in ``source_dir``: ``name.parquet`` or else ``name``, on any file system."""
    base = f"{source_dir.rstrip('/')}/{name}"
    return f"{base}.parquet" if path_exists(spark, f"{base}.parquet") else base


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(spark, source_dir, name))


_VERSION = re.compile(r"^v=(\d+)$")


def _versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Snapshot versions under ``path``; with ``complete`` only those with a _SUCCESS marker."""
    jvm = spark.sparkContext._jvm
    fs, jpath = _file_system(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(int(m.group(1)))
    return sorted(out)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that a writer has finished, in order."""
    fs, jpath = _file_system(spark, path)
    if not fs.exists(jpath):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(jpath))
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = _versions(spark, path)
    return versions[-1] if versions else None


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest complete snapshot of a stored table, or None if there is none."""
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path.rstrip('/')}/v={v}")


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, group_rows: int | None = None) -> int:
    """Write ``df`` as the next version of the table at ``path``; return the version.

    The number is past every existing version folder, complete or not, so a
    write interrupted earlier never blocks the next one.  Spark decodes up to a whole row group at a time,
    so a table with very long rows is written with at most ``group_rows`` in each.
    """
    spark = df.sparkSession
    existing = _versions(spark, path, complete=False)
    v = (existing[-1] if existing else 0) + 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(f"{path.rstrip('/')}/v={v}")
    return v


def replace_by_key(old: DataFrame | None, new: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """``old`` with every key present in ``new`` replaced by the rows of ``new``.

    Spark computes ``new`` twice to find its keys.  Where that is costly, ``keys`` tells them from a cheaper source;
    they go to every task, so that the rows of ``old`` stay where they are.
    """
    if old is None:
        return new
    replaced = new.select(key).distinct() if keys is None else F.broadcast(keys.select(key).distinct())
    return old.join(replaced, key, "left_anti").unionByName(new, allowMissingColumns=True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the names, sizes and modification times of the files under ``path``.

    Spark lists the files, in parallel where there are many, and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum(mark.cast("decimal(38,0)")), F.bit_xor(mark)).first()
    return hashlib.sha1(repr(tuple(found)).encode()).hexdigest()[:16]


def read_json_requests(spark: SparkSession, path: str) -> DataFrame:
    """Order requests landed as JSON lines, typed like the Parquet input.

    Timestamps are ISO 8601 text; text that does not parse becomes null
    (and then fails or passes the field rules like any missing milestone).
    """
    schema = INPUTS["order_requests"]
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
         for f in schema.fields]
    )
    raw = spark.read.schema(as_text).json(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.try_to_timestamp(F.col(f.name)).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel range scans on the numeric ``key``.

    Columns are cast to the declared schema of input ``name``, so a database
    table feeds the same jobs as the Parquet input.
    """
    df = spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    schema = INPUTS[name]
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
