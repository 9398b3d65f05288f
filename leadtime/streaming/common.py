"""Shared pieces of the streaming jobs.

Every stream writes through Spark's file sink, whose metadata log makes each
micro-batch's output appear exactly once, and keeps its progress and state
in a checkpoint folder; restarting a job with the same folder resumes where
it stopped.  Stateful steps emit a row whenever a key's current value
changes, tagged with a per-key version, so a sink folder is an append-only
change log and the current table is the latest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadtime.session import fresh_dir
from leadtime.sources.schemas import INPUTS
from leadtime.sources.tables import is_folder, path_exists, table_path


def stream_input(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Input table ``name`` of ``source_dir`` as a stream of Parquet files.

    A folder ``name.parquet`` or ``name`` streams its files; a single file
    ``name.parquet`` is matched by a pattern, since a stream source needs one.
    """
    path = table_path(spark, source_dir, name)
    if not is_folder(spark, path):
        path += "*"
    reader = spark.readStream.schema(INPUTS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def to_files(df: DataFrame, work_dir: str, name: str, partition_by: list[str] | None = None) -> DataStreamWriter:
    """An append-mode Parquet sink at ``work_dir/name`` checkpointed at ``work_dir/_checkpoints/name``."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work_dir}/{name}")
        .option("checkpointLocation", f"{work_dir}/_checkpoints/{name}")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a stream over everything available now and wait for it to finish.

    Restarting the same job later resumes from its checkpoint and processes
    only the files that landed since.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def work_folder(spark: SparkSession, label: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else fresh_dir(spark, label)


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink folder as a batch table; an empty table if the stream wrote nothing yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest(df: DataFrame, key: str | list[str], version: str = "version") -> DataFrame:
    """The row with the highest ``version`` of every key.

    ``max_by`` over a struct of all columns is a partial aggregation, so a
    key with many versions reaches its reducer as one row per map task.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(version)).alias("_r")).select(*keys, "_r.*")
