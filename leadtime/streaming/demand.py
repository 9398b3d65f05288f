"""Demand intake as a stream: the batch checks, exact de-duplication, restarts.

Redelivered records are dropped by a streaming ``dropDuplicates`` on
``record_id`` without a watermark: backfilled records may arrive weeks late,
so no key may ever expire.  The state holds one entry per record id in the
checkpoint's state store.  Accepted and quarantined records go to one file
sink partitioned by ``accepted``, so each micro-batch is committed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.operators.quality import demand_rules, passes, reasons
from leadtime.sources.schemas import DEMAND_COLUMNS, DEMAND_RECORDS
from leadtime.streaming.common import read_sink, run_until_caught_up, stream_input, to_files, work_folder

SINK_SCHEMA = T.StructType(
    list(DEMAND_RECORDS.fields)
    + [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("accepted", T.BooleanType())]
)


def start_demand_intake(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> None:
    """Run the demand intake stream over the files available now."""
    rules = demand_rules()
    records = stream_input(spark, source_dir, "demand_records", max_files)
    checked = records.dropDuplicates(["record_id"]).withColumns({"reasons": reasons(rules), "accepted": passes(rules)})
    run_until_caught_up(to_files(checked, work_dir, "demand", ["accepted"]))


def stored_demand(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_sink(spark, f"{work_dir}/demand", SINK_SCHEMA)


def demand_intake_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted demand records after the stream has consumed every landed file."""
    folder = work_folder(spark, "demand-intake-stream", work_dir)
    start_demand_intake(spark, source_dir, folder)
    return stored_demand(spark, folder).where(F.col("accepted")).select(*DEMAND_COLUMNS)


def quarantined_demand(spark: SparkSession, work_dir: str) -> DataFrame:
    return stored_demand(spark, work_dir).where(~F.col("accepted")).select(*DEMAND_COLUMNS, "reasons")
