"""The daily trend as a stream, equal to the batch job at any batch boundaries.

Winners are decided by ``received_at`` then ``request_id``, never by arrival,
so a later micro-batch can overturn an earlier decision.

* The stream keeps, per ``order_id``, the earliest valid request in a
  streaming ``min_by`` aggregation (JVM state in the checkpoint's state
  store).  Each micro-batch emits the ids whose winner changed, and the batch
  appends them to the ``id_winners`` change log tagged with the batch id.
* The daily trend is published per micro-batch: for the order numbers a batch
  touches, the accepted orders before and after the batch give +1/-1 per day
  placed, which are added to the day totals published so far.  Only log rows
  of ids that have a row at a touched number are aggregated; the rest of the
  log is passed over by semi-joins against those small key sets.

A replayed micro-batch appends rows identical to its first attempt under the
same batch id, and readers take one row per key and version, so restarts
neither lose nor repeat an order.  ``leadtime.streaming.current`` keeps the orders themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.operators.intake import REQUEST_COLUMNS, checked_requests, to_orders
from leadtime.sources.schemas import ORDER_REQUESTS
from leadtime.sources.tables import path_exists
from leadtime.streaming.common import latest, read_sink, run_until_caught_up, stream_input, work_folder

WINNER_LOG = T.StructType(list(ORDER_REQUESTS.fields) + [T.StructField("version", T.LongType())])
DAILY_LOG = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("breaches", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def _read_log(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    log = read_sink(spark, path, schema)
    return log if before is None else log.where(F.col("version") < before)


def winners_of(log: DataFrame) -> DataFrame:
    """The current winning request of every order id in a winner change log."""
    return latest(log, "order_id").drop("version")


def accepted_of(winners: DataFrame) -> DataFrame:
    """Among id winners, the earliest request of every order number."""
    ordering = F.struct("received_at", "request_id")
    return (
        winners.groupBy("order_number")
        .agg(F.min_by(F.struct(*[F.col(c) for c in REQUEST_COLUMNS]), ordering).alias("_w"))
        .select("_w.*")
    )


def _day_deltas(orders: DataFrame, sign: int) -> DataFrame:
    scored = to_orders(orders).where(F.col("order_placed_at").isNotNull())
    return scored.select(
        F.to_date("order_placed_at").alias("day"),
        F.lit(sign).cast("long").alias("d_orders"),
        (F.col("sla_breach").cast("long") * sign).alias("d_breaches"),
    )


def _publish(work_dir: str):
    log_path, daily_path = f"{work_dir}/id_winners", f"{work_dir}/daily"

    def publish(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        before = _read_log(spark, log_path, WINNER_LOG, before=batch_id)
        changes.select("w.*").withColumn("version", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_path)
        fresh = _read_log(spark, log_path, WINNER_LOG).where(F.col("version") == batch_id)
        if before.isEmpty():
            # The first batch displaces nothing: every winner is new.
            _publish_days(spark, _day_deltas(accepted_of(winners_of(fresh)), 1), batch_id)
            return
        changed_ids = fresh.select("order_id").distinct()
        previous = winners_of(before.join(changed_ids, "order_id", "left_semi"))
        touched = fresh.select("order_number").unionByName(previous.select("order_number")).distinct()
        # Only ids with some row at a touched number can hold one before or after this batch.
        relevant_ids = (
            before.join(touched, "order_number", "left_semi").select("order_id").unionByName(changed_ids).distinct()
        )
        relevant = before.join(relevant_ids, "order_id", "left_semi")
        winners_before = winners_of(relevant).join(touched, "order_number", "left_semi")
        winners_after = winners_of(relevant.unionByName(fresh)).join(touched, "order_number", "left_semi")
        accepted_before = accepted_of(winners_before)
        accepted_after = accepted_of(winners_after)
        deltas = _day_deltas(accepted_after, 1).unionByName(_day_deltas(accepted_before, -1))
        _publish_days(spark, deltas, batch_id)

    def _publish_days(spark: SparkSession, deltas: DataFrame, batch_id: int) -> None:
        change = deltas.groupBy("day").agg(F.sum("d_orders").alias("d_orders"), F.sum("d_breaches").alias("d_breaches"))
        change = change.where((F.col("d_orders") != 0) | (F.col("d_breaches") != 0))
        totals = latest(_read_log(spark, daily_path, DAILY_LOG, before=batch_id), "day").drop("version")
        updated = change.join(totals, "day", "left").select(
            "day",
            (F.coalesce(F.col("orders"), F.lit(0)) + F.col("d_orders")).alias("orders"),
            (F.coalesce(F.col("breaches"), F.lit(0)) + F.col("d_breaches")).alias("breaches"),
            F.lit(batch_id).cast("long").alias("version"),
        )
        updated.write.mode("append").parquet(daily_path)

    return publish


def start_daily_trend(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> None:
    """Run the stream over the files available now and publish the days that they change."""
    landed = checked_requests(stream_input(spark, source_dir, "order_requests", max_files))
    valid = landed.where("valid").select(*REQUEST_COLUMNS)
    ordering = F.struct("received_at", "request_id")
    best = valid.groupBy("order_id").agg(F.min_by(F.struct(*[F.col(c) for c in REQUEST_COLUMNS]), ordering).alias("w"))
    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(_publish(work_dir))
        .option("checkpointLocation", f"{work_dir}/_checkpoints/daily")
    )
    run_until_caught_up(writer)


def current_daily(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per-day orders and breaches as published so far; days without orders are absent."""
    path = f"{work_dir}/daily"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "day date, orders bigint, breaches bigint")
    rows = latest(_read_log(spark, path, DAILY_LOG), "day")
    return rows.where(F.col("orders") > 0).select("day", "orders", "breaches")


def daily_trend_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-day orders and breaches after the stream has consumed every landed request."""
    folder = work_folder(spark, "daily-trend-stream", work_dir)
    start_daily_trend(spark, source_dir, folder)
    return current_daily(spark, folder)

