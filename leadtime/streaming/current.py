"""One table of current orders from streams of requests, updates and removals that arrive in any order.

The streams run as one query without state of its own: all that has to be remembered lies in
tables in the work folder, so it is bounded by disk, not by memory.  They are
append-only logs whose latest version of a key counts:

* ``landed_<input>``: every record as it arrived.
* ``winners``: for each order id the earliest valid request.
* ``updates``: for each order id and field the latest value that an update set, whether or not the order is there yet.
* ``orders``: the published orders.  A row says whether the order holds its number and whether it is still there.

A micro-batch reads and rewrites only the orders that it touches: those whose id it
names, and those that win or lose an order number through it.  An update or removal
ahead of its order waits in its table.  Winners are decided by ``received_at``, then ``request_id``,
never by arrival.  A repeated micro-batch appends the same rows under the same version, so a restart neither
loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.operators import intake, patches
from leadtime.sources.schemas import INPUTS, ORDER_COLUMNS, ORDER_REQUESTS
from leadtime.streaming.common import latest, read_sink, run_until_caught_up, stream_input, work_folder

REQUESTS, UPDATES, REMOVALS = "order_requests", "order_patches", "removal_requests"
COLUMNS = [*ORDER_COLUMNS[:14], "updated_at", *ORDER_COLUMNS[14:]]


class Ledger:
    """The tables of one work folder, as they were before micro-batch ``batch`` or as they are now."""

    def __init__(self, spark: SparkSession, work_dir: str, batch: int | None = None):
        self.spark, self.work_dir, self.batch = spark, work_dir, batch

    def log(self, name: str, schema: T.StructType, now: bool = True) -> DataFrame:
        """All versions in a table; without ``now`` only those from before the micro-batch."""
        versioned = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
        rows = read_sink(self.spark, f"{self.work_dir}/{name}", versioned)
        return rows if now else rows.where(F.col("version") < self.batch)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows as this micro-batch's version and return them as stored."""
        rows.withColumn("version", F.lit(self.batch).cast("long")).write.mode("append").parquet(f"{self.work_dir}/{name}")
        return self.log(name, rows.schema).where(F.col("version") == self.batch).drop("version")

    def landed(self, name: str) -> DataFrame:
        return self.log(f"landed_{name}", INPUTS[name]).drop("version")

    def winners(self, ids: DataFrame, now: bool = True) -> DataFrame:
        """The earliest valid request of each of these order ids."""
        return latest(self.log("winners", ORDER_REQUESTS, now).join(ids, "order_id", "left_semi"), "order_id").drop("version")

    def orders(self, ids: DataFrame | None = None, now: bool = True) -> DataFrame:
        """The latest published row of every order, or of these ids."""
        rows = self.log("orders", PUBLISHED, now)
        return latest(rows if ids is None else rows.join(ids, "order_id", "left_semi"), "order_id").drop("version")


def _update_state(updates: DataFrame) -> DataFrame:
    """Per order and field the value of the latest update that lists it, with its place in the sequence."""
    at = F.struct("seq", "patch_id").alias("at")
    return updates.groupBy("order_id").agg(
        *[F.max(F.when(F.array_contains("set_fields", f), F.struct(at, F.col(f).alias("v")))).alias(f"_set_{f}") for f in patches.PATCHABLE_ORDER_FIELDS],
        F.max("sent_at").alias("_last_sent"))


def _merged(states: DataFrame) -> DataFrame:
    return states.groupBy("order_id").agg(*[F.max(c).alias(c) for c in states.columns if c != "order_id"])


def _schemas() -> tuple[T.StructType, T.StructType]:
    """Schemas of the ``updates`` and ``orders`` tables, from the declared inputs."""
    update, request = {f.name: f.dataType for f in INPUTS[UPDATES]}, {f.name: f.dataType for f in ORDER_REQUESTS}
    at = T.StructType([T.StructField("seq", update["seq"]), T.StructField("patch_id", update["patch_id"])])
    state = [T.StructField(f"_set_{f}", T.StructType([T.StructField("at", at), T.StructField("v", update[f])])) for f in patches.PATCHABLE_ORDER_FIELDS]
    scored = {"created_at": T.TimestampNTZType(), "updated_at": T.TimestampNTZType(), "sla_breach": T.BooleanType(), "breached_stage": T.StringType(),
              "bottleneck_stage": T.StringType()}
    columns = [T.StructField(c, scored.get(c) or request.get(c) or T.DoubleType()) for c in COLUMNS]
    return (T.StructType([T.StructField("order_id", T.LongType()), *state, T.StructField("_last_sent", T.TimestampNTZType())]),
            T.StructType([*columns, T.StructField("holds", T.BooleanType()), T.StructField("there", T.BooleanType())]))


UPDATE_STATE, PUBLISHED = _schemas()


def _settle_requests(ledger: Ledger, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle who holds the order ids and numbers that new requests touch.

    Returns the orders that hold a touched number now, and those that held one before and no longer do (``order_id``).
    """
    valid = intake.checked_requests(requests).where("valid").select(*intake.REQUEST_COLUMNS)
    before = ledger.winners(valid.select("order_id"), now=False)
    best = intake.earliest_per(valid.unionByName(before), "order_id", intake.REQUEST_COLUMNS)
    changed = ledger.add("winners", best.join(before.select("order_id", "request_id"), ["order_id", "request_id"], "left_anti"))
    numbers = changed.select("order_number").unionByName(before.join(changed, "order_id", "left_semi").select("order_number")).distinct()
    # Only ids that ever had a touched number can hold one.
    near = ledger.log("winners", ORDER_REQUESTS).join(numbers, "order_number", "left_semi").select("order_id")
    holders = intake.earliest_per(ledger.winners(near).join(numbers, "order_number", "left_semi"), "order_number", intake.REQUEST_COLUMNS)
    held = ledger.orders(near, now=False).where("holds").join(numbers, "order_number", "left_semi")
    return holders.select("order_id"), held.select("order_id")


def _settle(work_dir: str) -> Callable[[DataFrame, int], None]:
    def settle(arrived: DataFrame, batch: int) -> None:
        ledger = Ledger(arrived.sparkSession, work_dir, batch)
        arrived = arrived.persist()
        new = {name: ledger.add(f"landed_{name}", arrived.where(F.col(name).isNotNull()).select(f"{name}.*")) for name in arrived.columns}
        arrived.unpersist()
        none = ledger.spark.createDataFrame([], "order_id long")
        holding, held, named = none, none, none
        if REQUESTS in new:
            holding, held = _settle_requests(ledger, new[REQUESTS])
        if UPDATES in new:
            accepted = patches.checked_patches(new[UPDATES]).where("accepted")
            earlier = ledger.log("updates", UPDATE_STATE, now=False).join(accepted, "order_id", "left_semi")
            state = _merged(_update_state(accepted).unionByName(latest(earlier, "order_id").drop("version")))
            named = named.unionByName(ledger.add("updates", state).select("order_id"))
        if REMOVALS in new:
            named = named.unionByName(_removed(new[REMOVALS]))
        # Orders that updates or removals name are published anew if they hold their number.
        still = ledger.orders(named, now=False).where("holds").select("order_id").join(held, "order_id", "left_anti")
        ids = holding.unionByName(still).distinct()
        updates = latest(ledger.log("updates", UPDATE_STATE).join(ids, "order_id", "left_semi"), "order_id").drop("version")
        rows = patches.apply_folded(intake.to_orders(ledger.winners(ids)), updates.withColumn("_patches", F.lit(None).cast("long"))).select(*COLUMNS)
        gone = _removed(ledger.landed(REMOVALS).join(ids, "order_id", "left_semi")).withColumn("gone", F.lit(True))
        rows = rows.join(gone, "order_id", "left").withColumns({"holds": F.lit(True), "there": F.col("gone").isNull()}).drop("gone")
        lost = held.join(holding, "order_id", "left_anti").withColumns({"holds": F.lit(False), "there": F.lit(False)})
        ledger.add("orders", rows.unionByName(lost, allowMissingColumns=True).select(*PUBLISHED.names))

    return settle


def _removed(removals: DataFrame) -> DataFrame:
    return removals.where("kind = 'order' and order_id is not null").select("order_id").distinct()


def take_in(spark: SparkSession, source_dir: str, work_dir: str, inputs: Sequence[str], max_files: int | None = None) -> None:
    """Take in all records of ``inputs`` that arrived since the last call; always pass the same inputs for a work folder."""
    arrived = None
    for name in inputs:
        records = stream_input(spark, source_dir, name, max_files)
        own = records.select(*[(F.struct(*INPUTS[n].names) if n == name else F.lit(None).cast(INPUTS[n])).alias(n) for n in inputs])
        arrived = own if arrived is None else arrived.unionByName(own)
    run_until_caught_up(arrived.writeStream.foreachBatch(_settle(work_dir)).option("checkpointLocation", f"{work_dir}/_checkpoints/orders"))


def current_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The orders that are there now, with their updates applied."""
    return Ledger(spark, work_dir).orders().where("there").select(*COLUMNS)


def rejected_requests(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every request that is rejected as things stand, once, with its reasons."""
    return intake.rejected_requests(Ledger(spark, work_dir).landed(REQUESTS))


def rejected_updates(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every update that breaks a rule or names no order so far, once, with its reasons."""
    ledger = Ledger(spark, work_dir)
    return patches.rejected_patches(ledger.orders().where("holds"), ledger.landed(UPDATES))


def order_intake_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Accepted orders once the stream has taken in every request that has landed; the same ``work_dir`` resumes."""
    folder = work_folder(spark, "order-intake-stream", work_dir)
    take_in(spark, source_dir, folder, [REQUESTS], max_files)
    return current_orders(spark, folder).select(*ORDER_COLUMNS)


def order_patch_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Orders with their updates once both streams have caught up; the same ``work_dir`` resumes."""
    folder = work_folder(spark, "order-patch-stream", work_dir)
    take_in(spark, source_dir, folder, [REQUESTS, UPDATES], max_files)
    return current_orders(spark, folder)


def current_orders_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Orders with their updates and without removed ones, once all streams have caught up; the same ``work_dir`` resumes."""
    folder = work_folder(spark, "current-orders-stream", work_dir)
    take_in(spark, source_dir, folder, [REQUESTS, UPDATES, REMOVALS], max_files)
    return current_orders(spark, folder)
