"""Order intake: validate landed requests, settle duplicates, enrich, store.

A landed request may be delivered twice (an exact copy), may resend an order
id with changed content, or may reuse another order's number.  Among valid
requests the earliest ``received_at`` (then the lowest ``request_id``) wins
its order id; among those winners the earliest wins its order number.

Both contests are grouped aggregations with ``min``, which Spark runs as a
partial aggregation on each map task followed by one shuffle on the key.  A
key that holds a third of all rows therefore reaches its reducer as one
partial row per map task, never as the raw group.  Exact copies need no
separate de-duplication pass: they tie on the ordering key and carry the
same content, so the minimum is the same row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.operators.lifecycle import enrich
from leadtime.operators.quality import order_defaults, order_rules, passes, reasons
from leadtime.sources.schemas import ORDER_COLUMNS, ORDER_REQUESTS

REQUEST_COLUMNS = [f.name for f in ORDER_REQUESTS.fields]
_EARLIEST = ("received_at", "request_id")


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with defaults applied and ``valid`` set by the field rules."""
    return order_defaults(requests).withColumn("valid", passes(order_rules()))


def earliest_per(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of the earliest row of each ``key``.  Each value is moved once, be it compared, a key or only carried."""
    carried = [c for c in columns if c != key and c not in _EARLIEST]
    found = df.groupBy(key).agg(F.min(F.struct(*_EARLIEST, *carried)).alias("_w"))
    return found.select(*[key if c == key else f"_w.{c}" for c in columns])


def winning_requests(valid: DataFrame, stored: DataFrame | None = None, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """``columns`` of the requests that win both their order id and their order number.

    ``stored`` is the orders table already kept; requests reusing one of its
    ids or numbers lose, so rerunning a load never duplicates an order.
    """
    candidates = valid
    if stored is not None:
        candidates = candidates.join(stored.select("order_id"), "order_id", "left_anti").join(
            stored.select("order_number"), "order_number", "left_anti"
        )
    by_id = earliest_per(candidates, "order_id", list(dict.fromkeys(["order_number", *_EARLIEST, *columns])))
    return earliest_per(by_id, "order_number", list(columns))


def to_orders(winners: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Stored order rows from winning requests: fields, created_at, analytics and the winning request."""
    enriched = enrich(winners.withColumn("created_at", F.col("received_at")), thresholds)
    return enriched.select(*ORDER_COLUMNS, "sequence_valid", "request_id")


def order_intake(requests: DataFrame, stored: DataFrame | None = None,
                 thresholds: dict[str, float] | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Accepted, enriched orders from a batch of landed requests.

    One row per accepted order with the stored-order columns,
    ``sequence_valid`` and the ``request_id`` that it came from.  ``thresholds`` scores the SLA under another policy;
    ``prepare`` is applied to the landed requests (``DataFrame.transform``)
    before they are checked, for site-specific clean-up.
    """
    landed = requests.transform(prepare) if prepare else requests
    checked = checked_requests(landed).where("valid").drop("valid")
    return to_orders(winning_requests(checked, stored), thresholds)


def accepted_fields(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only ``columns`` of the accepted orders, without analytics; nothing else of the requests is moved."""
    return winning_requests(checked_requests(requests).where("valid"), columns=columns)


def request_outcomes(requests: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct request: request_id, order_id, order_number, outcome, reasons.

    outcome is 'invalid' (a field rule failed), 'duplicate_id' (an earlier
    valid request holds its order id), 'duplicate_number' (an earlier surviving
    request holds its number) or 'accepted'.
    """
    distinct = checked_requests(requests.dropDuplicates(["request_id"])).withColumn(
        "reasons", reasons(order_rules())
    )
    valid = distinct.where("valid")
    candidates = valid
    if stored is not None:
        candidates = candidates.join(stored.select("order_id"), "order_id", "left_anti").join(
            stored.select("order_number"), "order_number", "left_anti"
        )
    id_winner = earliest_per(candidates, "order_id", ["request_id", "order_number", "received_at"])
    number_winner = earliest_per(id_winner, "order_number", ["request_id"])
    flags = id_winner.select("request_id", F.lit(True).alias("_won_id")).join(
        number_winner.select("request_id", F.lit(True).alias("_won_number")), "request_id", "left"
    )
    out = distinct.join(flags, "request_id", "left")
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("_won_id").isNull(), F.lit("duplicate_id"))
        .when(F.col("_won_number").isNull(), F.lit("duplicate_number"))
        .otherwise(F.lit("accepted"))
    )
    return out.select("request_id", "order_id", "order_number", outcome.alias("outcome"), "reasons")


def rejected_requests(requests: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Quarantine rows: every rejected request with all of its reasons.

    Field-rule failures list each failed rule; requests that lost a contest
    carry 'order_id:duplicate' or 'order_number:duplicate'.
    """
    outcomes = request_outcomes(requests, stored).where(F.col("outcome") != "accepted")
    why = (
        F.when(F.col("outcome") == "duplicate_id", F.array(F.lit("order_id:duplicate")))
        .when(F.col("outcome") == "duplicate_number", F.array(F.lit("order_number:duplicate")))
        .otherwise(F.col("reasons"))
    )
    rows = requests.dropDuplicates(["request_id"])
    return rows.join(outcomes.select("request_id", "outcome", why.alias("reasons")), "request_id")
