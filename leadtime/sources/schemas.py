"""Declared schemas of the input tables and of the tables the jobs store."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_MILESTONE_FIELDS = (
    ("order_placed_at", TS),
    ("order_confirmed_at", TS),
    ("processing_completed_at", TS),
    ("shipped_at", TS),
    ("delivered_at", TS),
)

ORDER_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("received_at", TS),
    ("order_id", T.LongType()),
    ("order_number", T.StringType()),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("priority", T.StringType()),
    ("status", T.StringType()),
    *_MILESTONE_FIELDS,
)

ORDER_PATCHES = _struct(
    ("patch_id", T.LongType()),
    ("order_id", T.LongType()),
    ("seq", T.LongType()),
    ("sent_at", TS),
    ("set_fields", T.ArrayType(T.StringType())),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("priority", T.StringType()),
    ("status", T.StringType()),
    *_MILESTONE_FIELDS,
)

STAGE_ENTRIES = _struct(
    ("log_id", T.LongType()),
    ("order_id", T.LongType()),
    ("stage_name", T.StringType()),
    ("stage_order", T.IntegerType()),
    ("status", T.StringType()),
    ("notes", T.StringType()),
    ("created_at", TS),
)

STAGE_UPDATES = _struct(
    ("update_id", T.LongType()),
    ("log_id", T.LongType()),
    ("seq", T.LongType()),
    ("sent_at", TS),
    ("set_fields", T.ArrayType(T.StringType())),
    ("status", T.StringType()),
    ("started_at", TS),
    ("completed_at", TS),
    ("notes", T.StringType()),
)

DEMAND_RECORDS = _struct(
    ("record_id", T.LongType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("record_date", TS),
    ("quantity_sold", T.DoubleType()),
    ("revenue", T.DoubleType()),
    ("inventory_level", T.DoubleType()),
    ("created_at", TS),
)

# A product's corrected history, delivered whole.
DEMAND_RELOADS = _struct(
    ("record_id", T.LongType()),
    ("delivery_id", T.LongType()),
    ("delivered_at", TS),
    *[(f.name, f.dataType) for f in DEMAND_RECORDS.fields[1:-1]],
)

SLA_POLICIES = _struct(
    ("policy", T.StringType()),
    ("stage", T.StringType()),
    ("threshold_hours", T.DoubleType()),
)

REMOVAL_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("kind", T.StringType()),
    ("order_id", T.LongType()),
    ("log_id", T.LongType()),
    ("product_id", T.StringType()),
    ("requested_at", TS),
)

FORECAST_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("product_id", T.StringType()),
    ("horizon_days", T.IntegerType()),
    ("requested_at", TS),
)

INPUTS = {
    "order_requests": ORDER_REQUESTS,
    "order_patches": ORDER_PATCHES,
    "stage_entries": STAGE_ENTRIES,
    "stage_updates": STAGE_UPDATES,
    "demand_records": DEMAND_RECORDS,
    "later_demand": DEMAND_RECORDS,
    "demand_reloads": DEMAND_RELOADS,
    "sla_policies": SLA_POLICIES,
    "removal_requests": REMOVAL_REQUESTS,
    "forecast_requests": FORECAST_REQUESTS,
}

# Columns of a stored order, in order: fields, audit time and analytics.
ORDER_FIELDS = [
    "order_id",
    "order_number",
    "customer_name",
    "customer_email",
    "product_name",
    "quantity",
    "priority",
    "status",
    "order_placed_at",
    "order_confirmed_at",
    "processing_completed_at",
    "shipped_at",
    "delivered_at",
    "created_at",
]
ORDER_ANALYTICS = [
    "procurement_time",
    "processing_time",
    "dispatch_time_duration",
    "delivery_time_duration",
    "total_time",
    "sla_breach",
    "breached_stage",
    "bottleneck_stage",
]
ORDER_COLUMNS = ORDER_FIELDS + ORDER_ANALYTICS

# Columns of a stored stage-log entry.
STAGE_LOG_COLUMNS = [
    "log_id",
    "order_id",
    "stage_name",
    "stage_order",
    "status",
    "notes",
    "started_at",
    "completed_at",
    "duration_seconds",
    "created_at",
]

DEMAND_COLUMNS = [f.name for f in DEMAND_RECORDS.fields]
