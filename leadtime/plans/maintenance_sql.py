"""Reference SQL for the stage-log and maintenance jobs, written for DuckDB.

Like ``order_sql``, each constant states what one job returns over views
named after the input tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from leadtime.plans.order_sql import ACCEPTED_REQUESTS

_STAGE_NAMES = "('order_placed', 'order_confirmed', 'processing', 'quality_check', 'packaging', 'shipped', 'out_for_delivery', 'delivered')"

_ENTRIES = f"""
distinct_entries AS (
  SELECT * REPLACE (coalesce(status, 'pending') AS status) FROM stage_entries
  QUALIFY row_number() OVER (PARTITION BY log_id) = 1
),
entries AS (
  SELECT log_id, order_id, stage_name, stage_order, status, notes,
    NULL::TIMESTAMP AS started_at, NULL::TIMESTAMP AS completed_at, NULL::DOUBLE AS duration_seconds, created_at
  FROM distinct_entries
  WHERE stage_name IN {_STAGE_NAMES} AND stage_order IS NOT NULL AND stage_order >= 0
    AND (status IS NULL OR length(status) <= 50)
    AND order_id IN (SELECT order_id FROM stored)
),
updates AS (
  SELECT * FROM stage_updates
  WHERE log_id IN (SELECT log_id FROM entries)
    AND NOT (list_contains(set_fields, 'status') AND status IS NULL)
  QUALIFY row_number() OVER (PARTITION BY update_id) = 1
),
updates_prev AS (
  SELECT *,
    last_value(CASE WHEN list_contains(set_fields, 'started_at') THEN {{'v': started_at}} END IGNORE NULLS)
      OVER (PARTITION BY log_id ORDER BY seq, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING).v AS start_before
  FROM updates
),
folded AS (
  SELECT log_id,
    arg_max({{'v': status}}, {{'s': seq, 'u': update_id}}) FILTER (WHERE list_contains(set_fields, 'status')) AS s_status,
    arg_max({{'v': started_at}}, {{'s': seq, 'u': update_id}}) FILTER (WHERE list_contains(set_fields, 'started_at')) AS s_started,
    arg_max({{'v': completed_at}}, {{'s': seq, 'u': update_id}}) FILTER (WHERE list_contains(set_fields, 'completed_at')) AS s_completed,
    arg_max({{'v': notes}}, {{'s': seq, 'u': update_id}}) FILTER (WHERE list_contains(set_fields, 'notes')) AS s_notes,
    arg_max((epoch_us(completed_at) - epoch_us(start_before))::DOUBLE / 1000000.0, {{'s': seq, 'u': update_id}})
      FILTER (WHERE list_contains(set_fields, 'completed_at') AND completed_at IS NOT NULL AND start_before IS NOT NULL) AS duration,
    max(sent_at) AS last_sent
  FROM updates_prev GROUP BY log_id
),
patched_entries AS (
  SELECT e.log_id, e.order_id, e.stage_name, e.stage_order,
    CASE WHEN f.s_status IS NOT NULL THEN f.s_status.v ELSE e.status END AS status,
    CASE WHEN f.s_notes IS NOT NULL THEN f.s_notes.v ELSE e.notes END AS notes,
    CASE WHEN f.s_started IS NOT NULL THEN f.s_started.v ELSE e.started_at END AS started_at,
    CASE WHEN f.s_completed IS NOT NULL THEN f.s_completed.v ELSE e.completed_at END AS completed_at,
    coalesce(f.duration, e.duration_seconds) AS duration_seconds,
    e.created_at,
    coalesce(f.last_sent, e.created_at) AS updated_at
  FROM entries e LEFT JOIN folded f USING (log_id)
)"""

WITH_ENTRIES = "WITH " + ACCEPTED_REQUESTS.strip() + "," + _ENTRIES + "\n"

_LOG_COLUMNS = "log_id, order_id, stage_name, stage_order, status, notes, started_at, completed_at, duration_seconds, created_at"

STAGE_LOG_INTAKE = WITH_ENTRIES + f"SELECT {_LOG_COLUMNS} FROM entries"

STAGE_LOG_PATCH_APPLY = WITH_ENTRIES + f"SELECT {_LOG_COLUMNS}, updated_at FROM patched_entries"

STAGE_LOGS_WITH_ORDER = WITH_ENTRIES + f"""SELECT {', '.join('p.' + c for c in _LOG_COLUMNS.split(', '))},
  s.order_number, s.customer_name
FROM patched_entries p LEFT JOIN stored s USING (order_id)"""

STAGE_TIMELINE = WITH_ENTRIES + """SELECT order_id,
  row_number() OVER (PARTITION BY order_id ORDER BY stage_order, log_id)::INTEGER AS position,
  log_id, stage_name, stage_order, status, started_at, completed_at, duration_seconds
FROM patched_entries WHERE order_id IN (SELECT order_id FROM stored)
ORDER BY order_id, stage_order, log_id"""

FILTER_STAGE_LOGS = WITH_ENTRIES + f"SELECT {_LOG_COLUMNS} FROM patched_entries ORDER BY log_id LIMIT 100"

STAGE_LOG_PERFORMANCE = WITH_ENTRIES + """SELECT stage_name, count(*) AS entries, count(duration_seconds) AS timed,
  avg(duration_seconds) AS avg_seconds, min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds,
  count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'failed') AS failed
FROM patched_entries GROUP BY stage_name"""

ORDERS_WITH_STAGES = WITH_ENTRIES + """SELECT s.order_id, s.order_number, s.customer_name, s.customer_email, s.product_name,
  s.quantity, s.priority, s.status, s.order_placed_at, s.order_confirmed_at, s.processing_completed_at, s.shipped_at,
  s.delivered_at, s.created_at,
  coalesce(list({'log_id': p.log_id, 'stage_name': p.stage_name, 'stage_order': p.stage_order, 'status': p.status,
    'started_at': p.started_at, 'completed_at': p.completed_at, 'duration_seconds': p.duration_seconds, 'notes': p.notes}
    ORDER BY p.stage_order, p.log_id) FILTER (WHERE p.log_id IS NOT NULL), []) AS stages
FROM stored s LEFT JOIN patched_entries p USING (order_id)
GROUP BY ALL"""

_PATCH_FIELDS = [
    "customer_name", "customer_email", "product_name", "quantity", "priority", "status",
    "order_placed_at", "order_confirmed_at", "processing_completed_at", "shipped_at", "delivered_at",
]

_PATCHES = r"""
distinct_patches AS (
  SELECT * FROM order_patches QUALIFY row_number() OVER (PARTITION BY patch_id) = 1
),
accepted_patches AS (
  SELECT * FROM distinct_patches
  WHERE order_id IN (SELECT order_id FROM stored)
    AND NOT (list_contains(set_fields, 'customer_name') AND customer_name IS NULL)
    AND NOT (list_contains(set_fields, 'product_name') AND product_name IS NULL)
    AND NOT (list_contains(set_fields, 'quantity') AND (quantity IS NULL OR quantity < 1))
    AND NOT (list_contains(set_fields, 'status') AND (status IS NULL OR status NOT IN ('pending', 'processing', 'completed', 'cancelled')))
    AND NOT (list_contains(set_fields, 'customer_email') AND customer_email IS NOT NULL
             AND NOT regexp_full_match(customer_email, '[^@\s]+@[^@\s]+\.[^@\s]+'))
),
folded_patches AS (
  SELECT order_id, max(sent_at) AS last_sent, count(*) AS applied,
""" + ",\n".join(
    f"    arg_max({{'v': {f}}}, {{'s': seq, 'p': patch_id}}) FILTER (WHERE list_contains(set_fields, '{f}')) AS s_{f}"
    for f in _PATCH_FIELDS
) + """
  FROM accepted_patches GROUP BY order_id
),
overlaid AS (
  SELECT o.order_id, o.order_number,
""" + ",\n".join(f"    CASE WHEN p.s_{f} IS NOT NULL THEN p.s_{f}.v ELSE o.{f} END AS {f}" for f in _PATCH_FIELDS) + """,
    o.created_at, coalesce(p.last_sent, o.created_at) AS updated_at, coalesce(p.applied, 0) AS applied
  FROM stored o LEFT JOIN folded_patches p USING (order_id)
)"""


def _r2(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


def _hours(a: str, b: str) -> str:
    return f"CASE WHEN {b} >= {a} THEN " + _r2(f"((epoch_us({b}) - epoch_us({a}))::DOUBLE / 1000000.0) / 3600.0") + " END"


_REENRICH = f"""
re_ungated AS (
  SELECT *,
    NOT (
      coalesce(order_confirmed_at < order_placed_at, false)
      OR coalesce(processing_completed_at < coalesce(order_confirmed_at, order_placed_at), false)
      OR coalesce(shipped_at < coalesce(processing_completed_at, order_confirmed_at, order_placed_at), false)
      OR coalesce(delivered_at < coalesce(shipped_at, processing_completed_at, order_confirmed_at, order_placed_at), false)
    ) AS sequence_valid,
    {_hours('order_placed_at', 'order_confirmed_at')} AS u_procurement,
    {_hours('order_confirmed_at', 'processing_completed_at')} AS u_processing,
    {_hours('processing_completed_at', 'shipped_at')} AS u_dispatch,
    {_hours('shipped_at', 'delivered_at')} AS u_delivery,
    {_hours('order_placed_at', 'delivered_at')} AS u_total
  FROM overlaid
),
re_gated AS (
  SELECT *,
    CASE WHEN sequence_valid THEN u_procurement END AS procurement_time,
    CASE WHEN sequence_valid THEN u_processing END AS processing_time,
    CASE WHEN sequence_valid THEN u_dispatch END AS dispatch_time_duration,
    CASE WHEN sequence_valid THEN u_delivery END AS delivery_time_duration,
    CASE WHEN sequence_valid THEN u_total END AS total_time
  FROM re_ungated
),
patched AS (
  SELECT *,
    CASE WHEN procurement_time > 4 THEN 'procurement' WHEN processing_time > 6 THEN 'processing'
         WHEN dispatch_time_duration > 3 THEN 'dispatch' WHEN delivery_time_duration > 24 THEN 'delivery' END AS breached_stage,
    CASE WHEN greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) IS NULL THEN NULL
         WHEN procurement_time = greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) THEN 'procurement'
         WHEN processing_time = greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) THEN 'processing'
         WHEN dispatch_time_duration = greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) THEN 'dispatch'
         ELSE 'delivery' END AS bottleneck_stage
  FROM re_gated
)"""

WITH_PATCHED = "WITH " + ACCEPTED_REQUESTS.strip() + "," + _PATCHES + "," + _REENRICH + "\n"

ORDER_PATCH_APPLY = WITH_PATCHED + """SELECT order_id, order_number, customer_name, customer_email, product_name, quantity,
  priority, status, order_placed_at, order_confirmed_at, processing_completed_at, shipped_at, delivered_at, created_at,
  updated_at, procurement_time, processing_time, dispatch_time_duration, delivery_time_duration, total_time,
  breached_stage IS NOT NULL AS sla_breach, breached_stage, bottleneck_stage
FROM patched"""

PATCH_VERDICT_CHANGES = WITH_PATCHED + """SELECT s.order_id, s.sla_breach AS sla_breach_before,
  p.breached_stage IS NOT NULL AS sla_breach_after, s.breached_stage AS breached_stage_before,
  p.breached_stage AS breached_stage_after, s.bottleneck_stage AS bottleneck_before, p.bottleneck_stage AS bottleneck_after,
  p.applied::BIGINT AS patches_applied
FROM stored s JOIN patched p USING (order_id)
WHERE s.sla_breach IS DISTINCT FROM (p.breached_stage IS NOT NULL)
   OR s.breached_stage IS DISTINCT FROM p.breached_stage
   OR s.bottleneck_stage IS DISTINCT FROM p.bottleneck_stage"""

ORDER_REMOVAL = WITH_ENTRIES + """SELECT 'order' AS kind, r.order_id, NULL::BIGINT AS log_id,
  r.order_id IN (SELECT order_id FROM stored) AS found,
  CASE WHEN r.order_id IN (SELECT order_id FROM stored)
       THEN (SELECT count(*) FROM entries e WHERE e.order_id = r.order_id) ELSE 0 END::BIGINT AS entries_removed
FROM (SELECT DISTINCT order_id FROM removal_requests WHERE kind = 'order' AND order_id IS NOT NULL) r
UNION ALL
SELECT 'stage_log', NULL::BIGINT, r.log_id, r.log_id IN (SELECT log_id FROM entries),
  CASE WHEN r.log_id IN (SELECT log_id FROM entries) THEN 1 ELSE 0 END::BIGINT
FROM (SELECT DISTINCT log_id FROM removal_requests WHERE kind = 'stage_log' AND log_id IS NOT NULL) r"""


def _reasons(parts: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{label}' END" for label, cond in parts)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_ORDER_REASONS = _reasons(
    [
        ("order_number:missing", "order_number IS NULL"),
        ("order_number:too_long", "length(order_number) > 50"),
        ("customer_name:missing", "customer_name IS NULL"),
        ("customer_name:too_long", "length(customer_name) > 255"),
        ("customer_email:format", r"customer_email IS NOT NULL AND NOT regexp_full_match(customer_email, '[^@\s]+@[^@\s]+\.[^@\s]+')"),
        ("product_name:missing", "product_name IS NULL"),
        ("product_name:too_long", "length(product_name) > 255"),
        ("quantity:missing", "quantity IS NULL"),
        ("quantity:range", "quantity < 1"),
        ("priority:too_long", "length(coalesce(priority, 'normal')) > 20"),
        ("status:enum", "coalesce(status, 'pending') NOT IN ('pending', 'processing', 'completed', 'cancelled')"),
    ]
)
_ENTRY_REASONS = _reasons(
    [
        ("stage_name:missing", "stage_name IS NULL"),
        ("stage_name:enum", f"stage_name NOT IN {_STAGE_NAMES}"),
        ("stage_order:missing", "stage_order IS NULL"),
        ("stage_order:range", "stage_order < 0"),
        ("status:too_long", "length(coalesce(status, 'pending')) > 50"),
    ]
)
_DEMAND_REASONS = _reasons(
    [
        ("product_id:missing", "product_id IS NULL"),
        ("product_id:too_long", "length(product_id) > 100"),
        ("product_name:missing", "product_name IS NULL"),
        ("product_name:too_long", "length(product_name) > 255"),
        ("category:too_long", "length(category) > 100"),
        ("record_date:missing", "record_date IS NULL"),
        ("quantity_sold:missing", "quantity_sold IS NULL"),
        ("quantity_sold:range", "quantity_sold < 0"),
        ("revenue:range", "revenue < 0"),
        ("inventory_level:range", "inventory_level < 0"),
    ]
)

RECORD_CONTRACT_CHECKS = f"""SELECT source, record_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT 'order_requests' AS source, request_id AS record_id, {_ORDER_REASONS} AS reasons
  FROM (SELECT * FROM order_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
  UNION ALL
  SELECT 'stage_entries', log_id, {_ENTRY_REASONS}
  FROM (SELECT * FROM stage_entries QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
  UNION ALL
  SELECT 'demand_records', record_id, {_DEMAND_REASONS}
  FROM (SELECT * FROM demand_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
)"""

REFERENCE_SQL = {
    "stage_log_intake": STAGE_LOG_INTAKE,
    "stage_log_patch_apply": STAGE_LOG_PATCH_APPLY,
    "stage_logs_with_order": STAGE_LOGS_WITH_ORDER,
    "stage_timeline": STAGE_TIMELINE,
    "filter_stage_logs": FILTER_STAGE_LOGS,
    "stage_log_performance": STAGE_LOG_PERFORMANCE,
    "orders_with_stages": ORDERS_WITH_STAGES,
    "order_patch_apply": ORDER_PATCH_APPLY,
    "patch_verdict_changes": PATCH_VERDICT_CHANGES,
    "order_removal": ORDER_REMOVAL,
    "record_contract_checks": RECORD_CONTRACT_CHECKS,
}


STAGE_LOG_FUNNEL = WITH_ENTRIES + """SELECT stage_name, count(DISTINCT order_id) AS orders,
  coalesce(printf('%.2f', count(DISTINCT order_id) / nullif((SELECT count(*) FROM stored), 0)::DOUBLE * 100)::DOUBLE, 0.0)
    AS reach_rate,
  count(*) AS entries, count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  coalesce(printf('%.2f', count(*) FILTER (WHERE status = 'completed') / count(*)::DOUBLE * 100)::DOUBLE, 0.0)
    AS completion_rate
FROM patched_entries GROUP BY stage_name
ORDER BY list_position(['order_placed', 'order_confirmed', 'processing', 'quality_check', 'packaging', 'shipped',
  'out_for_delivery', 'delivered'], stage_name)"""

REFERENCE_SQL["stage_log_funnel"] = STAGE_LOG_FUNNEL

# Patched orders that no removal request names.
CURRENT_ORDERS = ORDER_PATCH_APPLY + """
WHERE order_id NOT IN (SELECT order_id FROM removal_requests WHERE kind = 'order' AND order_id IS NOT NULL)"""
