"""Reference SQL for the order jobs, written for DuckDB over the input tables.

Each constant states in plain SQL what one job returns, over views named
after the input tables.  The tests run them in DuckDB and compare with the
Spark jobs.  ``R2(x)`` stands for Python-compatible rounding to two decimals,
which DuckDB's ``printf`` gives by formatting the exact binary value.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


def _hours(a: str, b: str) -> str:
    return (
        f"CASE WHEN {b} >= {a} THEN "
        + _r2(f"((epoch_us({b}) - epoch_us({a}))::DOUBLE / 1000000.0) / 3600.0")
        + " END"
    )


_SEQ_VALID = """NOT (
    coalesce(order_confirmed_at < order_placed_at, false)
 OR coalesce(processing_completed_at < coalesce(order_confirmed_at, order_placed_at), false)
 OR coalesce(shipped_at < coalesce(processing_completed_at, order_confirmed_at, order_placed_at), false)
 OR coalesce(delivered_at < coalesce(shipped_at, processing_completed_at, order_confirmed_at, order_placed_at), false)
)"""

_VALID_REQUEST = r"""order_number IS NOT NULL AND customer_name IS NOT NULL AND product_name IS NOT NULL
    AND quantity IS NOT NULL AND quantity >= 1
    AND length(order_number) <= 50 AND length(customer_name) <= 255 AND length(product_name) <= 255
    AND length(coalesce(priority, 'normal')) <= 20
    AND coalesce(status, 'pending') IN ('pending', 'processing', 'completed', 'cancelled')
    AND (customer_email IS NULL OR regexp_full_match(customer_email, '[^@\s]+@[^@\s]+\.[^@\s]+'))"""

# Accepted orders: valid requests, earliest per order id, then earliest per number.
ACCEPTED_REQUESTS = f"""
valid_requests AS (
  SELECT * REPLACE (coalesce(priority, 'normal') AS priority, coalesce(status, 'pending') AS status)
  FROM order_requests
  WHERE {_VALID_REQUEST}
),
id_winners AS (
  SELECT * FROM valid_requests
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, request_id) = 1
),
accepted AS (
  SELECT * FROM id_winners
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY received_at, request_id) = 1
),
ungated AS (
  SELECT order_id, order_number, customer_name, customer_email, product_name, quantity, priority, status,
         order_placed_at, order_confirmed_at, processing_completed_at, shipped_at, delivered_at,
         received_at AS created_at,
         {_SEQ_VALID} AS sequence_valid,
         {_hours('order_placed_at', 'order_confirmed_at')} AS procurement_time,
         {_hours('order_confirmed_at', 'processing_completed_at')} AS processing_time,
         {_hours('processing_completed_at', 'shipped_at')} AS dispatch_time_duration,
         {_hours('shipped_at', 'delivered_at')} AS delivery_time_duration,
         {_hours('order_placed_at', 'delivered_at')} AS total_time
  FROM accepted
),
gated AS (
  SELECT * REPLACE (
    CASE WHEN sequence_valid THEN procurement_time END AS procurement_time,
    CASE WHEN sequence_valid THEN processing_time END AS processing_time,
    CASE WHEN sequence_valid THEN dispatch_time_duration END AS dispatch_time_duration,
    CASE WHEN sequence_valid THEN delivery_time_duration END AS delivery_time_duration,
    CASE WHEN sequence_valid THEN total_time END AS total_time)
  FROM ungated
),
orders AS (
  SELECT *,
    CASE WHEN procurement_time > 4 THEN 'procurement' WHEN processing_time > 6 THEN 'processing'
         WHEN dispatch_time_duration > 3 THEN 'dispatch' WHEN delivery_time_duration > 24 THEN 'delivery' END AS breached_stage,
    CASE WHEN greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) IS NULL THEN NULL
         WHEN procurement_time = greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) THEN 'procurement'
         WHEN processing_time = greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) THEN 'processing'
         WHEN dispatch_time_duration = greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) THEN 'dispatch'
         ELSE 'delivery' END AS bottleneck_stage
  FROM gated
),
stored AS (
  SELECT order_id, order_number, customer_name, customer_email, product_name, quantity, priority, status,
         order_placed_at, order_confirmed_at, processing_completed_at, shipped_at, delivered_at, created_at,
         procurement_time, processing_time, dispatch_time_duration, delivery_time_duration, total_time,
         breached_stage IS NOT NULL AS sla_breach, breached_stage, bottleneck_stage, sequence_valid
  FROM orders
)"""

WITH_STORED_ORDERS = "WITH " + ACCEPTED_REQUESTS.strip() + "\n"
_WITH = WITH_STORED_ORDERS

ORDER_COLUMNS_SQL = """order_id, order_number, customer_name, customer_email, product_name, quantity, priority, status,
  order_placed_at, order_confirmed_at, processing_completed_at, shipped_at, delivered_at, created_at,
  procurement_time, processing_time, dispatch_time_duration, delivery_time_duration, total_time,
  sla_breach, breached_stage, bottleneck_stage"""

ORDER_INTAKE = _WITH + f"SELECT {ORDER_COLUMNS_SQL} FROM stored"

ENRICH_ORDERS = _WITH + """SELECT order_id, sequence_valid, procurement_time, processing_time, dispatch_time_duration,
  delivery_time_duration, total_time, sla_breach, breached_stage, bottleneck_stage FROM stored"""

STAGE_DURATIONS = _WITH + """SELECT order_id, procurement_time, processing_time, dispatch_time_duration,
  delivery_time_duration, total_time FROM ungated"""

SLA_BREACH = _WITH + """SELECT order_id, breached_stage IS NOT NULL AS sla_breach, breached_stage FROM (
  SELECT order_id,
    CASE WHEN procurement_time > 4 THEN 'procurement' WHEN processing_time > 6 THEN 'processing'
         WHEN dispatch_time_duration > 3 THEN 'dispatch' WHEN delivery_time_duration > 24 THEN 'delivery' END AS breached_stage
  FROM ungated)"""

SLA_STAGE_STATUS = _WITH + """SELECT order_id, stage, duration_hours, threshold_hours,
  duration_hours > threshold_hours AS breached, duration_hours - threshold_hours AS margin_hours
FROM (
  SELECT order_id, 'procurement' AS stage, procurement_time AS duration_hours, 4.0 AS threshold_hours FROM ungated
  UNION ALL SELECT order_id, 'processing', processing_time, 6.0 FROM ungated
  UNION ALL SELECT order_id, 'dispatch', dispatch_time_duration, 3.0 FROM ungated
  UNION ALL SELECT order_id, 'delivery', delivery_time_duration, 24.0 FROM ungated
) WHERE duration_hours IS NOT NULL"""

BOTTLENECK_STAGE = _WITH + """SELECT order_id,
  CASE WHEN g IS NULL THEN NULL WHEN procurement_time = g THEN 'procurement' WHEN processing_time = g THEN 'processing'
       WHEN dispatch_time_duration = g THEN 'dispatch' ELSE 'delivery' END AS bottleneck_stage,
  g AS bottleneck_hours
FROM (SELECT *, greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) AS g FROM ungated)"""

TIMESTAMP_COMPLETENESS = _WITH + """SELECT order_id,
  order_placed_at IS NOT NULL AS has_placed, order_confirmed_at IS NOT NULL AS has_confirmed,
  processing_completed_at IS NOT NULL AS has_processing_completed, shipped_at IS NOT NULL AS has_shipped,
  delivered_at IS NOT NULL AS has_delivered,
  order_placed_at IS NOT NULL AND order_confirmed_at IS NOT NULL AND processing_completed_at IS NOT NULL
    AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL AS all_present
FROM stored"""


def _mean(c: str) -> str:
    return f"(sum(round({c} * 100)::BIGINT) / (count({c}) * 100.0))"


def _zn(x: str) -> str:
    return f"CASE WHEN {x} <> 0 THEN {_r2(x)} END"


ORDER_SUMMARY_SCALARS = _WITH + f"""SELECT count(*) AS total_orders,
  count(*) FILTER (WHERE status = 'completed') AS completed_orders,
  count(*) FILTER (WHERE status = 'pending') AS pending_orders,
  {_zn(_mean('procurement_time'))} AS avg_procurement_time,
  {_zn(_mean('processing_time'))} AS avg_processing_time,
  {_zn(_mean('dispatch_time_duration'))} AS avg_dispatch_time,
  {_zn(_mean('delivery_time_duration'))} AS avg_delivery_time,
  {_zn(_mean('total_time'))} AS avg_total_time,
  count(*) FILTER (WHERE sla_breach) AS sla_breaches,
  coalesce({_r2("count(*) FILTER (WHERE sla_breach) / nullif(count(*), 0)::DOUBLE * 100")}, 0.0) AS sla_breach_rate
FROM stored"""

PRIORITY_BREAKDOWN = _WITH + f"""SELECT priority, count(*) AS orders,
  count(*) FILTER (WHERE sla_breach) AS breaches,
  {_r2("count(*) FILTER (WHERE sla_breach) / count(*)::DOUBLE * 100")} AS breach_rate,
  {_zn(_mean('procurement_time'))} AS avg_procurement_time,
  {_zn(_mean('processing_time'))} AS avg_processing_time,
  {_zn(_mean('dispatch_time_duration'))} AS avg_dispatch_time,
  {_zn(_mean('delivery_time_duration'))} AS avg_delivery_time,
  {_zn(_mean('total_time'))} AS avg_total_time
FROM stored GROUP BY priority ORDER BY priority"""


def _perf(stage: str, c: str) -> str:
    return f"""SELECT '{stage}' AS stage, count({c}) AS count, {_zn(_mean(c))} AS avg_hours,
  {_zn(f'min({c})')} AS min_hours, {_zn(f'max({c})')} AS max_hours, {_zn(f'stddev_pop({c})')} AS stddev_hours FROM stored"""


STAGE_PERFORMANCE = _WITH + "\nUNION ALL\n".join(
    [
        _perf("procurement", "procurement_time"),
        _perf("processing", "processing_time"),
        _perf("dispatch", "dispatch_time_duration"),
        _perf("delivery", "delivery_time_duration"),
        _perf("total", "total_time"),
    ]
)

BOTTLENECK_DISTRIBUTION = _WITH + f"""SELECT bottleneck_stage, orders,
  {_r2("orders / sum(orders) OVER ()::DOUBLE * 100")} AS percentage
FROM (SELECT bottleneck_stage, count(*) AS orders FROM stored WHERE bottleneck_stage IS NOT NULL GROUP BY 1)
ORDER BY orders DESC, list_position(['procurement', 'processing', 'dispatch', 'delivery'], bottleneck_stage)"""

TOP_DELAYED_ORDERS = _WITH + f"""SELECT {ORDER_COLUMNS_SQL} FROM stored WHERE total_time IS NOT NULL
ORDER BY total_time DESC, order_id LIMIT 10"""

TOP_BOTTLENECK_ORDERS = _WITH + """SELECT order_id, order_number, bottleneck_stage, total_time FROM stored
WHERE bottleneck_stage IS NOT NULL ORDER BY total_time DESC NULLS LAST, order_id LIMIT 100"""

TOP_BREACHED_ORDERS = _WITH + """SELECT order_id, order_number, breached_stage, bottleneck_stage, procurement_time,
  processing_time, dispatch_time_duration, delivery_time_duration, total_time FROM stored
WHERE sla_breach ORDER BY total_time DESC NULLS LAST, order_id LIMIT 100"""

RECENT_BREACHES = _WITH + f"""SELECT {ORDER_COLUMNS_SQL} FROM stored WHERE sla_breach
ORDER BY created_at DESC, order_id LIMIT 100"""

ORDERS_BY_BOTTLENECK = _WITH + f"""SELECT bottleneck_stage AS stage, rank, {ORDER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY bottleneck_stage ORDER BY total_time DESC NULLS LAST, order_id)::INTEGER AS rank
  FROM stored WHERE bottleneck_stage IS NOT NULL) WHERE rank <= 100"""

SEVEREST_BOTTLENECKS = _WITH + """SELECT order_id, bottleneck_stage,
  greatest(procurement_time, processing_time, dispatch_time_duration, delivery_time_duration) AS bottleneck_hours,
  coalesce(procurement_time, 0) + coalesce(processing_time, 0) + coalesce(dispatch_time_duration, 0)
    + coalesce(delivery_time_duration, 0) AS stage_sum_hours
FROM stored WHERE bottleneck_stage IS NOT NULL ORDER BY bottleneck_hours DESC, order_id LIMIT 5"""

FILTER_ORDERS = _WITH + f"""SELECT {ORDER_COLUMNS_SQL} FROM stored ORDER BY created_at DESC, order_id LIMIT 100"""

CUSTOMER_SLA_SCORECARD = _WITH + f"""SELECT customer_name, orders, delivered, breaches,
  {_r2("breaches / orders::DOUBLE * 100")} AS breach_rate, avg_total_time,
  CASE WHEN greatest(p, r, d, v) = 0 THEN NULL WHEN p = greatest(p, r, d, v) THEN 'procurement'
       WHEN r = greatest(p, r, d, v) THEN 'processing' WHEN d = greatest(p, r, d, v) THEN 'dispatch'
       ELSE 'delivery' END AS top_bottleneck
FROM (
  SELECT customer_name, count(*) AS orders, count(total_time) AS delivered,
    count(*) FILTER (WHERE sla_breach) AS breaches, {_r2(_mean('total_time'))} AS avg_total_time,
    count(*) FILTER (WHERE bottleneck_stage = 'procurement') AS p,
    count(*) FILTER (WHERE bottleneck_stage = 'processing') AS r,
    count(*) FILTER (WHERE bottleneck_stage = 'dispatch') AS d,
    count(*) FILTER (WHERE bottleneck_stage = 'delivery') AS v
  FROM stored GROUP BY customer_name)"""

PRODUCT_BOTTLENECK_MIX = _WITH + """SELECT product_name, count(*) AS orders,
  count(*) FILTER (WHERE sla_breach) AS breaches,
  count(*) FILTER (WHERE bottleneck_stage = 'procurement') AS procurement,
  count(*) FILTER (WHERE bottleneck_stage = 'processing') AS processing,
  count(*) FILTER (WHERE bottleneck_stage = 'dispatch') AS dispatch,
  count(*) FILTER (WHERE bottleneck_stage = 'delivery') AS delivery,
  count(*) FILTER (WHERE bottleneck_stage IS NULL) AS no_bottleneck
FROM stored GROUP BY product_name"""

_STAGE_ROWS = """(VALUES ('procurement', 1), ('processing', 2), ('dispatch', 3), ('delivery', 4)) AS s(stage, idx)"""


def _stage_value(col_by_stage: dict[str, str]) -> str:
    parts = " ".join(f"WHEN '{s}' THEN {c}" for s, c in col_by_stage.items())
    return f"CASE s.stage {parts} END"


_DUR = {
    "procurement": "procurement_time",
    "processing": "processing_time",
    "dispatch": "dispatch_time_duration",
    "delivery": "delivery_time_duration",
}

MONTHLY_STAGE_TREND = _WITH + f"""SELECT date_trunc('month', o.order_placed_at)::DATE AS month, s.stage,
  count(*) AS orders, count({_stage_value(_DUR)}) AS timed,
  {_r2(_mean(_stage_value(_DUR)))} AS avg_hours, max({_stage_value(_DUR)}) AS max_hours,
  count(*) FILTER (WHERE o.breached_stage = s.stage) AS first_breaches
FROM stored o, {_STAGE_ROWS}
WHERE o.order_placed_at IS NOT NULL
GROUP BY 1, 2"""

PRIORITY_STAGE_MATRIX = _WITH + f"""SELECT o.priority, s.stage, count(*) AS orders, count({_stage_value(_DUR)}) AS timed,
  {_r2(_mean(_stage_value(_DUR)))} AS avg_hours,
  count(*) FILTER (WHERE o.breached_stage = s.stage) AS first_breaches,
  {_r2("count(*) FILTER (WHERE o.breached_stage = s.stage) / count(*)::DOUBLE * 100")} AS breach_share
FROM stored o, {_STAGE_ROWS}
GROUP BY 1, 2"""

DAILY_ORDER_TREND = _WITH + """SELECT order_placed_at::DATE AS day, count(*) AS orders,
  count(*) FILTER (WHERE sla_breach) AS breaches
FROM stored
WHERE order_placed_at >= (now() AT TIME ZONE 'UTC') - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1"""

UNIQUE_ORDER_NUMBERS = f"""WITH distinct_requests AS (
  SELECT * FROM order_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
checked AS (SELECT *, ({_VALID_REQUEST}) AS valid FROM distinct_requests),
id_rank AS (
  SELECT request_id, order_number, received_at,
    row_number() OVER (PARTITION BY order_id ORDER BY received_at, request_id) AS rid
  FROM checked WHERE valid
),
number_rank AS (
  SELECT request_id, row_number() OVER (PARTITION BY order_number ORDER BY received_at, request_id) AS rnum
  FROM id_rank WHERE rid = 1
)
SELECT c.request_id, c.order_id, c.order_number,
  CASE WHEN NOT c.valid THEN 'invalid' WHEN i.rid > 1 THEN 'duplicate_id'
       WHEN n.rnum > 1 THEN 'duplicate_number' ELSE 'accepted' END AS outcome
FROM checked c LEFT JOIN id_rank i USING (request_id) LEFT JOIN number_rank n USING (request_id)"""

LOOKUP_BY_ID = _WITH + f"""SELECT r.requested_id, s.order_id IS NOT NULL AS found,
  s.* EXCLUDE (order_id, sequence_valid)
FROM (SELECT DISTINCT order_id AS requested_id FROM order_patches WHERE order_id IS NOT NULL) r
LEFT JOIN stored s ON s.order_id = r.requested_id"""


SLA_RESCORE = (
    _WITH
    + """, pol AS (SELECT DISTINCT policy, stage, threshold_hours FROM sla_policies),
wide AS (
  SELECT policy,
    max(threshold_hours) FILTER (WHERE stage = 'procurement') AS procurement_threshold,
    max(threshold_hours) FILTER (WHERE stage = 'processing') AS processing_threshold,
    max(threshold_hours) FILTER (WHERE stage = 'dispatch') AS dispatch_threshold,
    max(threshold_hours) FILTER (WHERE stage = 'delivery') AS delivery_threshold
  FROM pol GROUP BY policy
),
verdicts AS (
  SELECT w.policy, o.order_id,
    CASE WHEN o.procurement_time > w.procurement_threshold THEN 'procurement'
         WHEN o.processing_time > w.processing_threshold THEN 'processing'
         WHEN o.dispatch_time_duration > w.dispatch_threshold THEN 'dispatch'
         WHEN o.delivery_time_duration > w.delivery_threshold THEN 'delivery' END AS breached_stage,
    w.procurement_threshold, w.processing_threshold, w.dispatch_threshold, w.delivery_threshold
  FROM stored o, wide w
)
SELECT policy, order_id, breached_stage IS NOT NULL AS sla_breach, breached_stage,
  procurement_threshold, processing_threshold, dispatch_threshold, delivery_threshold
FROM verdicts"""
)

POLICY_COMPARISON = SLA_RESCORE.replace(
    """SELECT policy, order_id, breached_stage IS NOT NULL AS sla_breach, breached_stage,
  procurement_threshold, processing_threshold, dispatch_threshold, delivery_threshold
FROM verdicts""",
    f"""SELECT policy, count(*) AS orders, count(breached_stage) AS breaches,
  coalesce({_r2("count(breached_stage) / nullif(count(*), 0)::DOUBLE * 100")}, 0.0) AS breach_rate,
  count(*) FILTER (WHERE breached_stage = 'procurement') AS procurement_breaches,
  count(*) FILTER (WHERE breached_stage = 'processing') AS processing_breaches,
  count(*) FILTER (WHERE breached_stage = 'dispatch') AS dispatch_breaches,
  count(*) FILTER (WHERE breached_stage = 'delivery') AS delivery_breaches
FROM verdicts GROUP BY policy""",
)

STAGE_VS_AVERAGE = _WITH + f""", means AS (
  SELECT {_r2(_mean('procurement_time'))} AS procurement, {_r2(_mean('processing_time'))} AS processing,
         {_r2(_mean('dispatch_time_duration'))} AS dispatch, {_r2(_mean('delivery_time_duration'))} AS delivery
  FROM stored
),
pairs AS (
  SELECT o.order_id, s.stage, {_stage_value({k: 'o.' + v for k, v in _DUR.items()})} AS duration_hours,
    CASE s.stage WHEN 'procurement' THEN m.procurement WHEN 'processing' THEN m.processing
      WHEN 'dispatch' THEN m.dispatch ELSE m.delivery END AS average_hours
  FROM stored o, means m, {_STAGE_ROWS}
)
SELECT order_id, stage, duration_hours, average_hours,
  {_r2('duration_hours - average_hours')} AS difference_hours,
  {_r2('(duration_hours - average_hours) / average_hours * 100')} AS percent_difference,
  duration_hours > average_hours AS above_average
FROM pairs WHERE duration_hours IS NOT NULL AND average_hours IS NOT NULL AND average_hours <> 0"""

# Query name -> reference SQL, for the order jobs that SQL can state exactly.
REFERENCE_SQL = {
    "order_intake": ORDER_INTAKE,
    "enrich_orders": ENRICH_ORDERS,
    "stage_durations": STAGE_DURATIONS,
    "sla_breach": SLA_BREACH,
    "sla_stage_status": SLA_STAGE_STATUS,
    "bottleneck_stage": BOTTLENECK_STAGE,
    "timestamp_completeness": TIMESTAMP_COMPLETENESS,
    "priority_breakdown": PRIORITY_BREAKDOWN,
    "stage_performance": STAGE_PERFORMANCE,
    "bottleneck_distribution": BOTTLENECK_DISTRIBUTION,
    "top_delayed_orders": TOP_DELAYED_ORDERS,
    "top_bottleneck_orders": TOP_BOTTLENECK_ORDERS,
    "top_breached_orders": TOP_BREACHED_ORDERS,
    "recent_breaches": RECENT_BREACHES,
    "orders_by_bottleneck": ORDERS_BY_BOTTLENECK,
    "severest_bottlenecks": SEVEREST_BOTTLENECKS,
    "filter_orders": FILTER_ORDERS,
    "customer_sla_scorecard": CUSTOMER_SLA_SCORECARD,
    "product_bottleneck_mix": PRODUCT_BOTTLENECK_MIX,
    "monthly_stage_trend": MONTHLY_STAGE_TREND,
    "priority_stage_matrix": PRIORITY_STAGE_MATRIX,
    "daily_order_trend": DAILY_ORDER_TREND,
    "unique_order_numbers": UNIQUE_ORDER_NUMBERS,
    "lookup_by_id": LOOKUP_BY_ID,
    "sla_rescore": SLA_RESCORE,
    "policy_comparison": POLICY_COMPARISON,
    "stage_vs_average": STAGE_VS_AVERAGE,
}


def _ts_text(c: str) -> str:
    return (
        f"CASE WHEN microsecond({c}) % 1000000 = 0 THEN strftime({c}, '%Y-%m-%d %H:%M:%S') "
        f"ELSE strftime({c}, '%Y-%m-%d %H:%M:%S.%f') END"
    )


_MILESTONE_LIST = ["order_placed_at", "order_confirmed_at", "processing_completed_at", "shipped_at", "delivered_at"]


def _sequence_messages() -> str:
    items = []
    for i in range(1, len(_MILESTONE_LIST)):
        cur = _MILESTONE_LIST[i]
        earlier = list(reversed(_MILESTONE_LIST[:i]))
        prev = "coalesce(" + ", ".join(earlier) + ")" if len(earlier) > 1 else earlier[0]
        prev_name = "CASE " + " ".join(f"WHEN {c} IS NOT NULL THEN '{c}'" for c in earlier) + " END"
        items.append(
            f"CASE WHEN {cur} < {prev} THEN '{cur} (' || {_ts_text(cur)} || ') is before ' || {prev_name}"
            f" || ' (' || {_ts_text(prev)} || ')' END"
        )
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def _pair_messages() -> str:
    pairs = list(zip(_MILESTONE_LIST[:-1], _MILESTONE_LIST[1:]))
    items = [f"CASE WHEN {b} < {a} THEN 'Invalid sequence: {b} is before {a}' END" for a, b in pairs]
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _MILESTONE_LIST)

TIMESTAMP_SEQUENCE = _WITH + f"""SELECT order_id, len(e) = 0 AS sequence_valid, e AS errors
FROM (SELECT order_id, {_sequence_messages()} AS e FROM stored)"""

TIMESTAMP_REPORT = _WITH + f"""SELECT order_id, len(e) = 0 AS is_valid, e AS errors, {_ALL_PRESENT} AS all_present
FROM (SELECT *, list_concat({_sequence_messages()}, {_pair_messages()}) AS e FROM stored)"""


def _shortest(x: str) -> str:
    return f"regexp_replace(regexp_replace(printf('%.2f', {x}), '0+$', ''), '\\.$', '.0')"


DURATION_CHECKS = _WITH + f"""SELECT order_id, len(e) = 0 AS durations_valid, e AS errors FROM (
  SELECT order_id, list_filter([
    CASE WHEN procurement_time > 4320 THEN 'procurement_time exceeds 180 days (' || {_shortest('procurement_time')} || ' hours)' END,
    CASE WHEN processing_time > 4320 THEN 'processing_time exceeds 180 days (' || {_shortest('processing_time')} || ' hours)' END,
    CASE WHEN dispatch_time_duration > 4320 THEN 'dispatch_time_duration exceeds 180 days (' || {_shortest('dispatch_time_duration')} || ' hours)' END,
    CASE WHEN delivery_time_duration > 4320 THEN 'delivery_time_duration exceeds 180 days (' || {_shortest('delivery_time_duration')} || ' hours)' END
  ], lambda x: x IS NOT NULL) AS e FROM ungated)"""

ORDER_VALIDATION = f"""SELECT request_id, order_id, len(e) = 0 AS is_valid, e AS errors FROM (
  SELECT request_id, order_id, list_concat(
    CASE WHEN {" OR ".join(f"{c} IS NOT NULL" for c in _MILESTONE_LIST)} THEN {_sequence_messages()} ELSE [] END,
    list_filter([
      CASE WHEN order_number IS NULL OR order_number = '' THEN 'Required field missing: order_number' END,
      CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Required field missing: customer_name' END,
      CASE WHEN product_name IS NULL OR product_name = '' THEN 'Required field missing: product_name' END,
      CASE WHEN quantity IS NULL OR quantity = 0 THEN 'Required field missing: quantity' END,
      CASE WHEN quantity <= 0 THEN 'Quantity must be positive integer, got ' || quantity::VARCHAR END
    ], lambda x: x IS NOT NULL)) AS e
  FROM (SELECT * FROM order_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1))"""


def _pct(c: str) -> str:
    return f"CASE WHEN s <> 0 AND {c} IS NOT NULL THEN printf('%.2f', {c} / s * 100)::DOUBLE END"


BOTTLENECK_SHARES = _WITH + f""", parts AS (
  SELECT *, coalesce(procurement_time, 0) + coalesce(processing_time, 0) + coalesce(dispatch_time_duration, 0)
      + coalesce(delivery_time_duration, 0) AS s,
    list_sort(list_filter([
      {{'k': -procurement_time, 'i': 0, 'stage': 'procurement', 'h': procurement_time}},
      {{'k': -processing_time, 'i': 1, 'stage': 'processing', 'h': processing_time}},
      {{'k': -dispatch_time_duration, 'i': 2, 'stage': 'dispatch', 'h': dispatch_time_duration}},
      {{'k': -delivery_time_duration, 'i': 3, 'stage': 'delivery', 'h': delivery_time_duration}}
    ], lambda x: x.h IS NOT NULL)) AS ranked
  FROM ungated
)
SELECT order_id, list_transform(ranked, lambda x: x.stage) AS ranking, ranked[1].stage AS bottleneck_stage,
  ranked[1].h AS bottleneck_hours, s AS stage_sum_hours,
  {_pct('procurement_time')} AS procurement_pct, {_pct('processing_time')} AS processing_pct,
  {_pct('dispatch_time_duration')} AS dispatch_pct, {_pct('delivery_time_duration')} AS delivery_pct
FROM parts"""

ORDERS_CSV_EXPORT = _WITH + """SELECT order_id, order_number, customer_name, customer_email, product_name, quantity,
  coalesce(priority, 'N/A') AS priority, coalesce(status, 'N/A') AS status,
  strftime(order_placed_at, '%Y-%m-%d %H:%M:%S') AS order_placed_at,
  strftime(order_confirmed_at, '%Y-%m-%d %H:%M:%S') AS order_confirmed_at,
  strftime(processing_completed_at, '%Y-%m-%d %H:%M:%S') AS processing_completed_at,
  strftime(shipped_at, '%Y-%m-%d %H:%M:%S') AS shipped_at,
  strftime(delivered_at, '%Y-%m-%d %H:%M:%S') AS delivered_at,
  procurement_time, processing_time, dispatch_time_duration, delivery_time_duration, total_time,
  CASE WHEN sla_breach THEN 'True' ELSE 'False' END AS sla_breach,
  coalesce(breached_stage, 'N/A') AS breached_stage, coalesce(bottleneck_stage, 'N/A') AS bottleneck_stage,
  strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM stored WHERE total_time IS NOT NULL ORDER BY stored.created_at DESC, order_id"""

EXPORT_STATS = _WITH + """, rows AS (
  SELECT coalesce(priority, 'N/A') AS priority, coalesce(status, 'N/A') AS status,
    coalesce(bottleneck_stage, 'N/A') AS bottleneck_stage, sla_breach FROM stored WHERE total_time IS NOT NULL
)
SELECT 'all' AS dimension, '-' AS value, count(*) AS orders FROM rows
UNION ALL SELECT 'breached', '-', count(*) FROM rows WHERE sla_breach HAVING count(*) > 0
UNION ALL SELECT 'priority', priority, count(*) FROM rows GROUP BY priority
UNION ALL SELECT 'status', status, count(*) FROM rows GROUP BY status
UNION ALL SELECT 'bottleneck_stage', bottleneck_stage, count(*) FROM rows GROUP BY bottleneck_stage"""

DAILY_COUNTS_ALL = _WITH + """SELECT order_placed_at::DATE AS day, count(*) AS orders,
  count(*) FILTER (WHERE sla_breach) AS breaches
FROM stored WHERE order_placed_at IS NOT NULL GROUP BY 1"""

REFERENCE_SQL.update(
    {
        "timestamp_sequence": TIMESTAMP_SEQUENCE,
        "timestamp_report": TIMESTAMP_REPORT,
        "duration_checks": DURATION_CHECKS,
        "order_validation": ORDER_VALIDATION,
        "bottleneck_shares": BOTTLENECK_SHARES,
    }
)


def _count_map(col: str, source: str = "stored") -> str:
    parts = ", ".join(
        f"{{'key': '{s}', 'value': (SELECT count(*) FROM {source} WHERE {col} = '{s}')}}"
        for s in ["procurement", "processing", "dispatch", "delivery"]
    )
    return f"map_from_entries(list_filter([{parts}], lambda e: e.value > 0))"


ORDER_SUMMARY = ORDER_SUMMARY_SCALARS.replace(
    "\nFROM stored", f",\n  {_count_map('bottleneck_stage')} AS bottleneck_counts\nFROM stored", 1
)

INTAKE_LOAD_REPORT = _WITH + f""", counts AS (
  SELECT (SELECT count(DISTINCT request_id) FROM order_requests) AS offered, count(*) AS inserted,
    count(*) FILTER (WHERE sla_breach) AS breaches
  FROM stored
)
SELECT offered, inserted, offered - inserted AS rejected,
  coalesce({_r2("inserted / nullif(offered, 0)::DOUBLE * 100")}, 0.0) AS insert_rate,
  breaches, coalesce({_r2("breaches / nullif(inserted, 0)::DOUBLE * 100")}, 0.0) AS breach_rate,
  {_count_map('bottleneck_stage')} AS bottleneck_counts
FROM counts"""

BOTTLENECK_REPORT = _WITH + f""", top AS (
  SELECT order_id, order_number, bottleneck_stage, total_time FROM stored WHERE bottleneck_stage IS NOT NULL
  ORDER BY total_time DESC NULLS LAST, order_id LIMIT 100
)
SELECT (SELECT count(*) FROM stored) AS total_orders, {_count_map('bottleneck_stage')} AS distribution,
  (SELECT coalesce(list({{'order_id': order_id, 'order_number': order_number, 'bottleneck_stage': bottleneck_stage,
     'total_time': total_time}} ORDER BY total_time DESC NULLS LAST, order_id), []) FROM top) AS top_orders"""

_SUMMARY_VALUES = [
    ("total_orders", "total_orders::VARCHAR"),
    ("completed_orders", "completed_orders::VARCHAR"),
    ("pending_orders", "pending_orders::VARCHAR"),
    ("sla_breaches", "sla_breaches::VARCHAR"),
] + [
    (m, f"coalesce({_shortest(m)}, '')")
    for m in ["sla_breach_rate", "avg_procurement_time", "avg_processing_time", "avg_dispatch_time",
              "avg_delivery_time", "avg_total_time"]
]

SUMMARY_CSV_EXPORT = (
    "WITH summary AS (" + ORDER_SUMMARY + ")\n"
    + "\nUNION ALL\n".join(f"SELECT '{m}' AS metric, '-' AS category, {v} AS value FROM summary" for m, v in _SUMMARY_VALUES)
    + "\nUNION ALL\nSELECT 'bottleneck_counts', k, (bottleneck_counts[k])::VARCHAR FROM summary, "
    + "unnest(map_keys(bottleneck_counts)) AS t(k)"
)

ORDER_DETAIL = _WITH + """, verdict AS (
  SELECT *,
    CASE WHEN procurement_time > 4 THEN 'procurement' WHEN processing_time > 6 THEN 'processing'
         WHEN dispatch_time_duration > 3 THEN 'dispatch' WHEN delivery_time_duration > 24 THEN 'delivery' END AS first_breach,
    list_sort(list_filter([
      {'k': -procurement_time, 'i': 0, 'stage': 'procurement', 'h': procurement_time},
      {'k': -processing_time, 'i': 1, 'stage': 'processing', 'h': processing_time},
      {'k': -dispatch_time_duration, 'i': 2, 'stage': 'dispatch', 'h': dispatch_time_duration},
      {'k': -delivery_time_duration, 'i': 3, 'stage': 'delivery', 'h': delivery_time_duration}
    ], lambda x: x.h IS NOT NULL)) AS ranked
  FROM ungated
)
SELECT order_id, order_number, order_placed_at, order_confirmed_at, processing_completed_at, shipped_at, delivered_at,
  sequence_valid, procurement_time, processing_time, dispatch_time_duration, delivery_time_duration, total_time,
  first_breach IS NOT NULL AS sla_breach, first_breach AS breached_stage,
  list_transform(ranked, lambda x: x.stage) AS ranking, ranked[1].stage AS bottleneck_stage,
  list_filter([
    {'stage': 'procurement', 'duration_hours': procurement_time, 'threshold_hours': 4.0,
     'breached': coalesce(procurement_time > 4, false), 'margin_hours': procurement_time - 4.0},
    {'stage': 'processing', 'duration_hours': processing_time, 'threshold_hours': 6.0,
     'breached': coalesce(processing_time > 6, false), 'margin_hours': processing_time - 6.0},
    {'stage': 'dispatch', 'duration_hours': dispatch_time_duration, 'threshold_hours': 3.0,
     'breached': coalesce(dispatch_time_duration > 3, false), 'margin_hours': dispatch_time_duration - 3.0},
    {'stage': 'delivery', 'duration_hours': delivery_time_duration, 'threshold_hours': 24.0,
     'breached': coalesce(delivery_time_duration > 24, false), 'margin_hours': delivery_time_duration - 24.0}
  ], lambda x: x.duration_hours IS NOT NULL) AS stage_status
FROM verdict"""

REFERENCE_SQL.update(
    {
        "order_summary": ORDER_SUMMARY,
        "intake_load_report": INTAKE_LOAD_REPORT,
        "bottleneck_report": BOTTLENECK_REPORT,
        "order_detail": ORDER_DETAIL,
    }
)
