"""Reference SQL for the demand jobs, written for DuckDB over the input tables.

The recursive forecast under the stand-in model (each day predicts the
history's value seven positions back) is a recursive CTE carrying the
growing history as a list.  Fitted models have no SQL statement.
"""

from __future__ import annotations

_ACCEPTED = """
accepted_demand AS (
  SELECT record_id, product_id, product_name, category, record_date, quantity_sold, revenue, inventory_level, created_at
  FROM (SELECT * FROM demand_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
  WHERE product_id IS NOT NULL AND length(product_id) <= 100
    AND product_name IS NOT NULL AND length(product_name) <= 255
    AND (category IS NULL OR length(category) <= 100)
    AND record_date IS NOT NULL
    AND quantity_sold IS NOT NULL AND quantity_sold >= 0
    AND (revenue IS NULL OR revenue >= 0)
    AND (inventory_level IS NULL OR inventory_level >= 0)
),
series AS (
  SELECT *,
    row_number() OVER w AS position,
    count(*) OVER (PARTITION BY product_id) AS records,
    min(record_date) OVER (PARTITION BY product_id) AS start_date,
    lag(quantity_sold, 1) OVER w AS lag_1,
    lag(quantity_sold, 7) OVER w AS lag_7,
    lag(quantity_sold, 30) OVER w AS lag_30,
    avg(quantity_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
    avg(quantity_sold) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_mean_30,
    coalesce(stddev_samp(quantity_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0.0) AS rolling_std_7
  FROM accepted_demand
  WINDOW w AS (PARTITION BY product_id ORDER BY record_date, record_id)
),
split AS (
  SELECT *,
    CASE WHEN records <= 30 THEN 0 ELSE greatest(1, floor((records - 30)::DOUBLE * 0.8)::BIGINT) END AS train_n,
    CASE WHEN records <= 30 THEN 'insufficient' WHEN position <= 30 THEN 'dropped'
         WHEN position - 30 <= greatest(1, floor((records - 30)::DOUBLE * 0.8)::BIGINT) THEN 'train'
         ELSE 'test' END AS split
  FROM series
),
kept AS (SELECT * FROM split WHERE records > 30 AND position > 30),
history AS (
  SELECT product_id, min(record_date) AS base_date, max(record_date) AS last_date,
    list(quantity_sold ORDER BY position) FILTER (WHERE records - position < 30) AS demand_tail
  FROM kept GROUP BY product_id
)"""

WITH_DEMAND = "WITH" + _ACCEPTED + "\n"


def _days(a: str, b: str) -> str:
    return f"floor(((epoch_us({b}) - epoch_us({a}))::DOUBLE / 1000000.0) / 86400.0)::INTEGER"


def _r2(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


def _r4(x: str) -> str:
    return f"printf('%.4f', {x})::DOUBLE"


DEMAND_INTAKE = WITH_DEMAND + "SELECT * FROM accepted_demand"

CALENDAR_FEATURES = WITH_DEMAND + f"""SELECT record_id, product_id, isodow(record_date)::INTEGER - 1 AS day_of_week,
  month(record_date)::INTEGER AS month, day(record_date)::INTEGER AS day_of_month, quarter(record_date)::INTEGER AS quarter,
  CASE WHEN isodow(record_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  {_days('start_date', 'record_date')} AS days_since_start
FROM series"""

LAG_FEATURES = WITH_DEMAND + "SELECT record_id, product_id, lag_1, lag_7, lag_30 FROM series"

ROLLING_FEATURES = WITH_DEMAND + "SELECT record_id, product_id, rolling_mean_7, rolling_mean_30, rolling_std_7 FROM series"

TRAINING_SPLIT = WITH_DEMAND + "SELECT record_id, product_id, position::INTEGER AS position, split FROM split"

TRAINING_ELIGIBILITY = WITH_DEMAND + """SELECT product_id, count(*) AS records,
  count(DISTINCT record_date::DATE) AS distinct_days,
  (SELECT count(*) FROM (SELECT 1 FROM accepted_demand d WHERE d.product_id = s.product_id
     GROUP BY record_date::DATE HAVING count(*) > 1)) AS repeated_days,
  min(record_date) AS first_date, max(record_date) AS last_date,
  max(train_n)::BIGINT AS train_rows,
  CASE WHEN count(*) > 30 THEN count(*) - 30 - max(train_n) ELSE 0 END::BIGINT AS test_rows,
  CASE WHEN count(*) <= 30 THEN 'insufficient_history' WHEN max(train_n) >= 60 THEN 'forest' ELSE 'linear' END AS estimator
FROM split s GROUP BY product_id"""

NEXT_STEP_FEATURES = WITH_DEMAND + f""", target AS (
  SELECT *, last_date + INTERVAL 1 DAY AS target_date, len(demand_tail) AS n FROM history
)
SELECT product_id, target_date, isodow(target_date)::INTEGER - 1 AS day_of_week, month(target_date)::INTEGER AS month,
  day(target_date)::INTEGER AS day_of_month, quarter(target_date)::INTEGER AS quarter,
  CASE WHEN isodow(target_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  {_days('base_date', 'target_date')} AS days_since_start,
  demand_tail[n] AS lag_1,
  CASE WHEN n >= 7 THEN demand_tail[n - 6] ELSE list_avg(demand_tail) END AS lag_7,
  CASE WHEN n >= 30 THEN demand_tail[n - 29] ELSE list_avg(demand_tail) END AS lag_30,
  list_avg(demand_tail[greatest(n - 6, 1):n]) AS rolling_mean_7,
  list_avg(demand_tail[greatest(n - 29, 1):n]) AS rolling_mean_30,
  CASE WHEN n >= 2 THEN list_aggregate(demand_tail[greatest(n - 6, 1):n], 'stddev_pop') ELSE 0.0 END AS rolling_std_7
FROM target"""

RECENT_DEMAND = WITH_DEMAND + """SELECT product_id, rank, record_id, product_name, category, record_date, quantity_sold,
  revenue, inventory_level, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY record_date DESC, record_id DESC)::INTEGER AS rank
      FROM accepted_demand) WHERE rank <= 100"""

FORECAST_METRICS = WITH_DEMAND + f""", evals AS (
  SELECT *, count(*) FILTER (WHERE split = 'test') OVER (PARTITION BY product_id) AS tests FROM split
  WHERE split IN ('train', 'test')
)
SELECT product_id, CASE WHEN max(tests) > 0 THEN 'test' ELSE 'train' END AS eval_set, count(*) AS eval_rows,
  {_r4('avg(abs(lag_7 - quantity_sold))')} AS mae,
  {_r4('sqrt(avg((lag_7 - quantity_sold) * (lag_7 - quantity_sold)))')} AS rmse,
  {_r2('avg(abs(lag_7 - quantity_sold) / (abs(quantity_sold) + 1e-9)) * 100')} AS mape
FROM evals WHERE (tests > 0 AND split = 'test') OR (tests = 0 AND split = 'train')
GROUP BY product_id"""

_LAG7 = "CASE WHEN len(hist) >= 7 THEN hist[len(hist) - 6] ELSE list_avg(hist) END"

_RECURSIVE = f"""
steps(product_id, last_date, i, hist, forecast_date, predicted, sd) AS (
  SELECT product_id, last_date, 0, demand_tail, NULL::TIMESTAMP, NULL::DOUBLE, NULL::DOUBLE FROM history
  UNION ALL
  SELECT product_id, last_date, i + 1,
    list_append(hist, {_r2(f"greatest(0.0, {_LAG7})")}),
    last_date + to_days((i + 1)::INTEGER),
    greatest(0.0, {_LAG7}),
    CASE WHEN len(hist) >= 2 THEN list_aggregate(hist[greatest(len(hist) - 6, 1):len(hist)], 'stddev_pop')
         ELSE 0.1 * greatest(0.0, {_LAG7}) END
  FROM steps WHERE i < 30
),
bands AS (
  SELECT product_id, forecast_date, {_r2("predicted")} AS predicted_demand,
    {_r2("greatest(0.0, predicted - 1.96 * sd)")} AS confidence_lower,
    {_r2("predicted + 1.96 * sd")} AS confidence_upper
  FROM steps WHERE i > 0
)"""

# WITH RECURSIVE opens the statement and covers every CTE in it.
WITH_BANDS = "WITH RECURSIVE" + _ACCEPTED + "," + _RECURSIVE + "\n"

FORECAST_BANDS = WITH_BANDS + "SELECT * FROM bands"

FORECAST_TOTALS = WITH_BANDS + f"""SELECT product_id, 30 AS horizon_days, count(*) AS days,
  {_r2('sum(predicted_demand)')} AS total_predicted_demand
FROM bands GROUP BY product_id"""

STORED_PREDICTIONS = WITH_BANDS + """SELECT product_id, strftime(forecast_date, '%Y-%m-%d') AS forecast_date,
  predicted_demand, confidence_lower, confidence_upper, 'standin' AS model_version
FROM bands"""

MODEL_RETIREMENT = WITH_BANDS + """SELECT r.product_id, h.product_id IS NOT NULL AS had_model,
  CASE WHEN h.product_id IS NOT NULL THEN (SELECT count(*) FROM bands b WHERE b.product_id = r.product_id) ELSE 0 END::BIGINT
    AS predictions_removed
FROM (SELECT DISTINCT product_id FROM removal_requests WHERE kind = 'model' AND product_id IS NOT NULL) r
LEFT JOIN history h USING (product_id)"""

REFERENCE_SQL = {
    "demand_intake": DEMAND_INTAKE,
    "calendar_features": CALENDAR_FEATURES,
    "lag_features": LAG_FEATURES,
    "rolling_features": ROLLING_FEATURES,
    "training_split": TRAINING_SPLIT,
    "training_eligibility": TRAINING_ELIGIBILITY,
    "next_step_features": NEXT_STEP_FEATURES,
    "recent_demand": RECENT_DEMAND,
    "forecast_metrics": FORECAST_METRICS,
    "forecast_bands": FORECAST_BANDS,
    "forecast_totals": FORECAST_TOTALS,
    "stored_predictions": STORED_PREDICTIONS,
    "model_retirement": MODEL_RETIREMENT,
}
