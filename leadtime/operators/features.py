"""Demand intake and time-series features per product.

A product's series is its records ordered by ``record_date`` then
``record_id``; every window counts rows, not days, so gaps in dates and a
second record on one day are both just positions.  Positions are
computed without gathering a product in one task (range partitioning and a
prefix sum of per-partition counts), and the lags and bounded 7- and 30-row
frames are window functions over fixed-size chunks of a series that overlap
by the 30 rows a feature can look back, so a product holding a large share
of all records is spread over many tasks and the results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import elapsed_seconds
from leadtime.operators.positions import positions
from leadtime.operators.quality import demand_rules, passes, reasons
from leadtime.sources.schemas import DEMAND_COLUMNS
from leadtime.sources.tables import replace_by_key

# The twelve model features, in model order.
FEATURES = [
    "day_of_week",
    "month",
    "day_of_month",
    "quarter",
    "is_weekend",
    "days_since_start",
    "lag_1",
    "lag_7",
    "lag_30",
    "rolling_mean_7",
    "rolling_mean_30",
    "rolling_std_7",
]

# Records before the first one with a 30-row lag are dropped from training.
WARMUP_ROWS = 30
# A product's share of rows used for training; the rest evaluates the model.
TRAIN_SHARE = 0.8
# Training rows from which the forest is used instead of the linear model.
FOREST_MIN_TRAIN_ROWS = 60




def checked_demand(records: DataFrame) -> DataFrame:
    """Distinct records with ``valid`` and ``reasons`` from the demand field rules."""
    rules = demand_rules()
    return records.dropDuplicates(["record_id"]).withColumns({"valid": passes(rules), "reasons": reasons(rules)})


def accept_demand(records: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Accepted demand records; ``stored`` ids are skipped so reruns add nothing twice."""
    accepted = checked_demand(records).where("valid")
    if stored is not None:
        accepted = accepted.join(stored.select("record_id"), "record_id", "left_anti")
    return accepted.select(*DEMAND_COLUMNS)


def reloaded_demand(stored: DataFrame, reloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The demand table after whole products were delivered anew, and the rejected rows with reasons.

    A product's accepted rows of its highest delivery replace all that was
    stored of it; products without an accepted row stay as they are.
    """
    checked = checked_demand(reloads.withColumn("created_at", F.col("delivered_at")))
    good = checked.where("valid")
    latest = good.groupBy("product_id").agg(F.max("delivery_id").alias("delivery_id"))
    fresh = good.join(latest, ["product_id", "delivery_id"], "left_semi").select(*DEMAND_COLUMNS)
    rejected = checked.where(~F.col("valid")).select(*reloads.columns, "reasons")
    return replace_by_key(stored.select(*DEMAND_COLUMNS), fresh, "product_id"), rejected


def calendar(date: Column) -> dict[str, Column]:
    """Calendar features of a timestamp: weekday with Monday 0, month, day, quarter, weekend flag."""
    weekday = F.weekday(date)
    return {
        "day_of_week": weekday,
        "month": F.month(date),
        "day_of_month": F.dayofmonth(date),
        "quarter": F.quarter(date),
        "is_weekend": F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down; times of day count."""
    return F.floor(elapsed_seconds(start, end) / F.lit(86400.0)).cast("int")


# Rows per window partition when a product's series is evaluated in chunks.
CHUNK_ROWS = 4096
# Rows a feature looks back: lag_30 reads 30 rows earlier, the 30-row frame 29.
LOOKBACK_ROWS = 30


def series_positions(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Records with ``position`` (1-based place in the product's series),
    ``records`` (series length) and ``_start`` (the product's first record_date).

    Positions are exact and computed without gathering a product in one task
    (see ``leadtime.operators.positions``).
    """
    placed = positions(records, "product_id", ["record_date", "record_id"], partitions, first_of="record_date")
    return placed.withColumnRenamed("group_rows", "records").withColumnRenamed("group_first", "_start")


def with_features(records: DataFrame) -> DataFrame:
    """Records with position, series length and the twelve features.

    The rolling frames include the record itself; the 7-row standard
    deviation is the sample form, 0 when the frame has one record.

    Windows run per (product, chunk of ``CHUNK_ROWS`` positions); each chunk
    also carries the last ``LOOKBACK_ROWS`` rows of the chunk before it, so
    every lag and frame sees exactly the rows it would see in one window over
    the whole series, and no window partition exceeds a chunk and its halo.
    """
    if CHUNK_ROWS < LOOKBACK_ROWS:
        raise ValueError("a chunk must hold at least the rows a feature looks back")
    placed = series_positions(records)
    idx = F.col("position") - 1
    chunk = F.floor(idx / CHUNK_ROWS)
    spill = (idx % CHUNK_ROWS) >= CHUNK_ROWS - LOOKBACK_ROWS
    expanded = placed.withColumn("_home", chunk).withColumn(
        "_chunk", F.explode(F.when(spill, F.array(chunk, chunk + 1)).otherwise(F.array(chunk)))
    )
    w = Window.partitionBy("product_id", "_chunk").orderBy("position")
    last7 = w.rowsBetween(-6, 0)
    last30 = w.rowsBetween(-29, 0)
    q = F.col("quantity_sold")
    cols = {
        **calendar(F.col("record_date")),
        "lag_1": F.lag(q, 1).over(w),
        "lag_7": F.lag(q, 7).over(w),
        "lag_30": F.lag(q, 30).over(w),
        "rolling_mean_7": F.avg(q).over(last7),
        "rolling_mean_30": F.avg(q).over(last30),
        "rolling_std_7": F.coalesce(F.stddev_samp(q).over(last7), F.lit(0.0)),
    }
    out = expanded.withColumns(cols).where(F.col("_chunk") == F.col("_home"))
    return out.withColumn("days_since_start", whole_days(F.col("_start"), F.col("record_date"))).drop(
        "_start", "_home", "_chunk"
    )


def train_count(records: Column) -> Column:
    """Training rows of a product with ``records`` records (0 when too short)."""
    m = records - WARMUP_ROWS
    return F.when(records > WARMUP_ROWS, F.greatest(F.lit(1), F.floor(m.cast("double") * TRAIN_SHARE).cast("long"))).otherwise(
        F.lit(0)
    )


def split_label(position: Column, records: Column) -> Column:
    """'insufficient', 'dropped', 'train' or 'test' for a record at ``position``."""
    return (
        F.when(records <= WARMUP_ROWS, F.lit("insufficient"))
        .when(position <= WARMUP_ROWS, F.lit("dropped"))
        .when(position - WARMUP_ROWS <= train_count(records), F.lit("train"))
        .otherwise(F.lit("test"))
    )


def with_split(featured: DataFrame) -> DataFrame:
    return featured.withColumn("split", split_label(F.col("position"), F.col("records")))


def evaluation_rows(split_rows: DataFrame) -> DataFrame:
    """The rows on which a product's model is judged: its test rows, or its train rows if it has none.

    ``eval_set`` says which.  The series length alone tells whether there are test rows.
    """
    tests = F.col("records") - WARMUP_ROWS > train_count(F.col("records"))
    which = F.when(tests, F.lit("test")).otherwise(F.lit("train"))
    return split_rows.where(F.col("split") == which).withColumn("eval_set", which)


def as_forecast(rows: DataFrame, featured: DataFrame) -> DataFrame:
    """``rows`` with the features that a forecast of their day would have had, from the records before them alone.

    Rolling values otherwise include the row itself, so they come from the record before, with the population
    deviation that forecasts use.  Rows must lie behind the warm-up, where every frame is full.
    """
    before = featured.select(
        "product_id", (F.col("position") + 1).alias("position"), "rolling_mean_7", "rolling_mean_30",
        (F.col("rolling_std_7") * F.sqrt(F.lit(6 / 7))).alias("rolling_std_7"))
    return rows.drop("rolling_mean_7", "rolling_mean_30", "rolling_std_7").join(before, ["product_id", "position"])


def estimator_for(records: Column) -> Column:
    """The model a product gets from its record count."""
    return (
        F.when(records <= WARMUP_ROWS, F.lit("insufficient_history"))
        .when(train_count(records) >= FOREST_MIN_TRAIN_ROWS, F.lit("forest"))
        .otherwise(F.lit("linear"))
    )


def eligibility(records: DataFrame) -> DataFrame:
    """Per product: record and day counts, date range, split sizes and estimator.

    Day counts come from a first aggregation on (product, day) and a second
    on product, both partially aggregated, so no product's records are ever
    gathered in one place.
    """
    per_day = records.groupBy("product_id", F.to_date("record_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("record_date").alias("_first"), F.max("record_date").alias("_last")
    )
    per_product = per_day.groupBy("product_id").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_days"),
        F.count_if(F.col("_n") > 1).alias("repeated_days"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    n = F.col("records")
    train = train_count(n)
    return per_product.select(
        "product_id",
        "records",
        "distinct_days",
        "repeated_days",
        "first_date",
        "last_date",
        train.cast("long").alias("train_rows"),
        F.when(n > WARMUP_ROWS, n - WARMUP_ROWS - train).otherwise(F.lit(0)).cast("long").alias("test_rows"),
        estimator_for(n).alias("estimator"),
    )


def model_history(featured: DataFrame, tail: int = 30) -> DataFrame:
    """Per product with more than 30 records: base_date, last_date and the
    last ``tail`` demand values of the records left after the warm-up drop.

    The tail is taken by a ``row_number`` filter before it is collected, so
    each product contributes at most ``tail`` values to its array.
    """
    kept = featured.where((F.col("records") > WARMUP_ROWS) & (F.col("position") > WARMUP_ROWS))
    from_end = F.col("records") - F.col("position")
    tail_rows = kept.where(from_end < tail)
    hist = tail_rows.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "quantity_sold"))).alias("_tail")
    )
    dates = kept.groupBy("product_id").agg(
        F.min("record_date").alias("base_date"), F.max("record_date").alias("last_date")
    )
    return dates.join(hist, "product_id").select(
        "product_id",
        "base_date",
        "last_date",
        F.transform(F.col("_tail"), lambda x: x["quantity_sold"]).alias("demand_tail"),
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def _pop_std(arr: Column) -> Column:
    mean = _mean(arr)
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / F.size(arr))


def next_step(history: DataFrame) -> DataFrame:
    """The twelve features for the day after each product's last record.

    Lags longer than the history fall back to the history mean; the 7-value
    standard deviation is the population form, 0 below two values.
    """
    h = F.col("demand_tail")
    n = F.size(h)
    last7 = F.slice(h, F.greatest(n - 6, F.lit(1)), 7)
    last30 = F.slice(h, F.greatest(n - 29, F.lit(1)), 30)
    mean_all = _mean(h)
    target = F.col("last_date") + F.make_dt_interval(F.lit(1))
    return history.withColumn("target_date", target).select(
        "product_id",
        "target_date",
        *[c.alias(k) for k, c in calendar(F.col("target_date")).items()],
        whole_days(F.col("base_date"), F.col("target_date")).alias("days_since_start"),
        F.element_at(h, -1).alias("lag_1"),
        F.when(n >= 7, F.element_at(h, -7)).otherwise(mean_all).alias("lag_7"),
        F.when(n >= 30, F.element_at(h, -30)).otherwise(mean_all).alias("lag_30"),
        _mean(last7).alias("rolling_mean_7"),
        _mean(last30).alias("rolling_mean_30"),
        F.when(n >= 2, _pop_std(last7)).otherwise(F.lit(0.0)).alias("rolling_std_7"),
    )


def recent(records: DataFrame, limit: int = 100) -> DataFrame:
    """Each product's latest records, rank 1 for the latest.

    ``row_number`` under a ``rank <= limit`` filter plans as a
    ``WindowGroupLimit``, which trims every product to ``limit`` rows before
    the shuffle as well as after it.
    """
    w = Window.partitionBy("product_id").orderBy(F.desc("record_date"), F.desc("record_id"))
    return records.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
